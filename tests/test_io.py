"""Landing, partition scans, streaming ingest and pipeline stages."""
import tempfile
from collections import Counter
from functools import partial

from voltlake import session
from voltlake.operators import regression, warehouse
from voltlake.plans import pipeline
from voltlake.plans.star import Star
from voltlake.sources import sinks
from voltlake.sources.tables import read_csv


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_stages_run_in_order_and_again(spark, sf0001, monkeypatch):
    monkeypatch.setattr(pipeline.geo, "permutation_test", partial(pipeline.geo.permutation_test, n=5))  # to save time
    out = tempfile.mkdtemp(prefix="pipe-")
    pipe = pipeline.Pipeline(spark, sf0001, out)
    assert [(r.stage, r.status) for r in pipe.run().collect()] == [(s, "succeeded") for s in pipeline.STAGES]
    tests = spark.read.parquet(f"{out}/results/data_tests")
    assert tests.count() == 25 and tests.where("failures > 0").count() > 0  # reported, but no reason to stop
    effects = spark.read.parquet(f"{out}/results/demand_drivers_poisson_fe")
    assert sorted(r.driver for r in effects.collect()) == sorted(regression.POISSON_DRIVERS)
    counts = {r.table_name: r.row_count for r in pipe.warehouse_build().collect()}
    assert counts["city_daily_demand"] == Star(spark, sf0001).city_daily_demand.count()
    fact = spark.read.parquet(f"{out}/warehouse/fct_charging_sessions").inputFiles()
    assert not any("session_date=" in f for f in fact)  # the session fact isn't dealt by day after its station join
    manifest = {r.table_name: r.row_count for r in pipe.warehouse_export().collect()}
    assert {n: manifest[n] for n in counts} == counts and set(manifest) == {*counts, *pipeline.RESULT_TABLES}


def test_a_failing_stage_stops_the_run(spark, sf0001, monkeypatch):
    def fail(self):
        raise pipeline.DataTestFailure("made up for the test")

    monkeypatch.setattr(pipeline.Pipeline, "weather_master_build", fail)
    rows = pipeline.Pipeline(spark, sf0001, tempfile.mkdtemp(prefix="pipe-")).run(pipeline.STAGES[:4]).collect()
    assert [r.status for r in rows] == ["succeeded", "failed", "skipped", "skipped"]
    assert "made up for the test" in rows[1].error


def test_text_survives_delimited_files(spark, tmp_path):
    rows = [(" padded  ", 1), ('say "hi", he said', 2), ("two\nlines", 3), (None, 4), ("back\\slash", 5)]
    df = spark.createDataFrame(rows, "s string, n int")
    manifest = sinks.export_tables(spark, {"t": df, "absent": None}, str(tmp_path)).collect()
    assert [tuple(r) for r in manifest] == [("t", "csv", 5)]
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/t", df.schema).collect()), key=lambda r: r[1]) == rows


def test_delimited_files_are_split_unless_values_hold_line_breaks(spark, tmp_path):
    plain = [(f'row "{i}", quoted', i) for i in range(3000)]
    for name, rows in {"plain": plain, "broken": [*plain, ("two\nlines", -1)]}.items():
        path = str(tmp_path / name)
        df = spark.createDataFrame(rows, "s string, n int")
        df.coalesce(1).write.options(**sinks.CSV_OPTIONS).csv(path)
        assert sinks.csv_options(spark, path)["multiLine"] == (name == "broken")
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        try:
            read = read_csv(spark, path, df.schema)
            assert (read.rdd.getNumPartitions() > 1) == (name == "plain")
            got = [tuple(r) for r in read.collect()]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(got) == sorted(rows)


def test_a_write_replaces_all_partitions(spark, tmp_path):
    df = spark.createDataFrame([(1, 1), (2, 2)], "v int, day int")
    sinks.write_table(df, str(tmp_path / "t"), partition_by=("day",))
    sinks.write_table(df.where("day = 2"), str(tmp_path / "t"), partition_by=("day",))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [(2, 2)]


def test_staging_offers_typed_views(spark, odd):
    found = {(r.table_name, r.column_name): (r.data_type, r.row_count, r.null_count) for r in pipeline.staging_build(spark, odd).collect()}
    assert {t for t, _ in found} == {"stg_cities", "stg_stations", "stg_charging_sessions", "stg_weather", "stg_traffic",
                                     "stg_energy_prices", "stg_ev_registrations"}
    assert found["stg_cities", "city_key"] == ("string", 24, 0)
    assert found["stg_weather", "temp_avg_c"][0] == "decimal(5,1)" and ("stg_weather", "data_source") in found
    assert found["stg_charging_sessions", "session_date"][::2] == ("date", 0)
    for (table, column), (kind, rows, _) in found.items():
        view = spark.table(table)
        assert dict(view.dtypes)[column] == kind
    assert spark.table("stg_traffic").count() == found["stg_traffic", "date"][1]


def test_sorting_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sinks, "SORTED_ROWS", 10)
    assert sinks.deal_by(spark.range(1000).selectExpr("id % 300 as day", "id"), "day").rdd.getNumPartitions() == 100
    assert session.spread_for_sort(spark.range(1000), "id", rows=10).rdd.getNumPartitions() == 100


def test_kept_tables_go_at_the_end(spark):
    with session.kept_tables(spark) as keep:
        kept = keep(spark.range(10))
        folder = kept.inputFiles()[0].rsplit("/", 1)[0]
        assert kept.count() == 10 and session.path_exists(spark, folder)
    assert not session.path_exists(spark, folder)


def test_exports_are_compressed_and_read_back(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    table = spark.createDataFrame([(1, 'a "b", c'), (2, "two\nlines"), (3, None)], "id int, text string")
    manifest = sinks.export_tables(spark, {"notes": table, "absent": None}, root)
    assert [tuple(r) for r in manifest.collect()] == [("notes", "csv", 3)]
    assert all(f.endswith(".csv.gz") for f in spark.read.options(**sinks.CSV_OPTIONS).csv(f"{root}/notes").inputFiles())


def test_marts_share_one_table_of_station_days(spark, sf0001, monkeypatch):
    made = []
    monkeypatch.setattr(warehouse, "station_days", lambda *a, f=warehouse.station_days: made.append(1) or f(*a))
    pipe = pipeline.Pipeline(spark, sf0001, tempfile.mkdtemp(prefix="marts-"))
    for stage in pipeline.DEPENDENCIES["warehouse_build"]:
        getattr(pipe, stage)()
    pipe.warehouse_build()
    assert len(made) == 1
    expected = Star(spark, sf0001).regional_demand_monthly
    written = spark.read.parquet(pipe.path("warehouse", "regional_demand_monthly"))
    assert Counter(written.collect()) == Counter(expected.collect())

"""Small literal cases for the cleaning, warehouse and report operators."""
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from voltlake.functions.columns import haversine_km, normalize_label, parse_mixed_timestamp
from voltlake.operators import cleaning, geo, regression, reports, warehouse
from voltlake.sources import schemas


def _sessions(spark, rows):
    return spark.createDataFrame(rows, schemas.CHARGE_SESSIONS)


def _session(sid, seq, start, station="S1", energy=Decimal("10.00"), duration=Decimal("60.0"),
             cost=Decimal("5.00"), pay="App"):
    return (sid, station, "c1", start, duration, energy, cost, "CCS", pay, seq, dt.date(2024, 1, 2))


def test_labels(spark):
    df = spark.createDataFrame([(" chademo ",), ("ccs",), ("RFID CARD",), ("AD-HOC QR",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == ["CHAdeMO", "CCS", "RFID Card", "Ad-Hoc Qr", None]
    again = df.select(normalize_label(normalize_label("s")).alias("n")).collect()
    assert [r[0] for r in again] == got


def test_timestamps(spark):
    df = spark.createDataFrame([("03/02/2024 10:15",), ("2024-01-01 08:01:02.123456789",), ("junk",),
                                ("31/02/2024 10:00",), ("2024-01-01T08:01:02",), ("",)], "s string")
    got = [r[0] for r in df.select(parse_mixed_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 2, 3, 10, 15)
    assert got[1] == dt.datetime(2024, 1, 1, 8, 1, 2, 123456)
    assert got[2] is None and got[3] is None and got[5] is None
    assert got[4] == dt.datetime(2024, 1, 1, 8, 1, 2)


def test_broken_first_copy_loses_session(spark):
    raw = _sessions(spark, [_session("A", 1, "ERR"), _session("A", 2, "2024-01-01 10:00:00"),
                            _session("B", 3, "2024-01-01 11:00:00")])
    stations = spark.createDataFrame([("S1", 22)], "station_id string, power_kw int")
    out = cleaning.clean_sessions(raw, stations)
    assert [r.session_id for r in out.collect()] == ["B"]


def test_imputation(spark):
    raw = _sessions(spark, [
        _session("A", 1, "2024-01-01 10:00:00", station="S22", energy=None),
        _session("B", 2, "2024-01-01 10:00:00", station="S300", energy=None),
        _session("C", 3, "2024-01-01 10:00:00", station="nope", energy=None),
        _session("D", 4, "2024-01-01 10:00:00", station="S300", energy=Decimal("120.00")),
    ])
    stations = spark.createDataFrame([("S22", 22), ("S300", 300)], "station_id string, power_kw int")
    got = {r.session_id: (r.energy_kwh, r.imputed) for r in cleaning.impute_energy(raw, stations).collect()}
    assert got["A"] == (Decimal("18.70"), True)
    assert got["B"] == (Decimal("95.00"), True)
    assert got["C"] == (None, False)
    assert got["D"] == (Decimal("120.00"), False)


def test_interpolation_by_position(spark):
    rows = [("c", dt.date(2024, 1, d), v) for d, v in zip(range(1, 7), [None, 1.0, None, None, 4.0, None])]
    df = spark.createDataFrame(rows, "city_key string, date date, t double")
    out = cleaning.interpolate_by_position(df, "t", "city_key", "date").orderBy("date")
    assert [r.t for r in out.collect()] == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_station_payload_defaults(spark):
    body = '[{"ID": 7, "AddressInfo": {"Title": null}, "Connections": []}, {"ID": 8, "OperatorInfo": null}]'
    pages = spark.createDataFrame([("c1", 0, dt.datetime(2026, 1, 1), body), ("c1", 1, dt.datetime(2026, 1, 1),
                                                                               "not json")],
                                  schemas.POI_PAGES)
    cities = spark.createDataFrame([("c1", "C", "X", "XX", Decimal("1.00000"), Decimal("2.00000"), None, "R")],
                                   schemas.EV_CITIES)
    out = {r.station_id: r for r in cleaning.flatten_station_payloads(pages, cities).collect()}
    assert set(out) == {"OCM-7", "OCM-8"}
    r = out["OCM-7"]
    assert (r.power_kw, r.connector_type, r.num_connectors, r.operator) == (22, "Type 2", 1, "Unknown Operator")
    assert r.station_name == "c1-station" and r.latitude == Decimal("1.00000")


def test_weather_payload_alignment(spark):
    body = ('{"daily": {"time": ["2024-01-01", "2024-01-02", "2024-01-03"], '
            '"temperature_2m_mean": [1.25, null], "precipitation_sum": null}}')
    feeds = spark.createDataFrame([("c1", dt.datetime(2026, 1, 1), body), ("c2", dt.datetime(2026, 1, 1), "{")],
                                  schemas.WEATHER_FEEDS)
    rows = cleaning.unnest_weather_payloads(feeds).orderBy("date").collect()
    assert [(r.date.day, r.temp_avg_c, r.precipitation_mm) for r in rows] == [
        (1, Decimal("1.3"), None), (2, None, None), (3, None, None)]


def test_calendar_and_classes(spark):
    d = warehouse.dim_date(spark, dt.date(2024, 12, 30), dt.date(2024, 12, 30)).first()
    assert (d.year, d.iso_week, d.day_of_week, d.is_weekend) == (2024, 1, 1, False)
    df = spark.createDataFrame([(49,), (50,), (149,), (150,), (None,)], "p int")
    got = [r[0] for r in df.select(warehouse.charger_class("p")).collect()]
    assert got == ["Standard (<50kW)", "Fast (50-149kW)", "Fast (50-149kW)", "Ultra-Fast (150kW+)",
                   "Standard (<50kW)"]


def test_utilization_rate_rules(spark):
    sessions = spark.createDataFrame([
        ("a", "S2", dt.date(2024, 1, 1), Decimal("144.0"), Decimal("1.00"), Decimal("1.00")),
        ("b", "S1", dt.date(2024, 1, 1), Decimal("2000.0"), Decimal("1.00"), Decimal("1.00")),
        ("c", "S0", dt.date(2024, 1, 1), Decimal("10.0"), Decimal("1.00"), Decimal("1.00")),
        ("d", "unknown", dt.date(2024, 1, 1), Decimal("10.0"), Decimal("1.00"), Decimal("1.00")),
    ], "session_id string, station_id string, session_date date, duration_min decimal(8,1), "
       "energy_kwh decimal(8,2), cost_eur decimal(8,2)")
    dim = spark.createDataFrame([("S2", 2), ("S1", 1), ("S0", 0)], "station_id string, num_connectors int")
    for c in ["city_key", "city_name", "country", "country_code", "charger_class"]:
        dim = dim.withColumn(c, F.lit(None).cast("string"))
    prices = spark.createDataFrame([], schemas.POWER_PRICES)
    days = warehouse.station_days(sessions, dim, prices)
    got = {r.station_id: r.utilization_rate for r in warehouse.station_utilization(days).collect()}
    assert got == {"S2": Decimal("0.0500"), "S1": Decimal("1.0000"), "S0": Decimal("1.0000"),
                   "unknown": Decimal("1.0000")}


def test_market_growth_example(spark):
    reg = spark.createDataFrame([("XA", dt.date(2024, m, 1), "BEV", t) for m, t in [(1, 9090), (2, 9066), (3, 12578)]],
                                schemas.EV_REGISTRATIONS)
    rows = warehouse.ev_market_growth(reg).orderBy("month").collect()
    assert [r.cumulative_registrations for r in rows] == [9090, 18156, 30734]
    assert [r.mom_growth_pct for r in rows] == [None, Decimal("-0.3"), Decimal("38.7")]


def test_anomaly_example(spark):
    rows = [("S", dt.date(2024, 1, d), None, Decimal("1.0000") if d == 10 else Decimal("0.0000"))
            for d in range(1, 11)]
    rows += [("K", dt.date(2024, 1, d), None, Decimal("0.5000")) for d in range(1, 11)]
    util = spark.createDataFrame(rows, "station_id string, session_date date, city_name string, "
                                       "utilization_rate decimal(10,4)")
    out = regression.utilization_anomalies(util).collect()
    assert len(out) == 1 and out[0].station_id == "S" and abs(out[0].z_utilization - 3.0) < 1e-9


def test_haversine_sanity(spark):
    d = spark.range(1).select(haversine_km(F.lit(59.3293), F.lit(18.0686), F.lit(59.9139), F.lit(10.7522))).first()[0]
    assert 410 < d < 425


def test_demand_weights_example(spark):
    summary = spark.createDataFrame([("a", "c", 9, 1.0, 1.0), ("b", "c", 10, 2.0, 2.0), ("d", "c", 29, 3.0, 3.0)],
                                    "station_id string, city_key string, total_sessions bigint, "
                                    "latitude double, longitude double")
    got = {r.station_id: (r.weight, r.k) for r in geo.demand_weights(summary).collect()}
    assert got == {"a": (1, 2), "b": (2, 2), "d": (3, 2)}


def test_panel_spine_is_weather(spark):
    days = spark.createDataFrame([("c1", dt.date(2024, 1, 2), 1, Decimal("5.00"), Decimal("2.00"))],
                                 "city_key string, session_date date, sessions long, energy decimal(8,2), "
                                 "revenue decimal(8,2)")
    cities = spark.createDataFrame([("c1", "C", "X", "XX", Decimal("1.00000"), Decimal("2.00000"), None, "R")],
                                   schemas.EV_CITIES)
    weather = spark.createDataFrame([("c1", dt.date(2024, 1, 1), 3.0, None, "f")],
                                    "city_key string, date date, temp_avg_c double, precipitation_mm decimal(6,1), "
                                    "source string")
    traffic = spark.createDataFrame([], schemas.ROAD_TRAFFIC)
    prices = spark.createDataFrame([], schemas.POWER_PRICES)
    panel = warehouse.city_daily_demand(days, cities, warehouse.dim_date(spark), weather, traffic, prices).collect()
    assert len(panel) == 1 and panel[0].sessions_count == 0 and panel[0].total_energy_kwh == Decimal("0.00")


def test_busiest_hours_ties_share_rank(spark):
    fct = spark.createDataFrame([(h,) for h in [1, 1, 2, 2, 3]], "session_hour int")
    got = {r.session_hour: r.hour_rank for r in reports.busiest_hours(fct).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_sliced_measures_country_link(spark, sf0001):
    import os
    import pandas as pd

    from voltlake.plans import jobs
    cities = pd.read_parquet(os.path.join(sf0001, "ev_cities.parquet"))
    regs = pd.read_parquet(os.path.join(sf0001, "ev_registrations.parquet"))
    northern = set(cities[cities.region == "Northern"].country_code)
    expected = regs[regs.country_code.isin(northern)].groupby("country_code").registrations.sum().to_dict()
    got = jobs.sliced_measures(spark, sf0001, names=["total_registrations"], by=("country_code",),
                               city_filter=F.col("region") == "Northern")
    assert {r.country_code: r.total_registrations for r in got.collect()} == expected
    both = jobs.sliced_measures(spark, sf0001, names=["total_sessions", "total_registrations"], by=())
    row = both.first()
    assert row.total_registrations == int(regs.registrations.sum())
    assert row.total_sessions == jobs.fct_charging_sessions(spark, sf0001).select("session_id").distinct().count()


def test_salted_join_equals_plain_join(spark):
    from voltlake.operators.joins import hot_keys, salted_join
    # one station holds most rows, one row has no station and one station is unknown
    left_rows = [(f"s{i}", "HUB") for i in range(300)] + [(f"t{i}", f"K{i % 7}") for i in range(70)]
    left_rows += [("u0", None), ("u1", "MISSING")]
    left = spark.createDataFrame(left_rows, "session_id string, station_id string")
    right = spark.createDataFrame([("HUB", 300)] + [(f"K{i}", i) for i in range(7)],
                                  "station_id string, power_kw int")
    assert [r.station_id for r in hot_keys(left, "station_id", 0.1).collect()] == ["HUB"]
    got = sorted(tuple(r) for r in salted_join(left, right, "station_id", salt_by=["session_id"],
                                               salt_buckets=8, hot_fraction=0.1)
                 .select("session_id", "station_id", "power_kw").collect())
    plain = sorted(tuple(r) for r in left.join(right, "station_id", "left")
                   .select("session_id", "station_id", "power_kw").collect())
    assert got == plain


def test_labels_keep_other_letters_and_lose_all_outer_space(spark):
    df = spark.createDataFrame([("\tcafé APP \n",), ("élan vital",)], "s string")
    assert [r[0] for r in df.select(normalize_label("s")).collect()] == ["Café App", "éLan Vital"]


def test_only_whole_json_bodies_give_rows(spark):
    cities = spark.createDataFrame([("c1", Decimal("1.0"), Decimal("2.0"))], "city_key string, latitude decimal(9,5), longitude decimal(9,5)")
    bodies = ['[{"ID": 7}]', '{"ID": 8}', '[{"ID": 9}] and more', '[{"ID": 10}', "", None]
    pages = spark.createDataFrame([("c1", i, None, b) for i, b in enumerate(bodies)], schemas.POI_PAGES)
    assert [r.station_id for r in cleaning.flatten_station_payloads(pages, cities).collect()] == ["OCM-7"]
    bodies = ['{"daily": {"time": ["2024-01-01"]}}', '{"daily": {"time": ["2024-01-02"]}} x', "[]"]
    feeds = spark.createDataFrame([("c1", None, b) for b in bodies], schemas.WEATHER_FEEDS)
    assert [str(r.date) for r in cleaning.unnest_weather_payloads(feeds).collect()] == ["2024-01-01"]


def test_known_temperatures_stay(spark):
    rows = [("c", 1, 5.0), ("c", 1, 7.0), ("c", 2, None), ("c", 2, None), ("c", 3, 9.0), ("c", 4, None), ("d", 1, None)]
    df = spark.createDataFrame(rows, "city_key string, date int, temp double")
    got = sorted((r.city_key, r.date, r.temp) for r in cleaning.interpolate_by_position(df, "temp", "city_key", "date").where("temp is not null").collect())
    assert got == [("c", 1, 5.0), ("c", 1, 7.0), ("c", 2, 8.0), ("c", 2, 8.0), ("c", 3, 9.0), ("c", 4, 9.0)]


def test_equal_means_rank_by_the_next_rule(spark):
    day = dt.date(2024, 1, 1)
    rows = [("s9", "Z", "0.1000", 9), ("s9", "Z", "0.2000", 9), ("s9", "Z", "0.3000", 9), ("s3", "B", "0.2000", 3)]
    util = spark.createDataFrame([(s, c, Decimal(u), n, day) for s, c, u, n in rows],
                                 "station_id string, city_name string, utilization_rate decimal(10,4), sessions_count long, session_date date")
    assert [r.city_name for r in reports.city_utilization_ranking(util).orderBy("rank").collect()] == ["B", "Z"]


def test_repeated_prices_repeat_sessions_in_the_sums(spark):
    day = dt.date(2024, 1, 1)
    sessions = spark.createDataFrame([("S", day, Decimal("30.0"), Decimal("2.50"), None)] * 2,
                                     "station_id string, session_date date, duration_min decimal(8,1), energy_kwh decimal(8,2), cost_eur decimal(8,2)")
    dim = spark.createDataFrame([("S", "c", "C", "X", "XX", "k", 1)], "station_id string, city_key string, city_name string, "
                                "country string, country_code string, charger_class string, num_connectors int")
    prices = spark.createDataFrame([("XX", day, Decimal("1.0"))] * 3, schemas.POWER_PRICES)
    row = warehouse.station_utilization(warehouse.station_days(sessions, dim, prices)).first()
    assert (row.sessions_count, row.total_energy_kwh, row.total_revenue_eur, row.avg_duration_min) == (6, Decimal("15.00"), None, Decimal("30.0"))


def test_stored_steps_give_the_same_sessions_and_counts(spark):
    raw = _sessions(spark, [_session("A", 1, "ERR"), _session("A", 2, "2024-01-01 10:00:00"),
                            _session("B", 3, "01/02/2024 11:00", energy=None), _session("B", 4, "2024-01-01 11:00:00")])
    stations = spark.createDataFrame([("S1", 22)], "station_id string, power_kw int")
    steps = cleaning.session_steps(raw).localCheckpoint()
    assert "start_time" not in steps.columns  # the text isn't shuffled beside the timestamp
    assert cleaning.clean_sessions(raw, stations, steps=steps).collect() == cleaning.clean_sessions(raw, stations).collect()
    counts = {r.metric: r.value for r in cleaning.session_quality_counts(raw, steps).collect()}
    assert (counts["sessions_duplicates_removed"], counts["sessions_unparseable_dropped"], counts["sessions_clean"]) == (2, 1, 1)


def test_sessions_are_sorted_once(spark, capsys):
    raw = _sessions(spark, [_session("A", 2, "2024-01-01 10:00:00"), _session("A", 1, "2024-01-01 11:00:00", energy=None)])
    clean = cleaning.clean_sessions(raw, spark.createDataFrame([("S1", 22)], "station_id string, power_kw int"))
    clean.explain()
    assert capsys.readouterr().out.count("- Window [row_number()") == 1
    assert [(r.session_hour, r.energy_kwh) for r in clean.collect()] == [(11, Decimal("18.70"))]

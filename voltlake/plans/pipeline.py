"""The pipeline stages: builds that write tables, landing, streaming ingest,
exports and the end-to-end run.

Each stage reads the tables written by earlier stages under one output root:

    <out>/clean/{stations,weather,sessions,data_quality_report}
    <out>/warehouse/<table>            twelve star-schema and mart tables
    <out>/results/<name>               model outputs and validation reports
    <out>/exports/<name>               headered CSV / JSON for the BI layer

Every write replaces earlier output, so the whole run can be repeated
without manual cleanup.
"""

from __future__ import annotations

import json
import traceback
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks, fixed_effects, forecasting, geo, regression, reports
from ..session import cut_lineage, kept_tables, path_exists, scratch_path
from ..sources import landing, sinks
from ..streaming import ingest as stream_ingest
from ..streaming.marts import MartRefresh
from . import jobs
from .star import Star

STAGES = ["station_master_build", "weather_master_build", "session_batch_clean", "warehouse_build",
          "warehouse_test_run", "demand_driver_study", "demand_forecast_run", "expansion_site_study",
          "warehouse_export", "demand_model_validation", "forecast_backtest_run", "expansion_stress_test"]

RESULT_TABLES = {
    "demand_drivers_regression": "demand_driver_study",
    "demand_drivers_poisson_fe": "demand_model_validation",
    "charging_demand_forecast": "demand_forecast_run",
    "station_expansion_candidates": "expansion_site_study",
}


# Sessions at unknown or missing stations are a known defect of the export: reported, but no reason to stop.
REPORTING_TESTS = ["relationships_fct_charging_sessions_station_id", "not_null_station_utilization_station_id"]


class DataTestFailure(RuntimeError):
    """Raised when declared data tests fail and publication is blocked."""


class Pipeline:
    """Stages over raw feeds under ``raw_root`` writing under ``out_root``."""

    def __init__(self, spark: SparkSession, raw_root: str, out_root: str, block_on_test_failure: bool = True):
        self.spark = spark
        self.raw_root = raw_root
        self.out = out_root.rstrip("/")
        self.block = block_on_test_failure

    # ------------------------------------------------------------ paths and helpers
    def path(self, *parts: str) -> str:
        return "/".join([self.out, *parts])

    def star(self, clean: bool = True, warehouse: bool = True) -> Star:
        return Star(self.spark, self.raw_root,
                    clean_root=self.path("clean") if clean else None,
                    warehouse_root=self.path("warehouse") if warehouse else None)

    def _result(self, name: str) -> DataFrame | None:
        path = self.path("results", name)
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _write_result(self, name: str, df: DataFrame) -> DataFrame:
        sinks.write_table(df, self.path("results", name))
        return self.spark.read.parquet(self.path("results", name))

    def _write_text(self, name: str, payload: dict) -> None:
        text = json.dumps(payload, default=str, sort_keys=True)
        self.spark.createDataFrame([(text,)], "value string").write.mode("overwrite").text(
            self.path("results", name))

    # ------------------------------------------------------------ stages
    def station_master_build(self) -> DataFrame:
        """Clean station list written to clean/stations; returns it."""
        s = self.star(clean=False, warehouse=False)
        sinks.write_table(s.stations, self.path("clean", "stations"))
        written = self.spark.read.parquet(self.path("clean", "stations"))
        from ..operators.cleaning import station_quality_counts
        sinks.write_table(station_quality_counts(s.station_union, written), self.path("clean", "station_quality"))
        return written

    def weather_master_build(self) -> DataFrame:
        """Clean daily weather written to clean/weather; returns it."""
        s = self.star(clean=False, warehouse=False)
        sinks.write_table(s.weather, self.path("clean", "weather"))
        written = self.spark.read.parquet(self.path("clean", "weather"))
        from ..operators.cleaning import weather_fill_report, weather_union
        union = weather_union(s.raw.weather_feeds, s.raw.weather_daily)
        sinks.write_table(weather_fill_report(union, written), self.path("clean", "weather_quality"))
        return written

    def session_batch_clean(self) -> DataFrame:
        """Clean sessions partitioned by session_date, plus the data quality report."""
        s = self.star(clean=False, warehouse=False)
        stations = self.spark.read.parquet(self.path("clean", "stations"))
        from ..operators.cleaning import clean_sessions, data_quality_report, session_steps
        raw = s.raw.charge_sessions
        with kept_tables(self.spark) as keep:  # the table and the report share one dedup
            steps = keep(session_steps(raw).drop("export_seq", "landed_on"))
            sessions = clean_sessions(raw, stations, steps=steps)
            sinks.write_table(sessions, self.path("clean", "sessions"), partition_by=("session_date",))
            report = data_quality_report(s.station_union, stations, raw, steps)
            sinks.write_table(report, self.path("clean", "data_quality_report"))
        return self.spark.read.parquet(self.path("clean", "sessions")).select(
            "session_id", "station_id", "city_key", "start_time", "duration_min", "energy_kwh", "cost_eur",
            "connector_type", "payment_method", "session_date", "session_hour")

    def warehouse_build(self) -> DataFrame:
        """Dimensions, then facts, then marts, each written to warehouse/<name>."""
        order = Star.WAREHOUSE_TABLES
        counts, days, sessions = [], None, self.star().sessions  # looking up its day folders takes seconds
        with kept_tables(self.spark) as keep:
            for i, name in enumerate(order):
                # each table reads the ones written before it (dimensions, then facts, then marts)
                s = Star(self.spark, self.raw_root, clean_root=self.path("clean"),
                         warehouse_root=self.path("warehouse"), rebuild=order[i:])
                s.sessions = sessions
                if name in Star.FROM_STATION_DAYS:
                    days = s.station_days = keep(s.station_days) if days is None else days
                # The session fact stays in the order of its station join: by day, all of it would move again.
                sinks.write_table(s.table(name), self.path("warehouse", name))
                counts.append((name, self.spark.read.parquet(self.path("warehouse", name)).count()))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def test_tables(self) -> dict[str, DataFrame]:
        s = self.star()
        wh = {n: self.spark.read.parquet(self.path("warehouse", n)) for n in Star.WAREHOUSE_TABLES}
        return {
            "stg_cities": s.raw.ev_cities, "stg_stations": s.stations, "stg_charging_sessions": s.sessions,
            "stg_ev_registrations": s.raw.ev_registrations, "stg_energy_prices": s.raw.power_prices,
            "stg_traffic": s.raw.road_traffic, "stg_weather": s.weather, **wh,
        }

    def warehouse_test_run(self, block: bool | None = None) -> DataFrame:
        """The 25 declared tests; raises ``DataTestFailure`` when blocking and any test fails."""
        results = cut_lineage(checks.run_test_suite(self.test_tables()))
        sinks.write_table(results, self.path("results", "data_tests"))
        block = self.block if block is None else block
        blocking = ~F.col("test_name").isin(*REPORTING_TESTS)
        if block and results.where((F.col("failures") > 0) & blocking).limit(1).count() > 0:
            raise DataTestFailure("declared data tests failed; publication blocked")
        return results

    def demand_driver_study(self) -> DataFrame:
        s = self.star()
        feats = cut_lineage(regression.driver_features(s.city_daily_demand))
        fit = regression.fit_ols(feats, "sessions_count", regression.BASE_DRIVERS)
        table = regression.ols_table(self.spark, fit).select(
            F.col("term").alias("driver"), "coefficient", "p_value", "significant_at_5pct")
        out = self._write_result("demand_drivers_regression", table)
        self._write_result("utilization_anomalies", regression.utilization_anomalies(s.station_utilization))
        summary = regression.ols_fit_summary(self.spark, feats, "sessions_count", regression.BASE_DRIVERS)
        self._write_text("demand_drivers_regression_summary", summary.first().asDict())
        return out

    def demand_forecast_run(self) -> DataFrame:
        s = self.star()
        series = cut_lineage(forecasting.regularize_daily(s.city_daily_demand))
        fc = forecasting.holt_winters_forecast(series, cities=s.raw.ev_cities)
        return self._write_result("charging_demand_forecast", fc)

    def expansion_site_study(self) -> DataFrame:
        s = self.star()
        summary = cut_lineage(reports.station_summary(s.dim_station, s.station_utilization))
        return self._write_result("station_expansion_candidates", geo.expansion_candidates(summary, s.raw.ev_cities))

    def warehouse_export(self) -> DataFrame:
        tables = {n: self.spark.read.parquet(self.path("warehouse", n)) for n in Star.WAREHOUSE_TABLES}
        for name in RESULT_TABLES:
            tables[name] = self._result(name)
        validation = {n: self._result(n) for n in ("parameter_recovery", "data_tests")}
        manifest = sinks.export_tables(self.spark, tables, self.path("exports"), json_tables=validation)
        return manifest.where(F.col("format") == "csv").select("table_name", "row_count")

    def demand_model_validation(self) -> DataFrame:
        s = self.star()
        feats = cut_lineage(regression.driver_features(s.city_daily_demand))
        fit = fixed_effects.fit_counts(feats, "sessions_count", regression.POISSON_DRIVERS)
        effects = self._write_result("demand_drivers_poisson_fe", regression.percent_effects(self.spark, fit))
        self._write_result("demand_model_coefficients", regression.robust_table(self.spark, fit))
        self._write_result("parameter_recovery", regression.parameter_recovery(self.spark, fit))
        disp = regression.pearson_dispersion(feats, fit).first().asDict()
        dw = regression.durbin_watson_by_group(regression.poisson_scored(feats, fit))
        vif = {r["driver"]: r["vif"] for r in regression.variance_inflation(self.spark, feats).collect()}
        corr = regression.driver_correlation(feats).first().asDict()
        self._write_text("demand_model_diagnostics", {
            "dispersion": disp, "durbin_watson_mean": dw.select("mean_over_cities").first()[0],
            "variance_inflation": vif, "congestion_weekend_correlation": corr, "iterations": fit.iterations})
        return effects

    def forecast_backtest_run(self) -> DataFrame:
        s = self.star()
        series = cut_lineage(forecasting.regularize_daily(s.city_daily_demand))
        detail = cut_lineage(jobs.backtest_all_models(series))
        self._write_result("forecast_backtest_detail", detail)
        models = forecasting.BASELINE_MODELS + list(forecasting.HW_MODELS)
        self._write_result("forecast_backtest_by_city", forecasting.backtest_by_city(detail, models))
        return self._write_result("forecast_backtest_summary", forecasting.backtest_summary(detail))

    def expansion_stress_test(self) -> DataFrame:
        s = self.star()
        summary = cut_lineage(reports.station_summary(s.dim_station, s.station_utilization))
        dist = geo.station_centre_distance(s.dim_station, s.raw.ev_cities)
        perm = geo.permutation_test(summary).first().asDict()
        sweep = [r.asDict() for r in geo.threshold_sensitivity(summary).collect()]
        seeds = [r.asDict() for r in geo.seed_stability(summary).collect()]
        rho = [r.asDict() for r in geo.spearman_distance_demand(summary, dist).collect()]
        report = {"permutation_test": perm, "threshold_sensitivity": sweep, "seed_stability": seeds,
                  "spearman": rho}
        self._write_text("geospatial_stress_test", report)
        rows = ([("permutation_test", "observed_flagged", float(perm["observed_flagged"])),
                 ("permutation_test", "null_mean", float(perm["null_mean"])),
                 ("permutation_test", "p_value", float(perm["p_value"]))]
                + [("threshold_sensitivity", f"flagged_at_{r['threshold_km']}km", float(r["flagged"]))
                   for r in sweep]
                + [("seed_stability", f"flagged_seed_{r['seed']}", float(r["flagged"])) for r in seeds]
                + [("spearman", f"rho_{r['scope']}", r["rho"]) for r in rho])
        return self.spark.createDataFrame(rows, "section string, metric string, value double")

    # ------------------------------------------------------------ runs
    def run(self, stages=STAGES) -> DataFrame:
        """Run stages in order, stopping at the first failure; one status row per stage."""
        statuses, failed = [], False
        for i, stage in enumerate(stages, start=1):
            if failed:
                statuses.append((i, stage, "skipped", None))
                continue
            try:
                result = getattr(self, stage)()
                if isinstance(result, DataFrame):
                    result.limit(1).collect()
                statuses.append((i, stage, "succeeded", None))
            except Exception as exc:
                failed = True
                detail = "".join(traceback.format_exception_only(type(exc), exc)).strip()
                statuses.append((i, stage, "failed", detail))
        return self.spark.createDataFrame(statuses, "ordinal int, stage string, status string, error string")


DEPENDENCIES = {
    "station_master_build": [],
    "weather_master_build": [],
    "session_batch_clean": ["station_master_build"],
    "warehouse_build": ["station_master_build", "weather_master_build", "session_batch_clean"],
    "warehouse_export": ["station_master_build", "weather_master_build", "session_batch_clean", "warehouse_build",
                         "warehouse_test_run"],
}


def run_stage(spark: SparkSession, root: str, stage: str, out_root: str | None = None) -> DataFrame:
    """Run one stage (and the builds it reads from) into ``out_root`` (a fresh scratch folder by default)."""
    pipe = Pipeline(spark, root, out_root or scratch_path(spark, "pipeline"), block_on_test_failure=False)
    needs = DEPENDENCIES.get(stage, DEPENDENCIES["warehouse_build"] + ["warehouse_build"])
    for dep in needs:
        getattr(pipe, dep)()
    return getattr(pipe, stage)()


# ------------------------------------------------------------------ query entry points

def station_master_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the clean station list; return it."""
    return run_stage(spark, root, "station_master_build")


def weather_master_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write clean daily weather; return it."""
    return run_stage(spark, root, "weather_master_build")


def session_batch_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the whole session export, write it by session date with the quality report; return it."""
    return run_stage(spark, root, "session_batch_clean")


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the twelve star-schema and mart tables; return their row counts."""
    return run_stage(spark, root, "warehouse_build")


def warehouse_test_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the 25 declared data tests over staged and warehouse tables; one row per test."""
    return run_stage(spark, root, "warehouse_test_run")


def warehouse_export(spark: SparkSession, root: str) -> DataFrame:
    """Export warehouse tables and available results for the BI layer; return the manifest."""
    return run_stage(spark, root, "warehouse_export")


def demand_driver_study(spark: SparkSession, root: str) -> DataFrame:
    """Fit and write the pooled demand regression, anomalies and fit summary; return coefficients."""
    return run_stage(spark, root, "demand_driver_study")


def demand_model_validation(spark: SparkSession, root: str) -> DataFrame:
    """Fit and write the Poisson demand model with its diagnostics; return percentage effects."""
    return run_stage(spark, root, "demand_model_validation")


def demand_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and write 30 days of Holt-Winters demand per city; return the forecast."""
    return run_stage(spark, root, "demand_forecast_run")


def forecast_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    """Backtest five forecast models per city and write the scores; return the summary."""
    return run_stage(spark, root, "forecast_backtest_run")


def expansion_site_study(spark: SparkSession, root: str) -> DataFrame:
    """Cluster stations by demand and write expansion candidates; return them."""
    return run_stage(spark, root, "expansion_site_study")


def expansion_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """Write the expansion stress-test report; return its figures as rows."""
    return run_stage(spark, root, "expansion_stress_test")


def end_to_end_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All twelve stages in order, stopping at the first failure."""
    pipe = Pipeline(spark, root, out_root or scratch_path(spark, "pipeline"))
    return pipe.run().select("ordinal", "stage", "status")


def traffic_master_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build and write clean daily congestion for every city and day; return it."""
    from ..operators.cleaning import clean_traffic
    path = f"{out_root or scratch_path(spark, 'clean')}/traffic"
    sinks.write_table(clean_traffic(Star(spark, root).raw.road_traffic), path)
    return spark.read.parquet(path)


def staging_build(spark: SparkSession, root: str) -> DataFrame:
    """Offer the cleaned sources as views under their staging names; return a catalogue of their columns."""
    s = Star(spark, root)
    weather = s.weather.withColumnRenamed("source", "data_source").withColumn(
        "temp_avg_c", F.col("temp_avg_c").cast("decimal(5,1)"))
    staged = {"stg_cities": s.raw.ev_cities, "stg_stations": s.stations, "stg_charging_sessions": s.sessions,
              "stg_weather": weather, "stg_traffic": s.raw.road_traffic, "stg_energy_prices": s.raw.power_prices,
              "stg_ev_registrations": s.raw.ev_registrations}
    parts = []
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.count_if(F.col(c).isNull()).alias("null_count"))
            for c, t in df.dtypes]).alias("columns"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")))
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "data_type", "row_count", "null_count")


def land_raw_by_date(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land the raw session export as JSON by landing date; rows landed per date."""
    raw = Star(spark, root).raw.charge_sessions
    return landing.land_raw(raw, landing_root or scratch_path(spark, "landing"))


def json_partition_scan(spark: SparkSession, root: str, run_date=None, landing_root: str | None = None) -> DataFrame:
    """Land the export, then scan one landing date (default: the busiest) with the declared schema."""
    landing_root = landing_root or scratch_path(spark, "landing")
    raw = Star(spark, root).raw.charge_sessions
    landing.land_raw(raw, landing_root)
    if run_date is None:
        run_date = landing.busiest_landing_date(landing.read_landed(spark, landing_root))
    return landing.read_landed(spark, landing_root, run_date)


def session_incremental_ingest(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Land the export by day, stream it into the clean session table, return that table."""
    work = work_root or scratch_path(spark, "ingest")
    s = Star(spark, root)
    landing.land_raw(s.raw.charge_sessions, f"{work}/landing")
    sinks.write_table(s.stations, f"{work}/stations")
    stations = spark.read.parquet(f"{work}/stations")
    stream_ingest.ingest(spark, f"{work}/landing", stations, f"{work}/sessions", f"{work}/checkpoint")
    return stream_ingest.read_target(spark, f"{work}/sessions")


def daily_mart_refresh(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Land the export by day, bring the marts up to date with what landed, return the station-day mart."""
    work = work_root or scratch_path(spark, "daily-marts")
    star = Star(spark, root)
    landing.land_raw(star.raw.charge_sessions, f"{work}/landing")
    refresh = MartRefresh(star, f"{work}/landing", f"{work}/marts")
    refresh.run()
    return refresh.station_utilization()


def csv_scan(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Round trip of the raw session export through headered CSV read with the declared schema.

    Empty fields come back as NULL; every other value keeps its declared type.
    """
    from ..sources.schemas import CHARGE_SESSIONS
    from ..sources.tables import read_csv
    path = f"{work_root or scratch_path(spark, 'csv')}/charge_sessions"
    raw = Star(spark, root).raw.charge_sessions
    raw.write.mode("overwrite").options(**sinks.CSV_OPTIONS).csv(path)
    return read_csv(spark, path, CHARGE_SESSIONS)

"""Data checks.  Each returns its violations, so an empty result is a pass.

Checks are single aggregates or anti joins; a whole suite costs one pass per
table plus one anti join per relationship.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import salted_join

SESSION_REQUIRED = ["station_id", "city_key", "duration_min", "energy_kwh", "cost_eur", "payment_method"]


def duplicate_keys(df: DataFrame, cols, check: str, key_value: Column) -> DataFrame:
    """Key values occurring more than once (NULL keys ignored), with their counts."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    return (df.where(not_null).groupBy(key_value.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1")
            .select(F.lit(check).alias("check"), "key_value", "occurrences"))


def check_unique(raw_sessions: DataFrame, raw_stations: DataFrame, panel: DataFrame) -> DataFrame:
    """Repeated session ids, registry station ids and city-day panel grains."""
    return (duplicate_keys(raw_sessions, "session_id", "charge_sessions.session_id", F.col("session_id"))
            .unionByName(duplicate_keys(raw_stations, "station_id", "charge_points.station_id",
                                        F.col("station_id")))
            .unionByName(duplicate_keys(panel, ["city_key", "date"], "city_daily_demand.city_key,date",
                                        F.concat_ws("|", "city_key", F.date_format("date", "yyyy-MM-dd")))))


def check_not_null(raw_sessions: DataFrame, required=tuple(SESSION_REQUIRED)) -> DataFrame:
    """One row per (export_seq, column) where a required column is NULL.

    A single scan emits the missing column names per row; replayed copies
    share an export_seq and collapse in the final distinct.
    """
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    rows = raw_sessions.select("export_seq", "session_id", F.explode(missing).alias("column_name"))
    return rows.dropDuplicates(["export_seq", "column_name"]).select("export_seq", "session_id", "column_name")


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                        keep: tuple = ("session_id", "station_id")) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; busy keys are spread over several tasks."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    rows = child.where(F.col(col).isNotNull()).select(*dict.fromkeys([*keep, col]))
    return salted_join(rows, keys, col, "left_anti").select(*keep)


def check_time_window(sessions: DataFrame, lo: dt.date = dt.date(2024, 1, 1),
                      hi: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Clean sessions starting before ``lo`` or at or after ``hi`` (half-open window)."""
    lo_ts = F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz")
    hi_ts = F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz")
    return (sessions.where((F.col("start_time") < lo_ts) | (F.col("start_time") >= hi_ts))
            .select("session_id", "start_time"))


def check_valid_values(sessions: DataFrame) -> DataFrame:
    """Clean sessions with negative cost or NULL / non-positive energy, one row per rule."""
    rules = F.filter(F.array(
        F.when(F.col("cost_eur") < 0, F.lit("negative_cost")),
        F.when(F.col("energy_kwh").isNull() | (F.col("energy_kwh") <= 0), F.lit("energy_not_positive"))),
        lambda x: x.isNotNull())
    return sessions.select("session_id", F.explode(rules).alias("rule"))


# --------------------------------------------------------------------------- declared test suite

def _not_null_counts(df: DataFrame, table: str, cols) -> DataFrame:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], list(cols), "column_name", "failures").select(
        F.concat(F.lit("not_null_"), F.lit(table), F.lit("_"), F.col("column_name")).alias("test_name"),
        F.lit("not_null").alias("test_type"), F.lit(table).alias("table_name"), "column_name",
        F.col("failures").cast("bigint").alias("failures"))


def _unique_count(df: DataFrame, table: str, col: str) -> DataFrame:
    dup = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.count_if(F.col("_n") > 1).alias("failures")))
    return dup.select(
        F.lit(f"unique_{table}_{col}").alias("test_name"), F.lit("unique").alias("test_type"),
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"))


def _relationship_count(child: DataFrame, table: str, col: str, parent: DataFrame, parent_table: str,
                        field: str) -> DataFrame:
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    used = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    orphans = used.join(keys, col, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))
    return orphans.select(
        F.lit(f"relationships_{table}_{col}").alias("test_name"),
        F.lit("relationships").alias("test_type"), F.lit(table).alias("table_name"),
        F.lit(col).alias("column_name"), F.col("failures").cast("bigint").alias("failures"))


# Declared tests: (table, unique+not_null keys, extra not_null columns).
DECLARED_KEYS = [
    ("stg_cities", "city_key"), ("stg_stations", "station_id"), ("stg_charging_sessions", "session_id"),
    ("dim_city", "city_key"), ("dim_station", "station_id"), ("dim_date", "date_day"),
    ("fct_charging_sessions", "session_id"),
]
DECLARED_NOT_NULL = [
    ("stg_charging_sessions", "duration_min"), ("stg_ev_registrations", "country_code"),
    ("stg_energy_prices", "country_code"), ("stg_traffic", "city_key"), ("stg_weather", "city_key"),
    ("fct_ev_registrations", "country_code"), ("station_utilization", "station_id"),
    ("city_daily_demand", "city_key"), ("city_daily_demand", "date"),
]
DECLARED_RELATIONSHIPS = [
    ("dim_station", "city_key", "dim_city", "city_key"),
    ("fct_charging_sessions", "station_id", "dim_station", "station_id"),
]


def run_test_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """The 25 declared tests, one result row each with failures and status."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in DECLARED_KEYS:
        parts.append(_unique_count(tables[table], table, col))
        by_table.setdefault(table, []).append(col)
    for table, col in DECLARED_NOT_NULL:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        parts.append(_not_null_counts(tables[table], table, cols))
    for table, col, parent, field in DECLARED_RELATIONSHIPS:
        parts.append(_relationship_count(tables[table], table, col, tables[parent], parent, field))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))

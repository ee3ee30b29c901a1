"""Reporting queries: headline figures, rankings, rolling windows and series for charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import attach_single_row, exact_mean


def exact_rate(column: str) -> Column:
    """Aggregate: the mean of decimal rates to 18 places, so equal means compare as equal."""
    return exact_mean(F.col(column).cast("decimal(10,4)"), 18, 28)


def headline_metrics(fct: DataFrame) -> DataFrame:
    """Sessions, distinct stations and cities, total energy and revenue.

    Facts are first reduced per station (map-side partial sums; a station has
    one city), so the distinct counts run over stations, not sessions.
    """
    per_station = fct.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("city_key").alias("_c"),
        F.sum("energy_kwh").alias("_e"),
        F.sum("cost_eur").alias("_r"))
    return per_station.agg(
        F.sum("_n").cast("bigint").alias("sessions"),
        F.count("station_id").cast("bigint").alias("stations"),
        F.count_distinct("_c").cast("bigint").alias("cities"),
        F.sum("_e").cast("decimal(18,2)").alias("total_energy_kwh"),
        F.sum("_r").cast("decimal(18,2)").alias("total_revenue_eur"))


def city_utilization_ranking(util: DataFrame) -> DataFrame:
    """Cities by mean station-day utilisation, highest first (ties by name, NULL last)."""
    agg = util.groupBy("city_name").agg(exact_rate("utilization_rate").alias("_u"))
    w = Window.orderBy(F.col("_u").desc_nulls_last(), F.col("city_name").asc_nulls_last())
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "city_name",
                      F.col("_u").cast("double").alias("avg_utilization"))


def station_summary(stations_dim: DataFrame, util: DataFrame) -> DataFrame:
    """Every station with total sessions and mean utilisation, 0 when idle."""
    per_station = (util.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.sum("sessions_count").alias("_n"),
        exact_rate("utilization_rate").cast("double").alias("_u")))
    j = stations_dim.join(per_station, "station_id", "left")
    return j.select(
        "station_id", "city_key", "city_name", "station_name", "operator", "latitude", "longitude",
        "power_kw", "num_connectors",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_sessions"),
        F.coalesce("_u", F.lit(0.0)).alias("avg_utilization"))


def _city_days(panel: DataFrame) -> DataFrame:
    """One row per city-day of the panel (repeated rows agree on demand)."""
    return panel.groupBy("city_key", "date").agg(F.max("sessions_count").alias("sessions_count"))


def top_cities(panel: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` busiest cities by total panel sessions, each city-day counted once."""
    totals = (_city_days(panel).groupBy("city_key")
              .agg(F.sum("sessions_count").cast("bigint").alias("total_sessions")))
    top = totals.orderBy(F.col("total_sessions").desc(), F.col("city_key").asc()).limit(k)
    w = Window.orderBy(F.col("total_sessions").desc(), F.col("city_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "city_key", "total_sessions")


def rolling_mean(df: DataFrame, value: str, by: str, order_by: str, n: int = 7,
                 name: str | None = None) -> DataFrame:
    """Trailing ``n``-row mean per ``by``; NULL until ``n`` rows exist."""
    w = Window.partitionBy(by).orderBy(order_by).rowsBetween(-(n - 1), 0)
    mean = F.when(F.count(F.col(value)).over(w) == n, F.avg(F.col(value).cast("double")).over(w))
    return df.withColumn(name or f"rolling_{n}d_mean", mean)


def rolling_mean_demand(panel: DataFrame, n: int = 7) -> DataFrame:
    """Trailing 7-day mean of daily sessions per city, by position."""
    return rolling_mean(_city_days(panel), "sessions_count", "city_key", "date", n, "rolling_7d_mean") \
        .select("city_key", "date", "sessions_count", "rolling_7d_mean")


def median_congestion(panel: DataFrame) -> DataFrame:
    """Exact median of non-NULL congestion over all panel rows."""
    return panel.agg(F.median(F.col("congestion_index").cast("double")).alias("median_congestion"))


def busiest_hours(fct: DataFrame) -> DataFrame:
    """Sessions by start hour, ranked (equal counts share a rank)."""
    by_hour = fct.where(F.col("session_hour").isNotNull()).groupBy("session_hour").agg(
        F.count(F.lit(1)).alias("sessions"))
    w = Window.orderBy(F.col("sessions").desc())
    return by_hour.select("session_hour", "sessions", F.rank().over(w).cast("int").alias("hour_rank"))


def underutilized_leaderboard(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least-used stations, idle ones first."""
    order = [F.col("avg_utilization").asc(), F.col("total_sessions").asc(), F.col("station_id").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station_id", "city_key", "total_sessions", "avg_utilization")


def aligned_city_series(panel: DataFrame) -> DataFrame:
    """Every city's panel aligned to one common day list, one array per metric.

    The day list is one bounded array (the calendar of the panel).  Each city's
    grid is exploded from it, values are joined by (city, date), temperature
    and congestion are carried forward (leading gaps take the first known
    value), and arrays are assembled per city in date order.
    """
    per_day = panel.groupBy("city_key", "date").agg(
        F.max("sessions_count").alias("s"),
        F.max(F.round(F.col("total_energy_kwh"), 1).cast("double")).alias("e"),
        F.max(F.round(F.col("total_revenue_eur"), 1).cast("double")).alias("r"),
        F.max(F.round(F.col("temp_avg_c"), 1)).alias("t"),
        F.max(F.round(F.col("precipitation_mm"), 1).cast("double")).alias("p"),
        F.max(F.round(F.col("congestion_index"), 1).cast("double")).alias("c"))
    days = panel.agg(F.sort_array(F.collect_set("date")).alias("days"))
    cities = panel.select("city_key").distinct()
    grid = (attach_single_row(cities, days)
            .select("city_key", F.explode("days").alias("date")))
    g = grid.join(per_day, ["city_key", "date"], "left")
    fwd = Window.partitionBy("city_key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("city_key")
    first_t = F.min_by("t", F.when(F.col("t").isNotNull(), F.col("date"))).over(whole)
    first_c = F.min_by("c", F.when(F.col("c").isNotNull(), F.col("date"))).over(whole)
    g = (g.withColumn("t", F.coalesce(F.last("t", ignorenulls=True).over(fwd), first_t))
         .withColumn("c", F.coalesce(F.last("c", ignorenulls=True).over(fwd), first_c)))
    packed = g.groupBy("city_key").agg(
        F.sort_array(F.collect_list(F.struct(
            "date", F.coalesce("s", F.lit(0)).cast("bigint").alias("s"),
            F.coalesce("e", F.lit(0.0)).alias("e"), F.coalesce("r", F.lit(0.0)).alias("r"),
            F.col("t").alias("t"), F.coalesce("p", F.lit(0.0)).alias("p"), F.col("c").alias("c")))).alias("v"))
    return attach_single_row(packed, days).select(
        "city_key", "days",
        F.col("v.s").alias("sessions"), F.col("v.e").alias("energy"), F.col("v.r").alias("revenue"),
        F.col("v.t").alias("temperature"), F.col("v.p").alias("precipitation"),
        F.col("v.c").alias("congestion"))


def actual_vs_forecast(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """One series per city: actual daily sessions, then the forecast, tagged by type."""
    actual = series.select("city_key", "date", F.col("sessions_count").cast("double").alias("sessions"),
                           F.lit("actual").alias("type"))
    fc = forecast.select("city_key", "date", F.col("forecast_sessions").alias("sessions"),
                         F.lit("forecast").alias("type"))
    return actual.unionByName(fc)

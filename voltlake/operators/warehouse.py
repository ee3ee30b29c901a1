"""Star schema and analytic marts.

Marts sum sessions per station and day before they meet any dimension.  Only the session
fact itself joins every session to its station, in a shuffle join that is salted on busy
stations (see ``operators.joins``).  No join forces a broadcast: Spark measures the sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .joins import salted_join

SERVICE_START = dt.date(2024, 1, 1)
SERVICE_END = dt.date(2025, 12, 31)

# Charger classes by rated power: lower bound in kW and label, highest first.
CHARGER_CLASSES = [(150, "Ultra-Fast (150kW+)"), (50, "Fast (50-149kW)")]
STANDARD_CLASS = "Standard (<50kW)"


def dim_city(cities: DataFrame) -> DataFrame:
    """City dimension: the staged city sheet."""
    return cities.select("city_key", "city_name", "country", "country_code", "latitude", "longitude",
                         "population_millions", "region")


def dim_date(spark: SparkSession, start: dt.date = SERVICE_START, end: dt.date = SERVICE_END) -> DataFrame:
    """Inclusive calendar spine with ISO week and weekday (1 = Monday)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    dow = ((F.dayofweek("date_day") + 5) % 7 + 1).cast("int")
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.weekofyear("date_day").alias("iso_week"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def charger_class(power_kw) -> F.Column:
    col = F.col(power_kw) if isinstance(power_kw, str) else power_kw
    out = F.lit(STANDARD_CLASS)
    for bound, label in reversed(CHARGER_CLASSES):
        out = F.when(col >= bound, F.lit(label)).otherwise(out)
    return out


def dim_station(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Clean stations with city attributes and charger class."""
    c = cities.select("city_key", "city_name", "country", "country_code", "region")
    return stations.join(c, "city_key", "left").select(
        "station_id", "station_name", "city_key", "city_name", "country", "country_code", "region",
        "operator", "latitude", "longitude", "num_connectors", "connector_type", "power_kw",
        charger_class("power_kw").alias("charger_class"), "data_source")


def fct_charging_sessions(sessions: DataFrame, stations_dim: DataFrame, prices: DataFrame,
                          hot_from: DataFrame | None = None) -> DataFrame:
    """Session fact with the station's attributes, effective and wholesale price.

    City, country, region, operator and class come from the station (NULL for
    unknown stations); a repeated price row repeats the session, as a left join does.
    The station join spreads busy stations over several tasks.
    """
    st = stations_dim.select("station_id", "city_key", "country_code", "region", "operator", "charger_class")
    s = sessions.drop("city_key")
    joined = salted_join(s, st, "station_id", "left", salt_by=["session_id"], hot_from=hot_from)
    p = prices.select(F.col("country_code").alias("_pc"), F.col("date").alias("_pd"),
                                  "price_eur_per_mwh")
    joined = joined.join(p, (joined["country_code"] == p["_pc"]) & (joined["session_date"] == p["_pd"]), "left")
    eff = F.when(F.col("energy_kwh") != 0, F.round(F.try_divide("cost_eur", "energy_kwh"), 4))
    wholesale = F.round(F.col("price_eur_per_mwh") / F.lit(1000).cast("decimal(4,0)"), 4)
    return joined.select(
        "session_id", "station_id", "city_key", "country_code", "region", "operator", "charger_class",
        "session_date", "session_hour", "start_time", "duration_min", "energy_kwh", "cost_eur",
        eff.cast("decimal(12,4)").alias("effective_price_eur_per_kwh"),
        wholesale.cast("decimal(12,4)").alias("wholesale_price_eur_per_kwh"),
        "connector_type", "payment_method")


def fast_charger_sessions(fct: DataFrame) -> DataFrame:
    """Session facts at Fast or Ultra-Fast stations (unknown stations excluded)."""
    return fct.where(F.col("charger_class").isNotNull() & (F.col("charger_class") != STANDARD_CLASS))


def station_days(sessions: DataFrame, stations_dim: DataFrame, prices: DataFrame) -> DataFrame:
    """Sums of the session fact for each station and day with sessions, without building the fact.

    Sessions are summed first, so only station-days meet stations and prices.  A repeated
    price row repeats every session of its country and day in the fact; the sums are
    multiplied by the number of copies instead, all but ``distinct_sessions``.
    """
    daily = sessions.groupBy("station_id", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("energy_kwh").alias("energy"), F.count("energy_kwh").alias("with_energy"),
        F.sum("cost_eur").alias("revenue"),
        F.sum("duration_min").alias("minutes"), F.count("duration_min").alias("with_minutes"))
    stations = stations_dim.select("station_id", "city_key", "city_name", "country", "country_code", "charger_class",
                                   "num_connectors")
    copies = prices.groupBy("country_code", F.col("date").alias("session_date")).agg(F.count(F.lit(1)).alias("copies"))
    joined = daily.join(stations, "station_id", "left").join(copies, ["country_code", "session_date"], "left")
    times = F.coalesce("copies", F.lit(1))
    whole = times.cast("decimal(10,0)")
    return joined.withColumn("distinct_sessions", F.col("sessions")).withColumns({
        **{c: F.col(c) * times for c in ("sessions", "with_energy", "with_minutes")},
        **{c: (F.col(c) * whole).cast("decimal(28,2)") for c in ("energy", "revenue", "minutes")}}).drop("copies")


def _mean(total: str, count: str, scale: int) -> F.Column:
    """An exact decimal mean, rounded half up."""
    return F.round(F.try_divide(F.col(total), F.col(count).cast("decimal(20,0)")), scale).cast(f"decimal(10,{scale})")


def station_utilization(days: DataFrame) -> DataFrame:
    """Per station and day with sessions: counts, sums, mean duration, utilisation.

    utilisation = min(total minutes / (1440 x connectors), 1), 1.0 when the
    connector count is 0, NULL or the station unknown.
    """
    capacity = (F.lit(1440) * F.col("num_connectors")).cast("decimal(20,0)")
    rate = F.least(F.round(F.try_divide(F.col("minutes"), F.when(capacity != 0, capacity)), 4),
                   F.lit(1).cast("decimal(10,4)"))
    return days.select(
        "station_id", "city_key", "city_name", "country", "country_code", "charger_class", "session_date",
        F.col("sessions").alias("sessions_count"),
        F.col("energy").cast("decimal(18,2)").alias("total_energy_kwh"),
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue_eur"),
        _mean("minutes", "with_minutes", 1).alias("avg_duration_min"),
        rate.cast("decimal(10,4)").alias("utilization_rate"))


def regional_demand_monthly(days: DataFrame) -> DataFrame:
    """Monthly demand per country and city (both from the station)."""
    sums = [F.sum(c).alias(c) for c in ("sessions", "energy", "with_energy", "revenue", "minutes", "with_minutes")]
    return (days.groupBy("country_code", "city_key", F.trunc("session_date", "month").alias("month"))
            .agg(*sums, F.count_distinct("station_id").alias("active_stations"))
            .select("country_code", "city_key", "month", F.col("sessions").alias("sessions_count"),
                    F.col("energy").cast("decimal(18,2)").alias("total_energy_kwh"),
                    F.col("revenue").cast("decimal(18,2)").alias("total_revenue_eur"),
                    _mean("energy", "with_energy", 2).alias("avg_energy_kwh_per_session"),
                    _mean("minutes", "with_minutes", 1).alias("avg_duration_min"), "active_stations"))


def registrations_by_type(reg: DataFrame) -> DataFrame:
    """BEV, PHEV and total registrations per country-month (absent type = 0)."""
    return reg.groupBy("country_code", "month").agg(
        F.coalesce(F.sum(F.when(F.col("ev_type") == "BEV", F.col("registrations"))), F.lit(0))
        .cast("bigint").alias("bev_registrations"),
        F.coalesce(F.sum(F.when(F.col("ev_type") == "PHEV", F.col("registrations"))), F.lit(0))
        .cast("bigint").alias("phev_registrations"),
        F.sum("registrations").cast("bigint").alias("total_registrations"))


def ev_market_growth(reg: DataFrame) -> DataFrame:
    """Registrations by type with running total and growth against the previous row (percent)."""
    by_type = registrations_by_type(reg)
    w = Window.partitionBy("country_code").orderBy("month")
    prev = F.lag("total_registrations").over(w).cast("decimal(20,0)")
    growth = F.when(prev != 0, F.round(
        F.col("total_registrations").cast("decimal(20,0)") * 100 / prev - 100, 1))
    return by_type.select(
        "country_code", "month", "bev_registrations", "phev_registrations", "total_registrations",
        F.sum("total_registrations").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("cumulative_registrations"),
        growth.cast("decimal(10,1)").alias("mom_growth_pct"))


def city_daily_demand(days: DataFrame, cities: DataFrame, dates: DataFrame, weather: DataFrame,
                      traffic: DataFrame, prices: DataFrame) -> DataFrame:
    """City-day panel on the weather spine: zero-filled demand beside context.

    Station-days are reduced to city-days before any join, so every join here works on
    calendar-sized inputs regardless of the session volume.
    """
    spine = weather.select("city_key", "date").distinct()
    demand = (days.where(F.col("city_key").isNotNull())
              .groupBy("city_key", F.col("session_date").alias("date")).agg(
                  F.sum("sessions").alias("_n"),
                  F.sum("energy").alias("_e"),
                  F.sum("revenue").alias("_r")))
    c = cities.select("city_key", "city_name", "country", "country_code")
    d = dates.select(F.col("date_day").alias("date"), "day_of_week", "is_weekend")
    w = weather.select("city_key", "date", "temp_avg_c", "precipitation_mm")
    t = traffic.select("city_key", "date", "congestion_index")
    p = prices.select("country_code", "date", "price_eur_per_mwh")
    panel = (spine.join(demand, ["city_key", "date"], "left")
             .join(c, "city_key", "left")
             .join(d, "date", "left")
             .join(w, ["city_key", "date"], "left")
             .join(t, ["city_key", "date"], "left")
             .join(p, ["country_code", "date"], "left"))
    return panel.select(
        "city_key", "city_name", "country", "country_code", "date", "day_of_week", "is_weekend",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("sessions_count"),
        F.coalesce("_e", F.lit(0)).cast("decimal(18,2)").alias("total_energy_kwh"),
        F.coalesce("_r", F.lit(0)).cast("decimal(18,2)").alias("total_revenue_eur"),
        F.col("temp_avg_c").cast("double").alias("temp_avg_c"),
        "precipitation_mm", "congestion_index", "price_eur_per_mwh")

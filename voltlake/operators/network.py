"""What the charging network earns, how busy it is and how it keeps up with the vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio


def charging_margin_monthly(sessions: DataFrame, stations_dim: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue over the wholesale cost of the energy sold, per country, charger class and month.

    Amounts cover priced sessions only: those with a cost, an energy and a wholesale price.
    Sessions are summed per station and day before they meet prices; a repeated price row
    counts its sessions again, as in the session fact.
    """
    known = F.col("cost_eur").isNotNull() & F.col("energy_kwh").isNotNull()
    daily = sessions.groupBy("station_id", "session_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(known).alias("known"),
        F.sum(F.when(known, F.col("energy_kwh"))).alias("energy"), F.sum(F.when(known, F.col("cost_eur"))).alias("revenue"))
    per_kwh = F.round(F.col("price_eur_per_mwh") / F.lit(1000).cast("decimal(4,0)"), 4).cast("decimal(12,4)")
    priced = prices.select("country_code", F.col("date").alias("session_date"), per_kwh.alias("price"))
    rows = (daily.join(stations_dim.select("station_id", "country_code", "charger_class"), "station_id", "left")
            .join(priced, ["country_code", "session_date"], "left"))
    has_price = F.col("price").isNotNull()
    sums = rows.groupBy("country_code", "charger_class", F.trunc("session_date", "month").alias("month")).agg(
        F.sum("n").alias("sessions_count"), F.sum(F.when(has_price, F.col("known")).otherwise(0)).alias("priced_sessions"),
        F.sum(F.when(has_price, F.col("energy"))).cast("decimal(18,2)").alias("energy_kwh"),
        F.sum(F.when(has_price, F.col("revenue"))).cast("decimal(18,2)").alias("revenue_eur"),
        F.sum(F.col("energy").cast("decimal(18,2)") * F.col("price")).cast("decimal(24,6)").alias("wholesale_cost_eur"))
    margin = (F.col("revenue_eur") - F.col("wholesale_cost_eur")).cast("decimal(24,6)")
    return sums.withColumn("margin_eur", margin).withColumn(
        "margin_eur_per_kwh", safe_ratio("margin_eur", "energy_kwh"))


def ev_charging_coverage(growth: DataFrame, stations_dim: DataFrame, days: DataFrame) -> DataFrame:
    """Vehicles per connector and sessions per vehicle, by country and month of registrations."""
    connectors = stations_dim.groupBy("country_code").agg(
        F.coalesce(F.sum("num_connectors"), F.lit(0)).alias("connectors"))
    sessions = days.groupBy("country_code", F.trunc("session_date", "month").alias("month")).agg(
        F.sum("distinct_sessions").alias("sessions"))
    joined = (growth.select("country_code", "month", "cumulative_registrations")
              .join(connectors, "country_code", "left").join(sessions, ["country_code", "month"], "left")
              .fillna(0, ["connectors", "sessions"]))
    return joined.select(
        "country_code", "month", "cumulative_registrations", "connectors", "sessions",
        safe_ratio("cumulative_registrations", "connectors").alias("evs_per_connector"),
        safe_ratio("sessions", "cumulative_registrations").alias("sessions_per_ev"))


def station_occupancy(sessions: DataFrame, stations_dim: DataFrame) -> DataFrame:
    """Most sessions in progress at once per station, when that was, and minutes with all connectors taken.

    Every start adds one and every end takes one away.  The running count is taken within each
    station and day, on top of what was in progress when the day began, so a busy station's
    sessions are never ordered in one task.
    """
    length = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("duration_min") * 60)
    changes = sessions.where(F.col("station_id").isNotNull()).select("station_id", F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("start_time") + length).alias("at"), F.lit(-1).alias("change")))).alias("e"))
    instants = changes.groupBy("station_id", F.to_date("e.at").alias("day"), F.col("e.at").alias("at")).agg(
        F.sum("e.change").alias("change"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    days = instants.groupBy("station_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        "station_id", "day", (F.sum("change").over(by_day) - F.col("change")).alias("before"),
        F.lead("first").over(by_day).alias("next_day"))
    in_day = Window.partitionBy("station_id", "day").orderBy("at")
    counts = (instants.withColumn("busy", F.sum("change").over(in_day)).withColumn("next", F.lead("at").over(in_day))
              .join(days, ["station_id", "day"])
              .withColumn("busy", F.col("busy") + F.col("before")).withColumn("next", F.coalesce("next", "next_day"))
              .join(stations_dim.select("station_id", "city_key", "num_connectors"), "station_id", "left"))
    full = F.when(F.col("busy") >= F.col("num_connectors"),
                  F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next")) / F.lit(60e6)).otherwise(0.0)
    return counts.groupBy("station_id").agg(
        F.first("city_key").alias("city_key"), F.first("num_connectors").alias("num_connectors"),
        F.max("busy").alias("peak_sessions"), F.min_by("at", F.struct(-F.col("busy"), F.col("at"))).alias("peak_at"),
        F.sum(full).alias("_full")).select(
        "station_id", "city_key", "num_connectors", "peak_sessions", "peak_at",
        F.when(F.col("num_connectors") > 0, F.col("_full")).alias("full_minutes"))


def hourly_grid_load(sessions: DataFrame, stations_dim: DataFrame) -> DataFrame:
    """Energy that charging draws per city and clock hour, which is also the mean load in kW.

    A session draws its energy evenly from its start to its end; sessions without an energy are
    left out.  Hours are summed per station before they meet the cities, so a busy station
    doesn't weigh on the join.  Sessions at unknown stations share a NULL city.
    """
    seconds = F.minute("start_time") * 60 + F.date_part(F.lit("SECOND"), "start_time").cast("double")
    drawn = sessions.where(F.col("energy_kwh").isNotNull()).select(
        "station_id", F.col("energy_kwh").cast("double").alias("energy"), (F.col("duration_min") * 60).cast("double").alias("length"),
        seconds.alias("from"),  # within its first hour
        (F.col("start_time") - F.make_dt_interval(mins=F.minute("start_time"), secs=F.date_part(F.lit("SECOND"), "start_time"))).alias("first"))
    end = F.col("from") + F.col("length")
    hours = drawn.select("*", F.explode(F.sequence(F.lit(0), F.ceil(end / 3600).cast("int") - 1)).alias("hour"))
    inside = F.least(end, (F.col("hour") + 1) * 3600.0) - F.greatest(F.col("from"), F.col("hour") * 3600.0)
    by_station = hours.groupBy("station_id", (F.col("first") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("energy") * inside / F.col("length")).alias("energy_kwh"))
    return by_station.join(stations_dim.select("station_id", "city_key"), "station_id", "left").groupBy("city_key", "hour_start").agg(
        F.sum("sessions").alias("sessions"), F.sum("energy_kwh").alias("energy_kwh"))


def station_expansion_report(summary: DataFrame, cities: DataFrame, days: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cities in the order in which new sites pay off: those with candidates first, then by growth of demand."""
    year = F.year("session_date")
    demand = days.groupBy("city_key").agg(*[
        F.coalesce(F.sum(F.when(year == y, F.col("distinct_sessions"))), F.lit(0)).alias(f"sessions_{y}") for y in (2024, 2025)])
    sites = candidates.groupBy("city_key").agg(F.count_if("expansion_candidate").alias("candidate_sites"))
    growth = safe_ratio(F.col("sessions_2025") - F.col("sessions_2024"), "sessions_2024")
    rows = (summary.select("city_key").where("city_key is not null").distinct()
            .join(cities.select("city_key", "city_name"), "city_key", "left")
            .join(sites, "city_key", "left").join(demand, "city_key", "left")
            .fillna(0, ["candidate_sites", "sessions_2024", "sessions_2025"]).withColumn("sessions_growth", growth))
    order = Window.orderBy(F.col("candidate_sites") == 0, F.col("sessions_growth").desc_nulls_last(), "city_key")
    return rows.select("city_key", "city_name", "candidate_sites", "sessions_2024", "sessions_2025", "sessions_growth",
                       F.row_number().over(order).cast("int").alias("priority"))

"""Sessions beside the wholesale prices of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import salted_join
from .warehouse import SERVICE_END, SERVICE_START


def daily_prices(prices: DataFrame) -> DataFrame:
    """One price per country and day: the largest one that is known."""
    return prices.where(F.col("price_eur_per_mwh").isNotNull()).groupBy("country_code", "date").agg(
        F.max("price_eur_per_mwh").alias("price_eur_per_mwh"))


def price_as_of(sessions: DataFrame, stations_dim: DataFrame, prices: DataFrame, hot_from: DataFrame | None = None) -> DataFrame:
    """Every session with the wholesale price last known on its day, and how old that price is.

    Each price holds until the day before the next one, so a country has one price for every
    day between its first and last.  Sessions join that calendar by country and day, without a
    range join, and later days take the last price, which comes with the session's station.
    """
    known = daily_prices(prices).select("country_code", "date", F.struct(
        F.col("date").alias("price_date"), "price_eur_per_mwh").alias("price"))
    following = F.lead("date").over(Window.partitionBy("country_code").orderBy("date"))
    calendar = known.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("date"))).select(
        "country_code", "price", F.explode(F.sequence("date", "until")).alias("session_date"))

    last = known.groupBy("country_code").agg(F.max("price").alias("last"))
    stations = stations_dim.select("station_id", "country_code").join(last, "country_code", "left")
    named = salted_join(sessions.select("session_id", "station_id", "session_date"), stations, "station_id", "left",
                        salt_by=["session_id"], hot_from=hot_from)
    price = F.coalesce("price", F.when(F.col("session_date") > F.col("last.price_date"), F.col("last")))
    return named.join(calendar, ["country_code", "session_date"], "left").withColumn("price", price).select(
        "session_id", "country_code", "session_date", "price.price_date", "price.price_eur_per_mwh",
        F.date_diff("session_date", "price.price_date").alias("price_age_days"))


def price_response(station_days: DataFrame, cities: DataFrame, prices: DataFrame) -> DataFrame:
    """How many more sessions each city has on days of high prices than on days of low ones.

    Only days of one month and weekday are compared, so season and weekly rhythm cancel out.
    Within such a group, days above its median price are high and those below it low.  The
    spread of the groups' differences gives the error of the mean.  ``day_of_week`` 0 stands
    for all days.
    """
    demand = station_days.groupBy("city_key", F.col("session_date").alias("date")).agg(
        F.sum("distinct_sessions").alias("sessions"))
    days = (daily_prices(prices).where(F.col("date").between(SERVICE_START, SERVICE_END))
            .join(cities.select("city_key", "country_code"), "country_code")
            .join(demand, ["city_key", "date"], "left")
            .select("city_key", F.trunc("date", "month").alias("month"), (F.weekday("date") + 1).alias("day_of_week"),
                    F.col("price_eur_per_mwh").cast("double").alias("price"), F.coalesce("sessions", F.lit(0)).alias("sessions")))
    group = ["city_key", "month", "day_of_week"]
    against = F.col("price") - F.percentile("price", 0.5).over(Window.partitionBy(*group))
    groups = days.withColumn("against", against).groupBy(*group).agg(
        F.avg(F.when(F.col("against") < 0, F.col("sessions"))).alias("low"),
        F.avg(F.when(F.col("against") > 0, F.col("sessions"))).alias("high")).where("low is not null and high is not null")
    each = groups.withColumn("day_of_week", F.explode(F.array("day_of_week", F.lit(0))))
    found = each.groupBy("city_key", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_groups"), F.avg("low").alias("low_sessions"), F.avg("high").alias("high_sessions"),
        F.stddev_samp(F.col("high") - F.col("low")).alias("spread"))
    shift = F.col("high_sessions") - F.col("low_sessions")
    return found.select(
        "city_key", "day_of_week", "n_groups", "low_sessions", "high_sessions", shift.alias("shift"),
        F.when(F.col("low_sessions") != 0, shift / F.col("low_sessions")).alias("shift_share"),
        F.when(F.col("n_groups") > 1, F.col("spread") / F.sqrt("n_groups")).alias("std_error"))

"""Chargers that may be broken, by how long they stay silent against their usual rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .warehouse import SERVICE_END, SERVICE_START

#: A spell is suspicious if fewer than this many as long would come by chance.
UNLIKELY = 0.01


def connector_reliability(sessions: DataFrame, stations_dim: DataFrame) -> DataFrame:
    """Each station's longest run of days without sessions, and how many such runs chance alone would bring.

    Sessions count within the service window.  If they come at random at the station's own
    rate, a silent spell of n days follows a busy day with probability exp(-rate * n); times
    the number of busy days, that is the number of spells to expect.  A rarely used station
    is thus not suspect for being quiet, and one that fell silent for good can be.

    Sessions are counted per station and day before anything is ordered, so a station has at
    most one row per day of the window, however busy it is.
    """
    end = F.lit(SERVICE_END)
    days = (sessions.where(F.col("station_id").isNotNull() & F.col("session_date").between(SERVICE_START, SERVICE_END))
            .groupBy("station_id", "session_date").agg(F.count(F.lit(1)).alias("n")))
    following = F.lead("session_date", 1).over(Window.partitionBy("station_id").orderBy("session_date"))
    silent = F.date_diff(F.coalesce(following, F.date_add(end, 1)), "session_date") - 1
    spells = days.withColumn("spell", F.struct(
        silent.alias("days"), (-F.unix_date("session_date")).alias("earlier"), F.date_add("session_date", 1).alias("start")))
    found = spells.groupBy("station_id").agg(
        F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("busy_days"), F.min("session_date").alias("first_day"),
        F.max("spell").alias("longest"))
    rate = F.col("sessions") / (F.date_diff(end, "first_day") + 1)
    expected = F.col("busy_days") * F.exp(-F.col("sessions_per_day") * F.col("silent_days"))
    return (found.join(stations_dim.select("station_id", "city_key"), "station_id", "left")
            .withColumns({"sessions_per_day": rate, "silent_days": F.col("longest.days")})
            .withColumn("expected_spells", expected)
            .select("station_id", "city_key", "sessions", "sessions_per_day",
                    F.when(F.col("silent_days") > 0, F.col("longest.start")).alias("silent_from"), "silent_days",
                    "expected_spells", (F.col("expected_spells") < UNLIKELY).alias("suspect")))

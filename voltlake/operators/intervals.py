"""Session forecasts with the range to plan for.

The forecast is the level of the last four weeks with the weekly rhythm of the last year.
How far such forecasts were off in the six 30-day windows before says how wide the range has
to be; errors are taken relative to the root of the forecast, as counts scatter that way.
All series are calendar-sized, and every step is a window or a join by city and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .forecasting import HORIZON

#: Windows whose errors set a range, and windows in which ranges are tried out.
WINDOWS = 6
#: Days that a series needs, so that the earliest of these windows still has four weeks before it.
SHORTEST = 395


def _forecasts(series: DataFrame) -> DataFrame:
    """Forecasts made at the end of each series (``window`` 0) and at 12 earlier days, 30 days apart."""
    by_date = Window.partitionBy("city_key").orderBy("date")
    weekday = Window.partitionBy("city_key", F.dayofweek("date")).orderBy("date").rowsBetween(-51, 0)
    back = F.row_number().over(Window.partitionBy("city_key").orderBy(F.col("date").desc())) - 1
    days = (series.withColumn("_usual", F.avg("sessions_count").over(weekday))
            .withColumn("_level", F.avg("sessions_count").over(by_date.rowsBetween(-27, 0)))
            .withColumn("_week", F.collect_list("_usual").over(by_date.rowsBetween(-6, 0)))
            .withColumn("_length", F.count(F.lit(1)).over(Window.partitionBy("city_key")))
            .withColumn("_back", back))
    origins = days.where((F.col("_length") >= SHORTEST) & (F.col("_back") % HORIZON == 0)
                         & (F.col("_back") <= 2 * WINDOWS * HORIZON))
    steps = origins.select("city_key", "date", "_level", "_week", (F.col("_back") / HORIZON).cast("int").alias("window"),
                           F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"))
    mean = F.aggregate("_week", F.lit(0.0), lambda total, x: total + x) / 7
    rhythm = F.when(mean > 0, F.get("_week", (F.col("step") - 1) % 7) / mean).otherwise(1.0)
    return steps.select("city_key", "window", F.date_add("date", F.col("step")).alias("date"),
                        F.col("_level").alias("recent_mean"), (F.col("_level") * rhythm).alias("forecast"))


def forecast_intervals(series: DataFrame, share: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """The next 30 days per city with bounds that hold ``share`` of the actual counts, and how earlier bounds did.

    ``series`` has one row per city and day without gaps; cities with under 395 days get no
    forecast.  The second table covers the last six windows: per city the share of days within
    the bounds, and the absolute errors of the forecast and of the mean of the 28 days before.
    Each window's bounds rest on earlier windows alone.
    """
    made = _forecasts(series).join(series.select("city_key", "date", F.col("sessions_count").alias("actual")),
                                   ["city_key", "date"], "left")
    scale = F.sqrt(F.col("forecast") + 1)
    served = F.explode(F.sequence(F.greatest(F.col("window") - WINDOWS, F.lit(0)), F.least(F.col("window") - 1, F.lit(WINDOWS))))
    errors = made.where("window > 0").select("city_key", ((F.col("actual") - F.col("forecast")) / scale).alias("error"),
                                             served.alias("window"))
    tails = errors.groupBy("city_key", "window").agg(
        F.percentile("error", F.array(F.lit((1 - share) / 2), F.lit((1 + share) / 2))).alias("tails"))
    ranged = made.join(tails, ["city_key", "window"]).select(
        "*", F.greatest(F.least(F.col("forecast") + F.col("tails")[0] * scale, F.col("forecast")), F.lit(0.0)).alias("lower"),
        F.greatest(F.col("forecast") + F.col("tails")[1] * scale, F.col("forecast")).alias("upper"))
    future = ranged.where("window = 0").select("city_key", "date", F.col("forecast").alias("sessions_forecast"), "lower", "upper")
    tried = ranged.where("window > 0").groupBy("city_key").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("share_within"),
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("forecast_error"),
        F.sum(F.abs(F.col("actual") - F.col("recent_mean"))).alias("recent_mean_error"))
    return future, tried

"""Where people charge over time: active stations of any period, and lasting shifts between cities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread_for_compute
from .warehouse import SERVICE_END, SERVICE_START

#: A sketch has 2 ** 12 registers: at most about 4 KB, and a standard error of 1.6%.
SKETCH_BITS = 12


def daily_station_sketches(sessions: DataFrame, stations_dim: DataFrame) -> DataFrame:
    """One sketch per city and day of the stations that were active: small, and made to be merged."""
    active = sessions.select("station_id", "session_date").distinct()
    return (active.join(stations_dim.select("station_id", "city_key"), "station_id")
            .groupBy("city_key", "session_date").agg(F.hll_sketch_agg("station_id", SKETCH_BITS).alias("stations")))


def active_stations(sketches: DataFrame) -> DataFrame:
    """Distinct active stations per city for each month, quarter and year, from daily sketches alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("session_date", p).alias("period_start"))
                                  for p in ("month", "quarter", "year")]))
    return (sketches.select("city_key", "stations", periods.alias("p"))
            .groupBy("city_key", "p.period", "p.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("active_stations")))


def segments(values: np.ndarray) -> list[tuple[int, int]]:
    """Cuts a series into runs around their own means; first and last index of each run.

    The best cuts minimise the squared deviations plus three times the noise per cut, weighted
    by the log of the length.  Noise is judged from neighbouring values, so shifts don't inflate
    it.  Of equally good solutions the one with fewest cuts counts, then the earliest.
    """
    n = len(values)
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    level = values - values.mean()
    sums, squares = np.concatenate([[0], level.cumsum()]), np.concatenate([[0], (level ** 2).cumsum()])
    same = 1e-12 * max(squares[-1], 1e-300)  # differences below this are rounding
    cost, cuts, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -price, -1
    for end in range(1, n + 1):
        size = end - np.arange(end)
        inner = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size
        total = cost[:end] + np.maximum(inner, 0) + price
        best = np.flatnonzero(total <= total.min() + same)
        start[end] = best[np.argmin(cuts[best])]  # the first one of those with fewest cuts
        cost[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    found, end = [], n
    while end:
        found.append((int(start[end]), end - 1))
        end = int(start[end])
    return found[::-1]


def demand_breaks(station_days: DataFrame) -> DataFrame:
    """The dates at which a city's share of all sessions changed its level, as segments with their mean share.

    Shares leave out season, weekday and growth, which all cities have in common.  A city's
    series has one value per day of the service window, so it fits into one task at any size.
    """
    known = station_days.where(F.col("city_key").isNotNull() & F.col("session_date").between(SERVICE_START, SERVICE_END))
    demand = known.groupBy("city_key", "session_date").agg(F.sum("distinct_sessions").alias("n"))
    network = demand.withColumn("all", F.sum("n").over(Window.partitionBy("session_date")))
    days = network.select("session_date", "all").distinct()
    # Every city gets every day of the network: one row each, as the days travel as one array.
    calendar = days.agg(F.sort_array(F.collect_list(F.struct("session_date", "all"))).alias("days"))

    own = network.groupBy("city_key").agg(F.map_from_entries(F.collect_list(F.struct("session_date", "n"))).alias("own"))
    shares = own.withColumn("days", calendar.scalar()).select("city_key", F.explode("days").alias("day"), "own").select(
        "city_key", "day.session_date", (F.coalesce(F.col("own")[F.col("day.session_date")], F.lit(0)) / F.col("day.all")).alias("share"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("session_date")
        dates, share = series["session_date"].tolist(), series["share"].to_numpy()
        return pd.DataFrame([(series["city_key"].iloc[0], i, dates[a], dates[b], share[a:b + 1].mean())
                             for i, (a, b) in enumerate(segments(share), 1)],
                            columns=["city_key", "segment", "from_date", "to_date", "mean_share"])

    return spread_for_compute(shares, "city_key").groupBy("city_key").applyInPandas(
        cut, "city_key string, segment int, from_date date, to_date date, mean_share double")

"""Business measures over the star schema.

A measure is a named aggregate of one fact.  ``sliced_measures`` evaluates
any set of them by shared dimension attributes under dimension filters: each
fact is filtered and aggregated on its own, and only then are the per-fact
results joined on the slicing attributes, so two facts are never joined row
by row and distinct counts are never added up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio

WEEKEND_DAYS = (1, 7)  # Spark dayofweek: Sunday = 1, Saturday = 7


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def session_measures(fct: DataFrame, by=("country_code",)) -> DataFrame:
    """Core session measures per ``by`` and month.

    Two aggregation levels: sessions first (a session lies in one group, one
    month and at one station), then groups.  Distinct sessions become a plain
    row count and only the station count stays distinct, so the fact is
    shuffled once rather than once per distinct measure.
    """
    weekend = F.dayofweek("session_date").isin(*WEEKEND_DAYS)
    per_session = (fct.withColumn("month", _month("session_date"))
                   .groupBy(*by, "month", "session_id").agg(
                       F.sum(F.col("energy_kwh").cast("double")).alias("_e"),
                       F.sum(F.col("cost_eur").cast("double")).alias("_r"),
                       F.sum(F.col("duration_min").cast("double")).alias("_d"),
                       F.count(F.col("duration_min")).alias("_dn"),
                       F.max(weekend).alias("_w"),
                       F.max("station_id").alias("_s")))
    agg = per_session.groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("_e").alias("total_energy"),
        F.sum("_r").alias("total_revenue"),
        F.try_divide(F.sum("_d"), F.sum("_dn")).alias("avg_session_duration"),
        F.count_if("_w").alias("_weekend"),
        F.count_distinct("_s").alias("active_stations"))
    return agg.select(
        *by, "month", "total_sessions", "total_energy", "total_revenue",
        safe_ratio("total_energy", "total_sessions").alias("avg_session_energy"),
        "avg_session_duration",
        safe_ratio("total_revenue", "total_energy").alias("avg_effective_price"),
        safe_ratio("_weekend", "total_sessions").alias("weekend_session_share"),
        "active_stations",
        safe_ratio("total_sessions", "active_stations").alias("sessions_per_station"))


def sessions_yoy(fct: DataFrame, by: str = "city_key") -> DataFrame:
    """Distinct sessions per ``by`` and month against the same month a year earlier.

    The prior months are aggregated from the unfiltered fact and joined on the
    shifted month, so a filter on the current rows never hides the prior year.
    """
    monthly = (fct.groupBy(by, _month("session_date").alias("month"))
               .agg(F.count_distinct("session_id").alias("sessions")))
    prior = monthly.select(F.col(by).alias("_k"), F.add_months("month", 12).alias("_m"),
                           F.col("sessions").alias("_prior"))
    j = monthly.join(prior, monthly[by].eqNullSafe(prior["_k"]) & (monthly["month"] == prior["_m"]), "left")
    prior_n = F.coalesce("_prior", F.lit(0)).cast("bigint")
    return j.select(by, "month", "sessions", prior_n.alias("prior_year_sessions"),
                    F.when(prior_n != 0, (F.col("sessions") - prior_n) / prior_n).alias("sessions_yoy"))


def utilization_measures(util: DataFrame, by: str = "city_key", threshold: float = 0.20) -> DataFrame:
    """Mean and peak station-day utilisation and stations with any day below ``threshold``."""
    rate = F.col("utilization_rate").cast("double")
    return util.groupBy(by).agg(
        F.avg(rate).alias("avg_utilization"),
        F.max(rate).alias("peak_utilization"),
        F.count_distinct(F.when(rate < threshold, F.col("station_id"))).alias("underutilized_stations"))


def registration_measures(reg: DataFrame) -> DataFrame:
    """Total registrations, BEV share and change against the previous calendar month."""
    monthly = reg.groupBy("country_code", "month").agg(
        F.sum("registrations").cast("bigint").alias("total_registrations"),
        F.sum(F.when(F.col("ev_type") == "BEV", F.col("registrations"))).alias("_bev"))
    prev = monthly.select(F.col("country_code").alias("_c"), F.add_months("month", 1).alias("_m"),
                          F.col("total_registrations").alias("_prev"))
    j = monthly.join(prev, monthly["country_code"].eqNullSafe(prev["_c"]) & (monthly["month"] == prev["_m"]),
                     "left")
    return j.select(
        "country_code", "month", "total_registrations",
        safe_ratio(F.coalesce("_bev", F.lit(0)), "total_registrations").alias("bev_share"),
        safe_ratio(F.col("total_registrations") - F.col("_prev"), "_prev").alias("registrations_mom"))


def context_measures(cities: DataFrame, weather: DataFrame, traffic: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean temperature, congestion and wholesale price per country and month."""
    cc = cities.select("city_key", "country_code")
    temp = (weather.join(cc, "city_key").groupBy("country_code", _month("date").alias("month"))
            .agg(F.avg(F.col("temp_avg_c").cast("double")).alias("avg_temperature")))
    cong = (traffic.join(cc, "city_key").groupBy("country_code", _month("date").alias("month"))
            .agg(F.avg(F.col("congestion_index").cast("double")).alias("avg_congestion")))
    price = (prices.groupBy("country_code", _month("date").alias("month"))
             .agg(F.avg(F.col("price_eur_per_mwh").cast("double")).alias("avg_wholesale_price")))
    keys = ["country_code", "month"]
    return temp.join(cong, keys, "full").join(price, keys, "full").select(
        *keys, "avg_temperature", "avg_congestion", "avg_wholesale_price")


def cold_day_sessions(fct: DataFrame, weather: DataFrame, threshold_c: float = 5.0) -> DataFrame:
    """Distinct sessions per city on that city's days below ``threshold_c``."""
    cold = (weather.where(F.col("temp_avg_c") < threshold_c)
            .select("city_key", F.col("date").alias("session_date")).distinct()
            .withColumn("_cold", F.lit(True)))
    j = fct.where(F.col("city_key").isNotNull()).join(cold, ["city_key", "session_date"], "left")
    return j.groupBy("city_key").agg(
        F.count_distinct(F.when(F.col("_cold"), F.col("session_id"))).alias("cold_day_sessions"))


# --------------------------------------------------------------------------- sliced evaluation

@dataclass(frozen=True)
class Measure:
    """A named aggregate over one fact, or the ratio or relative change of two other measures."""
    fact: str = ""
    expr: Column | None = None
    ratio: tuple[str, str] | None = None
    change: tuple[str, str] | None = None  # now and before
    by_session: bool = False  # ``expr`` reads the columns of ``per_session``

    @property
    def parts(self) -> tuple[str, ...]:
        return self.ratio or self.change or ()


#: Counts, which are 0 rather than NULL where their fact has no rows.
COUNTS = {"total_sessions", "weekend_sessions", "active_stations", "underutilized_stations", "cold_day_sessions",
          "sessions_year_ago", "expansion_candidates"}


def earlier(fact: DataFrame, months: int) -> DataFrame:
    """A fact dated ``months`` later, so that a period reads what happened that long before it."""
    moved = fact.withColumn("month", F.add_months("month", months))
    return moved.withColumn("year", F.year("month"))


def per_session(sessions: DataFrame, keys) -> DataFrame:
    """One row for each session of a group, so that measures count rows instead of several distinct ids at once."""
    return sessions.groupBy(*keys, "session_id").agg(
        *[F.sum(F.col(c).cast("double")).alias(c) for c in ("energy_kwh", "cost_eur", "duration_min")],
        F.count("duration_min").alias("durations"),
        F.max(F.dayofweek("session_date").isin(*WEEKEND_DAYS)).alias("on_weekend"),
        F.max("station_id").alias("station_id"))


def measure_catalog(cold_threshold_c: float = 5.0) -> dict[str, Measure]:
    """The measures, keyed by name.  Ratios are computed after aggregation."""
    return {
        "total_sessions": Measure("sessions", F.count("session_id"), by_session=True),
        "total_energy": Measure("sessions", F.sum("energy_kwh"), by_session=True),
        "total_revenue": Measure("sessions", F.sum("cost_eur"), by_session=True),
        "avg_session_energy": Measure("sessions", ratio=("total_energy", "total_sessions")),
        "avg_session_duration": Measure("sessions", F.try_divide(F.sum("duration_min"), F.sum("durations")), by_session=True),
        "avg_effective_price": Measure("sessions", ratio=("total_revenue", "total_energy")),
        "weekend_sessions": Measure("sessions", F.count(F.when(F.col("on_weekend"), F.col("session_id"))), by_session=True),
        "weekend_session_share": Measure("sessions", ratio=("weekend_sessions", "total_sessions")),
        "active_stations": Measure("sessions", F.count_distinct("station_id"), by_session=True),
        "sessions_per_station": Measure("sessions", ratio=("total_sessions", "active_stations")),
        "avg_utilization": Measure("utilization", F.avg(F.col("utilization_rate").cast("double"))),
        "peak_utilization": Measure("utilization", F.max(F.col("utilization_rate").cast("double"))),
        "underutilized_stations": Measure("utilization", F.count_distinct(
            F.when(F.col("utilization_rate") < 0.2, F.col("station_id")))),
        "total_registrations": Measure("registrations", F.sum("registrations").cast("bigint")),
        "bev_registrations": Measure("registrations", F.sum(
            F.when(F.col("ev_type") == "BEV", F.col("registrations"))).cast("bigint")),
        "bev_share": Measure("registrations", ratio=("bev_registrations", "total_registrations")),
        "avg_temperature": Measure("weather", F.avg(F.col("temp_avg_c").cast("double"))),
        "avg_congestion": Measure("traffic", F.avg(F.col("congestion_index").cast("double"))),
        "avg_wholesale_price": Measure("prices", F.avg(F.col("price_eur_per_mwh").cast("double"))),
        "cold_day_sessions": Measure("cold_sessions", F.count_distinct("session_id")),
        "sessions_year_ago": Measure("earlier_sessions", F.count_distinct("session_id")),
        "sessions_yoy": Measure(change=("total_sessions", "sessions_year_ago")),
        "registrations_month_ago": Measure("earlier_registrations", F.sum("registrations").cast("bigint")),
        "registrations_mom": Measure(change=("total_registrations", "registrations_month_ago")),
        "forecast_sessions": Measure("forecast", F.sum("forecast_sessions")),
        "expansion_candidates": Measure("candidates", F.count_if("expansion_candidate")),
    }


def sliced_measures(facts: dict[str, DataFrame], names, by=(), where: Column | None = None,
                    catalog: dict[str, Measure] | None = None, cities: DataFrame | None = None,
                    city_filter: Column | None = None) -> DataFrame:
    """Evaluate measures ``names`` grouped by ``by`` under dimension filters.

    ``facts`` maps a fact name to a function that returns a DataFrame with the shared
    attributes used in ``by`` and ``where``; only the facts of the wanted measures are
    built.  Facts named ``earlier_...`` hold past periods for comparison (see ``earlier``):
    a filter on dates doesn't hide those, and they add no rows of their own.  ``city_filter`` is a predicate on
    the city dimension (``cities``): city-grain facts keep rows of the passing
    cities, and country-grain facts (those without ``city_key``) keep rows of
    countries with at least one passing city, a semi join across the
    many-to-many country link.  Each fact is filtered and aggregated on its
    own; the per-fact results are full-joined on ``by``.
    """
    catalog = catalog or measure_catalog()
    by = list(by)
    wanted = list(names)
    needed: dict[tuple[str, bool], list[str]] = {}

    def need(n: str):
        m = catalog[n]
        if m.parts:
            for part in m.parts:
                need(part)
        else:
            of_fact = needed.setdefault((m.fact, m.by_session), [])
            if n not in of_fact:
                of_fact.append(n)

    for n in wanted:
        need(n)
    passing = None
    if city_filter is not None:
        passing = cities.where(city_filter).select("city_key", "country_code")
    keys = by or ["_all"]
    result = None
    for (fact, by_session), ms in needed.items():
        df = facts[fact]()
        if passing is not None:
            if "city_key" in df.columns:
                df = df.join(passing.select("city_key").distinct(), "city_key", "left_semi")
            else:
                df = df.join(passing.select("country_code").distinct(), "country_code", "left_semi")
        if where is not None:
            df = df.where(where)
        if not by:
            df = df.withColumn("_all", F.lit(1))
        if by_session:
            df = per_session(df, keys)
        present = [] if fact.startswith("earlier_") else [F.lit(True).alias(f"_has_{fact}_{by_session}")]
        part = df.groupBy(*keys).agg(*[catalog[n].expr.alias(n) for n in ms], *present)
        if result is None:
            result = part
        else:
            part = part.select(*[F.col(c).alias(f"_k_{c}") for c in keys],
                               *[c for c in part.columns if c not in keys])
            cond = [result[c].eqNullSafe(part[f"_k_{c}"]) for c in keys]
            result = result.join(part, cond, "full").select(
                *[F.coalesce(result[c], part[f"_k_{c}"]).alias(c) for c in keys],
                *[result[c] for c in result.columns if c not in keys],
                *[part[c] for c in part.columns if not c.startswith("_k_")])
    result = result.where(F.coalesce(*[F.col(c) for c in result.columns if c.startswith("_has_")], F.lit(False)))
    result = result.fillna(0, [c for c in result.columns if c in COUNTS])
    out = [F.col(c) for c in by]
    for n in wanted:
        m = catalog[n]
        if m.change:
            now, before = map(F.col, m.change)
            out.append(safe_ratio(now - before, before).alias(n))
        else:
            out.append(safe_ratio(*m.ratio).alias(n) if m.ratio else F.col(n))
    return result.select(*out)

"""Named jobs over a folder of raw feeds.

Every function here takes ``(spark, root)`` — ``root`` is the folder holding
one Parquet table per raw feed — and returns a DataFrame.  They compose the
operators over the whole tables; nothing is sampled, capped or filtered to a
subset.  Jobs that write (landing, builds, exports, the end-to-end run) live
in ``plans.pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalize_label, parse_mixed_timestamp
from ..operators import (
    activity,
    checks,
    cleaning,
    fixed_effects,
    forecasting,
    geo,
    hubs,
    intervals,
    matching,
    measures,
    network,
    prices,
    reconciliation,
    regression,
    reliability,
    reports,
)
from ..session import cut_lineage, scratch_path, stored
from .star import Star

# --------------------------------------------------------------------------- cleaning


def flatten_station_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One station row per directory entry, with defaults for missing fields."""
    s = Star(spark, root)
    return cleaning.flatten_station_payloads(s.raw.poi_pages, s.raw.ev_cities)


def unnest_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per city and day from each weather response's parallel arrays."""
    return cleaning.unnest_weather_payloads(Star(spark, root).raw.weather_feeds)


def source_fallback_union(spark: SparkSession, root: str) -> DataFrame:
    """Directory stations for cities that have any, registry stations elsewhere, tagged by source."""
    s = Star(spark, root)
    return cleaning.source_fallback_union(s.raw.poi_pages, s.raw.charge_points, s.raw.ev_cities)


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first-exported row of every raw session id."""
    return cleaning.first_copies(Star(spark, root).raw.charge_sessions)


def normalize_category(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct payment or connector label beside its canonical spelling."""
    s = Star(spark, root)
    pay = s.raw.charge_sessions.select(F.lit("payment_method").alias("column"),
                                       F.col("payment_method").alias("raw_label"))
    conn = s.raw.charge_points.select(F.lit("connector_type").alias("column"),
                                      F.col("connector_type").alias("raw_label"))
    labels = pay.unionByName(conn).where(F.col("raw_label").isNotNull()).distinct()
    return labels.select("column", "raw_label", normalize_label("raw_label").alias("normalized"))


def parse_mixed_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct start-time text beside its parsed timestamp (NULL when no format fits)."""
    texts = Star(spark, root).raw.charge_sessions.select("start_time").distinct()
    return texts.select("start_time", parse_mixed_timestamp("start_time").alias("parsed"))


def impute_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per first-copy session, estimated from duration and rated power when missing."""
    s = Star(spark, root)
    return cleaning.imputed_first_copies(s.raw.charge_sessions, s.stations).select("session_id", "energy_kwh", "imputed")


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every station and session cleaning fix, in cleaning order."""
    return Star(spark, root).quality_report


def station_master(spark: SparkSession, root: str) -> DataFrame:
    """The clean station list."""
    return Star(spark, root).stations


def weather_master(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily weather with interpolated temperatures."""
    return Star(spark, root).weather


def clean_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned session table."""
    return Star(spark, root).sessions


# --------------------------------------------------------------------------- warehouse


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension: clean stations with city attributes and charger class."""
    return Star(spark, root).dim_station


def fct_charging_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session fact with station attributes, effective price and wholesale price."""
    return Star(spark, root).fct_charging_sessions


def fast_charger_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session facts at Fast and Ultra-Fast stations."""
    from ..operators.warehouse import fast_charger_sessions as fast
    return fast(Star(spark, root).fct_charging_sessions)


def station_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per station-day: sessions, energy, revenue, mean duration and utilisation."""
    return Star(spark, root).station_utilization


def regional_demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand per country and city."""
    return Star(spark, root).regional_demand_monthly


def ev_market_growth(spark: SparkSession, root: str) -> DataFrame:
    """Registrations by type per country-month with running total and growth."""
    return Star(spark, root).ev_market_growth


def city_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """The city-day demand panel beside calendar, weather, traffic and price."""
    return Star(spark, root).city_daily_demand


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """City dimension."""
    return Star(spark, root).dim_city


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar spine of the service window (2024-01-01 to 2025-12-31 inclusive)."""
    return Star(spark, root).dim_date


def registrations_pivot(spark: SparkSession, root: str) -> DataFrame:
    """BEV, PHEV and total registrations per country and month."""
    from ..operators.warehouse import registrations_by_type
    return registrations_by_type(Star(spark, root).raw.ev_registrations)


# --------------------------------------------------------------------------- measures


def session_measures(spark: SparkSession, root: str) -> DataFrame:
    """Session measures per country and month."""
    return measures.session_measures(Star(spark, root).fct_charging_sessions)


def sessions_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per city and month against the same month a year earlier."""
    return measures.sessions_yoy(Star(spark, root).fct_charging_sessions)


def utilization_measures(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak utilisation and under-used stations per city."""
    return measures.utilization_measures(Star(spark, root).station_utilization)


def registration_measures(spark: SparkSession, root: str) -> DataFrame:
    """Registrations, BEV share and month-over-month change per country."""
    return measures.registration_measures(Star(spark, root).raw.ev_registrations)


def context_measures(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature, congestion and wholesale price per country and month."""
    s = Star(spark, root)
    return measures.context_measures(s.raw.ev_cities, s.weather, s.raw.road_traffic, s.raw.power_prices)


def cold_day_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions on each city's days below 5 degrees C."""
    s = Star(spark, root)
    return measures.cold_day_sessions(s.fct_charging_sessions, s.weather)


def measure_facts(star: Star, by=()) -> dict:
    """A function for each fact that gives it with the shared attributes measures slice by.

    Shared attributes: country_code, region, city_key, year, month (first day)
    and is_weekend where the fact has a date.  Registrations and prices are
    country-level; sliced by region, they belong to every region with a city
    in their country.
    """
    cities = star.raw.ev_cities.select("city_key", "region", "country_code")
    dates = star.dim_date.select(F.col("date_day").alias("_d"), "is_weekend")

    def dated(df: DataFrame, date_col: str) -> DataFrame:
        return (df.withColumn("month", F.trunc(date_col, "month")).withColumn("year", F.year(date_col))
                .join(dates, F.col(date_col) == F.col("_d"), "left").drop("_d"))

    def in_city(df: DataFrame, how: str = "inner") -> DataFrame:
        return df.drop("region", "country_code").join(cities, "city_key", how)

    def in_country(df: DataFrame) -> DataFrame:
        if "region" not in by:
            return df
        return df.join(cities.select("region", "country_code").where("region is not null").distinct(), "country_code")

    def sessions() -> DataFrame:
        return dated(in_city(star.fct_charging_sessions, "left"), "session_date")

    def registrations() -> DataFrame:
        return in_country(star.raw.ev_registrations.withColumn("year", F.year("month")))

    def cold_sessions() -> DataFrame:
        cold = star.weather.where(F.col("temp_avg_c") < 5).select("city_key", F.col("date").alias("session_date"))
        return sessions().join(cold.distinct(), ["city_key", "session_date"], "left_semi")

    def forecast() -> DataFrame:
        series = cut_lineage(forecasting.regularize_daily(star.city_daily_demand))
        return dated(in_city(forecasting.holt_winters_forecast(series)), "date")

    return {
        "sessions": sessions, "registrations": registrations, "cold_sessions": cold_sessions, "forecast": forecast,
        "earlier_sessions": lambda: measures.earlier(sessions(), 12),
        "earlier_registrations": lambda: measures.earlier(registrations(), 1),
        "utilization": lambda: dated(in_city(star.station_utilization, "left"), "session_date"),
        "weather": lambda: dated(in_city(star.weather), "date"),
        "traffic": lambda: dated(in_city(star.raw.road_traffic), "date"),
        "prices": lambda: in_country(dated(star.raw.power_prices, "date")),
        "candidates": lambda: in_city(geo.expansion_candidates(cut_lineage(_summary(star)), star.raw.ev_cities)),
    }


def sliced_measures(spark: SparkSession, root: str, names=None, by=("country_code", "year"),
                    where=None, city_filter=None) -> DataFrame:
    """Measures from several facts side by side, sliced by shared dimension attributes.

    The default view puts session, utilisation, context and registration
    measures per country and year over every city; ``city_filter`` (a
    predicate on the city dimension, e.g. a region) narrows city-grain facts
    to the passing cities and country-grain facts to their countries.
    """
    names = names or ["total_sessions", "total_energy", "avg_effective_price", "weekend_session_share",
                      "avg_utilization", "underutilized_stations", "avg_temperature", "avg_congestion",
                      "avg_wholesale_price", "total_registrations", "bev_share", "cold_day_sessions"]
    star = Star(spark, root)
    return measures.sliced_measures(measure_facts(star, by), names, by, where, cities=star.raw.ev_cities,
                                    city_filter=city_filter)


def regional_measures_2025(spark: SparkSession, root: str) -> DataFrame:
    """All business measures side by side for each region and month of 2025."""
    names = ["total_sessions", "total_energy", "total_revenue", "avg_session_energy", "avg_session_duration",
             "avg_effective_price", "sessions_yoy", "weekend_session_share", "active_stations", "sessions_per_station",
             "avg_utilization", "peak_utilization", "underutilized_stations", "total_registrations", "bev_share",
             "registrations_mom", "avg_temperature", "avg_congestion", "avg_wholesale_price", "cold_day_sessions"]
    return sliced_measures(spark, root, names, ("region", "month"), F.col("year") == 2025)


# --------------------------------------------------------------------------- reports


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Network totals: sessions, stations, cities, energy and revenue."""
    return reports.headline_metrics(Star(spark, root).fct_charging_sessions)


def city_utilization_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Cities ranked by mean station-day utilisation."""
    return reports.city_utilization_ranking(Star(spark, root).station_utilization)


def _summary(star: Star) -> DataFrame:
    return reports.station_summary(star.dim_station, star.station_utilization)


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every station with total sessions and mean utilisation (0 when idle)."""
    return _summary(Star(spark, root))


def aligned_city_series(spark: SparkSession, root: str) -> DataFrame:
    """Every city's daily metrics as arrays over one common day list."""
    return reports.aligned_city_series(cut_lineage(Star(spark, root).city_daily_demand))


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    """The two busiest cities by panel sessions."""
    return reports.top_cities(Star(spark, root).city_daily_demand, k=2)


def rolling_mean_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean of daily sessions per city."""
    return reports.rolling_mean_demand(Star(spark, root).city_daily_demand)


def median_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Exact median congestion over the panel."""
    return reports.median_congestion(Star(spark, root).city_daily_demand)


def busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per start hour, ranked."""
    return reports.busiest_hours(Star(spark, root).fct_charging_sessions)


def underutilized_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten least-used stations."""
    return reports.underutilized_leaderboard(_summary(Star(spark, root)), k=10)


# --------------------------------------------------------------------------- checks


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in the raw export, the raw registry and the panel grain."""
    s = Star(spark, root)
    return checks.check_unique(s.raw.charge_sessions, s.raw.charge_points, s.city_daily_demand)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw session rows missing a required field."""
    return checks.check_not_null(Star(spark, root).raw.charge_sessions)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Session facts whose station is not in the station dimension."""
    s = Star(spark, root)
    return checks.check_relationships(s.fct_charging_sessions, "station_id", s.dim_station, "station_id")


def check_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Clean sessions starting outside the service window."""
    return checks.check_time_window(Star(spark, root).sessions)


def check_valid_values(spark: SparkSession, root: str) -> DataFrame:
    """Clean sessions with negative cost or missing / non-positive energy."""
    return checks.check_valid_values(Star(spark, root).sessions)


# --------------------------------------------------------------------------- statistics


def _features(star: Star) -> DataFrame:
    return regression.driver_features(star.city_daily_demand)


def driver_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready city-day rows for the demand regressions."""
    return _features(Star(spark, root))


def ols_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Pooled least squares of daily sessions on weather, congestion and weekend."""
    fit = regression.fit_ols(_features(Star(spark, root)), "sessions_count", regression.BASE_DRIVERS)
    return regression.ols_table(spark, fit)


def ols_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics and residual diagnostics of the pooled regression."""
    feats = cut_lineage(_features(Star(spark, root)))
    return regression.ols_fit_summary(spark, feats, "sessions_count", regression.BASE_DRIVERS)


def ols_fixed_effects_hc3(spark: SparkSession, root: str) -> DataFrame:
    """Least squares with city fixed effects and HC3 errors."""
    feats = cut_lineage(_features(Star(spark, root)))
    return regression.robust_table(
        spark, fixed_effects.fit_linear(feats, "sessions_count", regression.BASE_DRIVERS))


def _poisson(spark: SparkSession, root: str):
    feats = cut_lineage(_features(Star(spark, root)))
    return feats, fixed_effects.fit_counts(feats, "sessions_count", regression.POISSON_DRIVERS)


def poisson_fixed_effects(spark: SparkSession, root: str) -> DataFrame:
    """Poisson demand model with city fixed effects and HC1 errors."""
    return regression.robust_table(spark, _poisson(spark, root)[1])


def parameter_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Whether the planted demand effects lie in the Poisson model's 95% intervals."""
    return regression.parameter_recovery(spark, _poisson(spark, root)[1])


def pearson_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Pearson dispersion of the Poisson fit."""
    feats, fit = _poisson(spark, root)
    return regression.pearson_dispersion(feats, fit)


def durbin_watson(spark: SparkSession, root: str) -> DataFrame:
    """Durbin-Watson of the Poisson deviance residuals per city and their mean."""
    feats, fit = _poisson(spark, root)
    return regression.durbin_watson_by_group(regression.poisson_scored(feats, fit))


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation of each demand driver."""
    return regression.variance_inflation(spark, _features(Star(spark, root)))


def driver_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of congestion with the weekend indicator."""
    return regression.driver_correlation(_features(Star(spark, root)))


def utilization_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Station-days far from the station's own mean utilisation."""
    return regression.utilization_anomalies(Star(spark, root).station_utilization)


def what_if_demand(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily sessions per city over a weather and weekday grid."""
    return regression.what_if_demand(spark, _poisson(spark, root)[1])


def demand_effects(spark: SparkSession, root: str) -> DataFrame:
    """Percentage effects of the Poisson demand drivers."""
    return regression.percent_effects(spark, _poisson(spark, root)[1])


# --------------------------------------------------------------------------- forecasting


def _series(star: Star) -> DataFrame:
    return forecasting.regularize_daily(star.city_daily_demand)


def regularize_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each city's daily session series with missing days filled by 0."""
    return _series(Star(spark, root))


def seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecast repeating each city's last week."""
    fc = forecasting.baseline_forecasts(_series(Star(spark, root)))
    return forecasting.single_model(fc, "seasonal_naive")


def weekday_mean_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecast from the same weekday's mean over four weeks."""
    fc = forecasting.baseline_forecasts(_series(Star(spark, root)))
    return forecasting.single_model(fc, "weekday_mean_4w")


def flat_mean_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecast equal to the last 28 days' mean."""
    fc = forecasting.baseline_forecasts(_series(Star(spark, root)))
    return forecasting.single_model(fc, "flat_28d_mean")


def rolling_origin_splits(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window backtest splits per city."""
    return forecasting.rolling_origin_splits(_series(Star(spark, root)))


def backtest_detail(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the baseline forecasts at every split."""
    return forecasting.backtest_detail(cut_lineage(_series(Star(spark, root))))


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Baseline forecast models scored and ranked by WAPE."""
    return forecasting.backtest_summary(forecasting.backtest_detail(cut_lineage(_series(Star(spark, root)))))


def backtest_by_city(spark: SparkSession, root: str) -> DataFrame:
    """WAPE per city and baseline model."""
    return forecasting.backtest_by_city(forecasting.backtest_detail(cut_lineage(_series(Star(spark, root)))))


def holt_winters_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day additive Holt-Winters forecast per city."""
    s = Star(spark, root)
    return forecasting.holt_winters_forecast(cut_lineage(_series(s)), cities=s.raw.ev_cities)


def holt_winters_damped(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day damped-trend Holt-Winters forecast per city."""
    s = Star(spark, root)
    return forecasting.holt_winters_forecast(cut_lineage(_series(s)), damped=True, cities=s.raw.ev_cities)


def forecast_vs_recent(spark: SparkSession, root: str) -> DataFrame:
    """Mean forecast beside the mean of the last 30 actual days, per city."""
    s = Star(spark, root)
    series = cut_lineage(_series(s))
    return forecasting.forecast_vs_recent(series, forecasting.holt_winters_forecast(series))


def network_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide daily forecast: the sum over cities."""
    return forecasting.network_forecast(forecasting.holt_winters_forecast(cut_lineage(_series(Star(spark, root)))))


def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Actual daily sessions followed by the forecast, per city."""
    series = cut_lineage(_series(Star(spark, root)))
    return reports.actual_vs_forecast(series, forecasting.holt_winters_forecast(series))


def backtest_all_models(series: DataFrame) -> DataFrame:
    """Backtest detail of the three baselines and both Holt-Winters variants."""
    splits = cut_lineage(forecasting.rolling_origin_splits(series))
    hw = forecasting.holt_winters_by_origin(series, splits)
    return forecasting.backtest_detail(series, splits, extra_forecasts=hw)


# --------------------------------------------------------------------------- site selection


def station_centre_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance from each station to its city centre."""
    s = Star(spark, root)
    return geo.station_centre_distance(s.dim_station, s.raw.ev_cities)


def demand_weights(spark: SparkSession, root: str) -> DataFrame:
    """Integer demand weights and cluster counts for site selection."""
    return geo.demand_weights(_summary(Star(spark, root)))


def weighted_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Demand-weighted k-means centres of each city's stations."""
    return geo.weighted_kmeans(cut_lineage(_summary(Star(spark, root))))


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Each city centre's nearest station and its distance."""
    s = Star(spark, root)
    return geo.nearest_station(s.raw.ev_cities, _summary(s))


def expansion_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Cluster centres with distance to the nearest station, flagged beyond 3 km."""
    s = Star(spark, root)
    return geo.expansion_candidates(cut_lineage(_summary(s)), s.raw.ev_cities)


def expansion_candidate_count(spark: SparkSession, root: str) -> DataFrame:
    """Flagged expansion sites per city and overall."""
    s = Star(spark, root)
    return geo.expansion_candidate_count(geo.expansion_candidates(cut_lineage(_summary(s)), s.raw.ev_cities))


def permute_within_group(spark: SparkSession, root: str) -> DataFrame:
    """Station demand shuffled within each city, once per replicate."""
    return geo.permute_within_group(_summary(Star(spark, root)), n=200)


def permutation_test(spark: SparkSession, root: str) -> DataFrame:
    """Observed flagged sites against a within-city permutation null."""
    return geo.permutation_test(cut_lineage(_summary(Star(spark, root))), n=200)


def spearman_distance_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of distance to centre with demand, per city and pooled."""
    s = Star(spark, root)
    summary = cut_lineage(_summary(s))
    return geo.spearman_distance_demand(summary, geo.station_centre_distance(s.dim_station, s.raw.ev_cities))


def threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Flagged sites at several distance thresholds."""
    return geo.threshold_sensitivity(cut_lineage(_summary(Star(spark, root))))


def seed_stability(spark: SparkSession, root: str) -> DataFrame:
    """Flagged sites for twenty clustering seeds."""
    return geo.seed_stability(cut_lineage(_summary(Star(spark, root))))


def station_map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Station markers sized by demand with a popup label."""
    return geo.map_layers(_summary(Star(spark, root)))



# --------------------------------------------------------------------------- network


def charging_margin_monthly(spark: SparkSession, root: str) -> DataFrame:
    """What charging earns over wholesale cost per country, charger class and month."""
    s = Star(spark, root)
    return network.charging_margin_monthly(s.sessions, s.dim_station, s.raw.power_prices)


def ev_charging_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per connector and sessions per vehicle by country and month."""
    s = Star(spark, root)
    return network.ev_charging_coverage(s.ev_market_growth, s.dim_station, s.station_days)


def station_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Most sessions at once per station, when, and minutes with every connector taken."""
    s = Star(spark, root)
    return network.station_occupancy(s.sessions, s.dim_station)


def hourly_grid_load(spark: SparkSession, root: str) -> DataFrame:
    """Load that charging puts on each city's grid, hour by hour."""
    s = Star(spark, root)
    return network.hourly_grid_load(s.sessions, s.dim_station)


def station_expansion_report(spark: SparkSession, root: str) -> DataFrame:
    """Cities ranked for new sites by their expansion candidates and growth of demand."""
    s = Star(spark, root)
    s.station_days = stored(s.station_days, "station-days")
    summary = cut_lineage(_summary(s))
    return network.station_expansion_report(summary, s.raw.ev_cities, s.station_days,
                                            geo.expansion_candidates(summary, s.raw.ev_cities))


def expansion_map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Flagged expansion sites with popup labels, and the centre of the map."""
    s = Star(spark, root)
    return geo.expansion_map_layer(cut_lineage(_summary(s)), s.raw.ev_cities)


def connector_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Each station's longest silent spell, flagged if chance hardly explains it."""
    s = Star(spark, root)
    return reliability.connector_reliability(s.sessions, s.dim_station)


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """Shift of each city's sessions between days of low and high wholesale prices, by weekday."""
    s = Star(spark, root)
    return prices.price_response(s.station_days, s.raw.ev_cities, s.raw.power_prices)


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every session with the wholesale price last known on its day."""
    s = Star(spark, root)
    return prices.price_as_of(s.sessions, s.dim_station, s.raw.power_prices, hot_from=s.raw.charge_sessions.select("station_id"))


def station_matching(spark: SparkSession, root: str) -> DataFrame:
    """Charging sites in both the registry and the directory, and those in only one."""
    s = Star(spark, root)
    return matching.station_matching(s.raw.charge_points, s.raw.poi_pages, s.raw.ev_cities)


def coverage_sites(spark: SparkSession, root: str) -> DataFrame:
    """Hub sites per city that bring most charging demand within 3 km, best first."""
    return hubs.coverage_sites(_summary(Star(spark, root)))


def mergeable_station_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store a sketch of the active stations per city and day; return counts per month, quarter and year from them."""
    s = Star(spark, root)
    path = f"{out_root or scratch_path(spark, 'activity')}/station_sketches"
    activity.daily_station_sketches(s.sessions, s.dim_station).write.mode("overwrite").parquet(path)
    return activity.active_stations(spark.read.parquet(path))


def demand_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Lasting shifts in each city's share of the network's sessions."""
    return activity.demand_breaks(cut_lineage(Star(spark, root).station_days))


def reconciled_forecast(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write forecasts of cities, countries and the network that add up, and their past errors; return the forecasts."""
    star = Star(spark, root)
    out = out_root or scratch_path(spark, "reconciled")
    found, errors = reconciliation.reconciled_forecast(cut_lineage(_series(star)), star.raw.ev_cities)
    found.write.mode("overwrite").parquet(f"{out}/reconciled_forecast")
    errors.write.mode("overwrite").parquet(f"{out}/reconciled_forecast_errors")
    return spark.read.parquet(f"{out}/reconciled_forecast")


def forecast_intervals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write 30-day forecasts per city with the range to plan for, and how earlier ranges did; return the forecasts."""
    out = out_root or scratch_path(spark, "intervals")
    found, tried = intervals.forecast_intervals(cut_lineage(_series(Star(spark, root))))
    found.write.mode("overwrite").parquet(f"{out}/forecast_intervals")
    tried.write.mode("overwrite").parquet(f"{out}/forecast_intervals_held_back")
    return spark.read.parquet(f"{out}/forecast_intervals")

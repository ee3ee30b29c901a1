"""Spark jobs against independent DuckDB statements, on the small and the odd data folders."""
import pytest

from voltlake.plans import jobs, reference_sql

from .compare import assert_same

JOBS = {
    "dedup_keep_first": jobs.dedup_keep_first,
    "normalize_category": jobs.normalize_category,
    "parse_mixed_timestamp": jobs.parse_mixed_timestamp_job,
    "flatten_station_payloads": jobs.flatten_station_payloads,
    "unnest_weather_payloads": jobs.unnest_weather_payloads,
    "impute_energy": jobs.impute_energy,
    "dim_station": jobs.dim_station,
    "fct_charging_sessions": jobs.fct_charging_sessions,
    "station_utilization": jobs.station_utilization,
    "city_daily_demand": jobs.city_daily_demand,
    "regional_demand_monthly": jobs.regional_demand_monthly,
    "ev_market_growth": jobs.ev_market_growth,
    "headline_metrics": jobs.headline_metrics,
    "busiest_hours": jobs.busiest_hours,
    "check_not_null": jobs.check_not_null,
    "registration_measures": jobs.registration_measures,
    "station_master": jobs.station_master,
    "weather_master": jobs.weather_master,
    "clean_sessions": jobs.clean_sessions,
    "fast_charger_sessions": jobs.fast_charger_sessions,
    "session_measures": jobs.session_measures,
    "sessions_yoy": jobs.sessions_yoy,
    "utilization_measures": jobs.utilization_measures,
    "context_measures": jobs.context_measures,
    "cold_day_sessions": jobs.cold_day_sessions,
    "city_utilization_ranking": jobs.city_utilization_ranking,
    "station_summary": jobs.station_summary,
    "underutilized_leaderboard": jobs.underutilized_leaderboard,
    "station_map_layer": jobs.station_map_layer,
    "demand_weights": jobs.demand_weights,
    "station_centre_distance": jobs.station_centre_distance,
    "nearest_station": jobs.nearest_station,
    "top_cities": jobs.top_cities,
    "rolling_mean_demand": jobs.rolling_mean_demand,
    "median_congestion": jobs.median_congestion,
    "driver_features": jobs.driver_features,
    "driver_correlation": jobs.driver_correlation,
    "regularize_daily": jobs.regularize_daily,
    "seasonal_naive": jobs.seasonal_naive,
    "weekday_mean_forecast": jobs.weekday_mean_forecast,
    "flat_mean_forecast": jobs.flat_mean_forecast,
    "rolling_origin_splits": jobs.rolling_origin_splits,
    "check_unique": jobs.check_unique,
    "check_relationships": jobs.check_relationships,
    "check_time_window": jobs.check_time_window,
    "check_valid_values": jobs.check_valid_values,
    "source_fallback_union": jobs.source_fallback_union,
    "data_quality_report": jobs.data_quality_report,
    "hourly_grid_load": jobs.hourly_grid_load,
}
SQL = {**reference_sql.ORACLE_SQL, **reference_sql.TABLE_SQL}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_small(spark, sf0001, name):
    assert_same(JOBS[name](spark, sf0001), sf0001, SQL[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, SQL[name])

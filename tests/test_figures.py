"""Reports, forecasts and fit figures on small made-up series, with values worked out independently."""
import datetime as dt
import math
from decimal import Decimal as D

import numpy as np

from voltlake.functions import distributions as dist
from voltlake.operators import fixed_effects, forecasting, regression, reports, warehouse
from voltlake.sources import schemas

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]


def test_tail_probabilities_agree_with_published_tables():
    assert math.isclose(dist.t_quantile(0.975, 10), 2.228139, abs_tol=1e-6)
    assert math.isclose(dist.t_quantile(0.95, 1), 6.313752, abs_tol=1e-5)
    assert math.isclose(dist.f_upper_p(3.325835, 5, 10), 0.05, abs_tol=1e-6)
    assert math.isclose(dist.f_upper_p(4.964603, 1, 10), 0.05, abs_tol=1e-6)
    assert math.isclose(dist.normal_two_sided_p(1.959964), 0.05, abs_tol=1e-7)
    assert dist.betainc(2, 3, 0.0) == 0 and dist.betainc(2, 3, 1.0) == 1
    assert math.isclose(dist.betainc(2, 3, 0.4), 0.5248, abs_tol=1e-12)  # a polynomial for whole numbers


def test_city_dimension_keeps_the_sheet(spark):
    row = ("k", " Name ", "Land", "XX", D("1.00000"), D("2.00000"), None, "R")
    found = warehouse.dim_city(spark.createDataFrame([row], schemas.EV_CITIES)).first()
    assert (found.city_key, found.city_name, found.country_code, found.population_millions) == ("k", " Name ", "XX", None)


def test_series_share_one_day_list(spark):
    rows = [("a", DAYS[0], 1, D("1.00"), D("2.00"), None, None, D("5.0")), ("a", DAYS[2], 3, D("1.00"), D("2.00"), 4.0, D("1.0"), None),
            ("b", DAYS[1], 7, D("0.50"), D("0.00"), 9.0, None, None)]
    panel = spark.createDataFrame(rows, "city_key string, date date, sessions_count long, total_energy_kwh decimal(18,2), "
                                        "total_revenue_eur decimal(18,2), temp_avg_c double, precipitation_mm decimal(6,1), congestion_index decimal(6,1)")
    got = {r.city_key: r for r in reports.aligned_city_series(panel).collect()}
    assert got["a"].days == got["b"].days == DAYS[:3]
    assert (got["a"].sessions, got["a"].temperature, got["a"].congestion) == ([1, 0, 3], [4.0, 4.0, 4.0], [5.0, 5.0, 5.0])
    assert (got["b"].sessions, got["b"].energy, got["b"].congestion) == ([0, 7, 0], [0.0, 0.5, 0.0], [None] * 3)


def test_forecasts_continue_a_weekly_pattern(spark):
    week = [10, 12, 14, 16, 14, 2, 2]
    series = spark.createDataFrame([("c", d, week[i % 7]) for i, d in enumerate(DAYS)] + [("d", d, 0) for d in DAYS],
                                   "city_key string, date date, sessions_count long")
    for damped in (False, True):
        fc = forecasting.holt_winters_forecast(series, damped=damped).orderBy("city_key", "date").collect()
        mine = [r for r in fc if r.city_key == "c"]
        assert [r.date for r in mine] == [DAYS[-1] + dt.timedelta(days=h) for h in range(1, 31)]
        assert all(abs(r.forecast_sessions - week[i % 7]) < 0.5 and r.forecast_sessions == round(r.forecast_sessions, 1)
                   for i, r in enumerate(mine))
        assert all(r.forecast_sessions == 0 for r in fc if r.city_key == "d")
    forecast = spark.createDataFrame([("c", DAYS[0], 20.0), ("d", DAYS[0], 1.5), ("c", DAYS[1], 10.0)],
                                     "city_key string, date date, forecast_sessions double")
    assert [tuple(r) for r in forecasting.network_forecast(forecast).collect()] == [(DAYS[0], 21.5, 2), (DAYS[1], 10.0, 1)]
    recent = {r.city_key: r for r in forecasting.forecast_vs_recent(series, forecast).collect()}
    mean = np.mean([week[i % 7] for i in range(40, 70)])
    assert math.isclose(recent["c"].relative_change, 15.0 / mean - 1) and recent["d"].relative_change is None
    both = reports.actual_vs_forecast(series, forecast)
    assert both.where("type = 'actual'").count() == 140 and both.where("type = 'forecast'").count() == 3


def test_scores_by_city(spark):
    rows = [("c", "flat_28d_mean", 5.0, 50.0), ("c", "flat_28d_mean", 15.0, 50.0), ("c", "seasonal_naive", 1.0, 10.0), ("d", "seasonal_naive", 1.0, 0.0)]
    detail = spark.createDataFrame(rows, "city_key string, model string, abs_err double, actual_sum double")
    got = {r.city_key: r for r in forecasting.backtest_by_city(detail, ["flat_28d_mean", "seasonal_naive"]).collect()}
    assert math.isclose(got["c"].flat_28d_mean, 0.2) and math.isclose(got["c"].seasonal_naive, 0.1) and got["d"].flat_28d_mean is None


def test_fit_summary_equals_numpy(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(80, 2))
    y = 3 + x @ [2.0, -1.0] + draw.normal(size=80)
    rows = [("ab"[i // 40], DAYS[i % 40], float(y[i]), *map(float, x[i])) for i in range(80)]
    df = spark.createDataFrame(rows, "city_key string, date date, y double, u double, v double")
    got = regression.ols_fit_summary(spark, df, "y", ["u", "v"]).first()
    design = np.column_stack([np.ones(80), x])
    e = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert math.isclose(got.r_squared, 1 - e @ e / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)
    assert math.isclose(got.durbin_watson, np.sum(np.diff(e) ** 2) / (e @ e), rel_tol=1e-9)
    assert math.isclose(got.condition_number, np.linalg.cond(design), rel_tol=1e-6)
    assert math.isclose(got.residual_kurtosis, np.mean(e ** 4) / np.mean(e ** 2) ** 2, rel_tol=1e-6)


def test_effects_scenarios_and_watson_of_a_count_model(spark):
    rows = [(c, DAYS[i], (3 if c == "a" else 9) * (2 if i % 2 else 1), float(i % 3), 0.0 if i < 30 else 1.0, float(i % 5), i % 2)
            for c in "ab" for i in range(60)]
    df = spark.createDataFrame(rows, "city_key string, date date, sessions_count long, cold_deg double, precipitation_mm double, "
                                     "congestion_index double, is_weekend int")
    fit = fixed_effects.fit_counts(df, "sessions_count", regression.POISSON_DRIVERS)
    effects = {r.driver: r.pct_effect for r in regression.percent_effects(spark, fit).collect()}
    assert math.isclose(effects["is_weekend"], 1.0, rel_tol=1e-6) and abs(effects["cold_deg"]) < 1e-6
    scenarios = {(r.city_key, r.is_weekend): r.expected_sessions for r in regression.what_if_demand(spark, fit, temps=(5,)).collect()}
    assert all(math.isclose(scenarios[k], v, rel_tol=1e-6) for k, v in {("a", 0): 3, ("a", 1): 6, ("b", 0): 9, ("b", 1): 18}.items())
    signs = spark.createDataFrame([("a", DAYS[i], (-1.0) ** i) for i in range(10)], "city_key string, date date, dev_resid double")
    assert math.isclose(regression.durbin_watson_by_group(signs).first().durbin_watson, 3.6)

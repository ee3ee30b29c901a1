"""Fitted models and forecasts against independent numpy / pandas computations."""
import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from voltlake.functions import holt_winters
from voltlake.operators import fixed_effects, forecasting, geo, regression
from voltlake.plans import jobs


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return regression.driver_features(jobs.city_daily_demand(spark, sf0001)).toPandas()


def _design(pdf, xs, city_effects=False):
    cols = [np.ones(len(pdf))] + [pdf[x].astype(float).to_numpy() for x in xs]
    names = ["const"] + list(xs)
    if city_effects:
        levels = sorted(pdf.city_key.unique())
        for lv in levels[1:]:
            cols.append((pdf.city_key == lv).astype(float).to_numpy())
            names.append(f"city_key[T.{lv}]")
    return np.column_stack(cols), names


def test_ols_matches_numpy(spark, features):
    df = spark.createDataFrame(features)
    fit = regression.fit_ols(df, "sessions_count", regression.BASE_DRIVERS)
    x, _ = _design(features, regression.BASE_DRIVERS)
    y = features.sessions_count.astype(float).to_numpy()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(fit.coef, beta, rtol=1e-7, atol=1e-9)
    resid = y - x @ beta
    s2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    table = regression.ols_table(spark, fit).toPandas()
    assert np.allclose(table.std_error.to_numpy(), se, rtol=1e-6)


def test_hc3_matches_numpy(spark, features):
    df = spark.createDataFrame(features)
    fit = fixed_effects.fit_linear(df, "sessions_count", regression.BASE_DRIVERS)
    table = regression.robust_table(spark, fit).toPandas()
    x, names = _design(features, regression.BASE_DRIVERS, city_effects=True)
    y = features.sessions_count.astype(float).to_numpy()
    xtx_inv = np.linalg.pinv(x.T @ x)
    beta = xtx_inv @ x.T @ y
    e = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    meat = (x * (e ** 2 / (1 - h) ** 2)[:, None]).T @ x
    se = np.sqrt(np.diag(xtx_inv @ meat @ xtx_inv))
    assert list(table.term) == names
    assert np.allclose(table.coefficient.to_numpy(), beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(table.std_error.to_numpy(), se, rtol=1e-5)


def test_poisson_score_is_zero_and_hc1(spark, features):
    features = features[features.groupby("city_key").sessions_count.transform("sum") > 0]
    df = spark.createDataFrame(features)
    fit = fixed_effects.fit_counts(df, "sessions_count", regression.POISSON_DRIVERS)
    x, names = _design(features, regression.POISSON_DRIVERS, city_effects=True)
    y = features.sessions_count.astype(float).to_numpy()
    assert fit.terms == names
    mu = np.exp(x @ np.array([value for _, value, _ in fit.coefficients]))
    assert np.abs(x.T @ (y - mu)).max() < 1e-6 * max(1.0, y.sum())
    a = (x * mu[:, None]).T @ x
    b = (x * ((y - mu) ** 2)[:, None]).T @ x
    n, k = x.shape
    cov = n / (n - k) * np.linalg.inv(a) @ b @ np.linalg.inv(a)
    assert np.allclose([error for _, _, error in fit.coefficients], np.sqrt(np.diag(cov)), rtol=1e-5)


def test_a_city_without_sessions_does_not_disturb_the_others(spark, features):
    idle = features[features.city_key == features.city_key.iloc[0]].assign(city_key="zz-idle", sessions_count=0)
    alone = fixed_effects.fit_counts(spark.createDataFrame(features), "sessions_count", regression.POISSON_DRIVERS)
    both = fixed_effects.fit_counts(spark.createDataFrame(pd.concat([features, idle])), "sessions_count",
                                    regression.POISSON_DRIVERS)
    assert ("city_key[T.zz-idle]", None, None) in both.coefficients
    assert np.allclose(both.slopes, alone.slopes) and np.allclose(both.slope_errors, alone.slope_errors)
    last = regression.robust_table(spark, both).collect()[-1]
    assert last.coefficient is None and last.p_value is None


def test_a_fit_that_does_not_converge_raises(spark, features):
    with pytest.raises(ArithmeticError):
        fixed_effects.fit_counts(spark.createDataFrame(features), "sessions_count", regression.POISSON_DRIVERS, most=1)


def test_constant_and_identical_drivers_give_null(spark):
    rows = [(float(i % 7), 1.0, float(i % 7), float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, still double, twin double, other double")
    vif = {r.driver: r.vif for r in regression.variance_inflation(spark, df, ["a", "still", "twin", "other"]).collect()}
    assert vif["still"] is None and vif["a"] is None and vif["twin"] is None and 1 <= vif["other"] < 1.1
    assert regression.driver_correlation(df, "a", "still").first().correlation is None
    assert math.isclose(regression.driver_correlation(df, "a", "twin").first().correlation, 1.0)


def test_vif_matches_auxiliary_regressions(spark, features):
    df = spark.createDataFrame(features)
    got = {r.driver: r.vif for r in regression.variance_inflation(spark, df).collect()}
    for d in regression.POISSON_DRIVERS:
        others = [o for o in regression.POISSON_DRIVERS if o != d]
        x, _ = _design(features, others)
        y = features[d].astype(float).to_numpy()
        e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        r2 = 1 - e @ e / ((y - y.mean()) @ (y - y.mean()))
        assert math.isclose(got[d], 1 / (1 - r2), rel_tol=1e-6)


def test_baseline_forecasts_brute_force(spark):
    days = pd.date_range("2024-01-01", periods=60, freq="D")
    vals = [(i * 7) % 11 for i in range(60)]
    pdf = pd.DataFrame({"city_key": "c", "date": days.date, "sessions_count": vals})
    series = spark.createDataFrame(pdf, "city_key string, date date, sessions_count bigint")
    fc = forecasting.baseline_forecasts(series).orderBy("step").toPandas()
    last7, last28 = vals[-7:], vals[-28:]
    for h in range(1, 31):
        row = fc.iloc[h - 1]
        p = (h - 1) % 7
        assert row.seasonal_naive == last7[p]
        assert math.isclose(row.weekday_mean_4w, np.mean([last28[p + 7 * j] for j in range(4)]))
        assert math.isclose(row.flat_28d_mean, np.mean(last28))
        assert row.date == days[-1].date() + dt.timedelta(days=h)


def test_backtest_detail_brute_force(spark):
    n = 460
    days = pd.date_range("2024-01-01", periods=n, freq="D")
    vals = np.array([(i * 13) % 17 + (i // 50) for i in range(n)], dtype=float)
    pdf = pd.DataFrame({"city_key": "c", "date": days.date, "sessions_count": vals.astype(int)})
    series = spark.createDataFrame(pdf, "city_key string, date date, sessions_count bigint")
    splits = forecasting.rolling_origin_splits(series).orderBy("origin").toPandas()
    assert list(splits.train_days) == [365, 395, 425]
    detail = forecasting.backtest_detail(series).toPandas()
    scale = np.mean(np.abs(vals[7:] - vals[:-7]))
    for t in [365, 395, 425]:
        train, test = vals[:t], vals[t:t + 30]
        fc = np.array([train[-7:][(h - 1) % 7] for h in range(1, 31)])
        row = detail[(detail.model == "seasonal_naive") & (detail.origin == days[t - 1].date())].iloc[0]
        assert math.isclose(row.abs_err, np.abs(np.maximum(fc, 0) - test).sum())
        assert math.isclose(row.mase, row.abs_err / 30 / scale)


def test_holt_winters_recovers_a_clean_pattern():
    t = np.arange(200)
    y = 10 + 0.05 * t + np.tile([0, 1, 2, 3, 2, -4, -4], 29)[:200]
    state = holt_winters.fit(y, 7)
    fc = holt_winters.forecast(state, 14)
    truth = 10 + 0.05 * np.arange(200, 214) + np.tile([0, 1, 2, 3, 2, -4, -4], 2)[(np.arange(200, 214) % 7)]
    assert np.max(np.abs(fc - truth)) < 0.2
    assert holt_winters.fit(y[:10], 7) is None


def test_permutation_keeps_each_city_multiset(spark):
    rows = [(f"s{i}", f"c{i % 3}", i * 3) for i in range(30)]
    summary = spark.createDataFrame(rows, "station_id string, city_key string, total_sessions bigint")
    perm = geo.permute_within_group(summary, n=5, seed=1).toPandas()
    base = pd.DataFrame(rows, columns=["station_id", "city_key", "total_sessions"])
    for (rep, city), grp in perm.groupby(["replicate", "city_key"]):
        assert sorted(grp.permuted_total_sessions) == sorted(base[base.city_key == city].total_sessions)
    assert perm.groupby("replicate").size().eq(30).all()


def test_global_rank_matches_pandas(spark):
    vals = [float(v) for v in [5, 1, 1, 3, 9, 9, 9, 2, 0, 5, 7, 7]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    got = geo.average_rank(df, "v", buckets=4).orderBy("i").toPandas().v_rank.to_numpy()
    assert np.allclose(got, pd.Series(vals).rank(method="average").to_numpy())

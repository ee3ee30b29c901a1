"""Acceptance on the medium data folder: planted demand effects and forecast skill."""
import os

import pytest

from .conftest import data_root
from voltlake.operators import fixed_effects, forecasting, regression
from voltlake.plans import jobs
from voltlake.session import cut_lineage


@pytest.fixture(scope="module")
def sf001():
    path = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 folder")
    return path


def test_planted_effects_and_dispersion(spark, sf001):
    feats = cut_lineage(regression.driver_features(jobs.city_daily_demand(spark, sf001)))
    fit = fixed_effects.fit_counts(feats, "sessions_count", regression.POISSON_DRIVERS)
    recovery = regression.parameter_recovery(spark, fit).first()
    assert recovery.recovered_total >= 3
    dispersion = regression.pearson_dispersion(feats, fit).first().dispersion
    assert 0.8 <= dispersion <= 1.3


def test_holt_winters_beats_seasonal_naive(spark, sf001):
    series = cut_lineage(forecasting.regularize_daily(jobs.city_daily_demand(spark, sf001)))
    summary = {r.model: r.wape for r in forecasting.backtest_summary(jobs.backtest_all_models(series)).collect()}
    assert summary["holt_winters"] < summary["seasonal_naive"]
    assert summary["holt_winters_damped"] < summary["seasonal_naive"]

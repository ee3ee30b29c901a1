"""Forecasts with a range, on made-up histories with a known rhythm."""
import datetime as dt

import numpy as np
import pytest

from voltlake.operators.intervals import forecast_intervals

START = dt.date(2024, 1, 1)
SCHEMA = "city_key string, date date, sessions_count long"


def history(city, counts):
    return [(city, START + dt.timedelta(i), int(n)) for i, n in enumerate(counts)]


def test_ranges_hold_what_comes(spark):
    draw = np.random.default_rng(3)
    means = {"big": 60, "small": 2}
    counts = {c: draw.poisson(m * np.where(np.arange(630) % 7 > 4, 0.5, 1.2)) for c, m in means.items()}
    rows = [r for c, n in counts.items() for r in history(c, n[:600])] + history("new", [5] * 394)
    found, tried = forecast_intervals(spark.createDataFrame(rows, SCHEMA))
    found = found.collect()
    assert len(found) == 60 and {r.city_key for r in found} == {"big", "small"}  # the third one is too short
    assert all(0 <= r.lower <= r.sessions_forecast <= r.upper for r in found)
    held = [r.lower <= counts[r.city_key][(r.date - START).days] <= r.upper for r in found]
    assert np.mean(held) >= 0.8
    weekend = [r.sessions_forecast for r in found if r.city_key == "big" and (r.date - START).days % 7 > 4]
    assert np.mean(weekend) == pytest.approx(30, rel=0.15)
    scores = {r.city_key: r for r in tried.collect()}
    assert all(r.days == 180 and r.share_within >= 0.8 for r in scores.values())
    assert scores["big"].forecast_error < scores["big"].recent_mean_error


def test_constant_and_silent_series(spark):
    rows = history("even", [7] * 400) + history("silent", [0] * 400)
    found = forecast_intervals(spark.createDataFrame(rows, SCHEMA))[0].collect()
    assert {(r.city_key, r.lower, round(r.sessions_forecast, 9), r.upper) for r in found if r.city_key == "silent"} == {("silent", 0, 0, 0)}
    assert all(r.lower == pytest.approx(7) and r.upper == pytest.approx(7) for r in found if r.city_key == "even")


def test_no_history_gives_no_forecast(spark):
    assert [df.count() for df in forecast_intervals(spark.createDataFrame([], SCHEMA))] == [0, 0]

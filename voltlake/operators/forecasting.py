"""Daily demand forecasting and rolling-origin backtests.

Baseline models (seasonal naive, weekday mean, flat mean) are pure window and
join plans: each origin explodes only the dates it needs, then equi-joins the
series on (city, date), so no all-pairs range join is ever formed.  The
Holt-Winters fit is a numerical search, so it runs as a grouped pandas task
per (city, origin) series; the groups are calendar-sized.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import holt_winters as hw
from ..session import spread_for_compute

HORIZON = 30
BASELINE_MODELS = ["seasonal_naive", "weekday_mean_4w", "flat_28d_mean"]
HW_MODELS = {"holt_winters": False, "holt_winters_damped": True}


def regularize_daily(panel: DataFrame, by: str = "city_key", date: str = "date",
                     value: str = "sessions_count") -> DataFrame:
    """Each series completed between its first and last date; added days are 0 and flagged."""
    values = panel.groupBy(by, date).agg(F.max(value).alias("_v"))
    bounds = values.groupBy(by).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = bounds.select(by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(date))
    j = days.join(values, [by, date], "left")
    return j.select(by, date, F.coalesce("_v", F.lit(0)).cast("bigint").alias(value),
                    F.col("_v").isNull().alias("filled"))


def _with_position_from_end(series: DataFrame, by: str, date: str) -> DataFrame:
    w = Window.partitionBy(by).orderBy(F.col(date).desc())
    return series.withColumn("_back", F.row_number().over(w) - 1)


def _phase_values(series: DataFrame, by: str, date: str, value: str, origin: str | None):
    """Per (key, phase): last-week value, 4-week weekday mean and 28-day mean ending at the origin.

    ``_j`` counts days back from the last training day; the forecast of step h
    uses phase p = (h - 1) mod 7, which reads days with ``_j`` mod 7 = 6 - p.
    """
    keys = [by] + ([origin] if origin else [])
    v = F.col(value).cast("double")
    recent = series.where(F.col("_j") < 28)
    per_phase = recent.groupBy(*keys, (6 - F.col("_j") % 7).alias("phase")).agg(
        F.max(F.when(F.col("_j") < 7, v)).alias("seasonal_naive"),
        F.avg(v).alias("weekday_mean_4w"),
        F.count(F.lit(1)).alias("_n_phase"))
    flat = recent.groupBy(*keys).agg(F.avg(v).alias("flat_28d_mean"), F.count(F.lit(1)).alias("_n28"),
                                     F.count_if(F.col("_j") < 7).alias("_n7"))
    return per_phase.join(flat, keys)


def _steps(df: DataFrame, last: str, horizon: int) -> DataFrame:
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")) \
        .withColumn("date", F.date_add(F.col(last), F.col("step"))) \
        .withColumn("phase", (F.col("step") - 1) % 7)


def baseline_forecasts(series: DataFrame, horizon: int = HORIZON, by: str = "city_key", date: str = "date",
                       value: str = "sessions_count") -> DataFrame:
    """Seasonal naive, 4-week weekday mean and flat 28-day mean from each series' end."""
    pos = _with_position_from_end(series, by, date).withColumnRenamed("_back", "_j")
    last = series.groupBy(by).agg(F.max(date).alias("_last"), F.count(F.lit(1)).alias("_len"))
    phases = _phase_values(pos, by, date, value, None)
    steps = _steps(last, "_last", horizon)
    return steps.join(phases, [by, "phase"], "left").select(
        by, F.col("step").cast("int").alias("step"), "date",
        F.when(F.col("_len") >= 7, F.col("seasonal_naive")).alias("seasonal_naive"),
        F.when(F.col("_len") >= 28, F.col("weekday_mean_4w")).alias("weekday_mean_4w"),
        F.when(F.col("_len") >= 28, F.col("flat_28d_mean")).alias("flat_28d_mean"))


def single_model(forecasts: DataFrame, model: str, by: str = "city_key") -> DataFrame:
    return (forecasts.where(F.col(model).isNotNull())
            .select(by, "step", "date", F.col(model).alias("forecast_sessions")))


def rolling_origin_splits(series: DataFrame, by: str = "city_key", date: str = "date",
                          min_train: int = 365, step: int = 30, horizon: int = HORIZON) -> DataFrame:
    """Expanding training windows of min_train, min_train + step, ... days while a full horizon remains."""
    info = series.groupBy(by).agg(F.min(date).alias("train_start"), F.count(F.lit(1)).cast("int").alias("_n"))
    has = info.where(F.col("_n") >= min_train + horizon)
    last_t = F.col("_n") - horizon
    splits = has.select(by, "train_start",
                        F.explode(F.sequence(F.lit(min_train), F.greatest(last_t, F.lit(min_train)),
                                             F.lit(step))).alias("train_days"))
    origin = F.date_add("train_start", F.col("train_days") - 1)
    return splits.select(by, origin.alias("origin"), F.col("train_days").cast("int"), "train_start",
                         F.date_add(origin, 1).alias("test_start"), F.date_add(origin, horizon).alias("test_end"))


def mase_scale(series: DataFrame, by: str = "city_key", date: str = "date", value: str = "sessions_count",
               lag: int = 7) -> DataFrame:
    """Mean absolute seasonal difference of each whole series."""
    w = Window.partitionBy(by).orderBy(date)
    d = series.withColumn("_d", F.abs(F.col(value) - F.lag(value, lag).over(w)))
    return d.groupBy(by).agg(F.avg("_d").alias("scale"))


def _window_rows(splits: DataFrame, series: DataFrame, by: str, date: str, lo_offset: int, hi_offset: int):
    """For each split, the series rows at origin + lo_offset .. origin + hi_offset, by equi-join."""
    wanted = splits.select(by, "origin", F.explode(F.sequence(F.lit(lo_offset), F.lit(hi_offset))).alias("_off"))
    wanted = wanted.withColumn(date, F.date_add("origin", F.col("_off")))
    return wanted.join(series, [by, date])


def backtest_detail(series: DataFrame, splits: DataFrame | None = None, by: str = "city_key",
                    date: str = "date", value: str = "sessions_count", horizon: int = HORIZON,
                    extra_forecasts: DataFrame | None = None) -> DataFrame:
    """Per split and model: abs_err, actual_sum, mae and mase of the horizon after the origin.

    ``extra_forecasts`` may add rows (by, origin, model, step, forecast) from
    fitted models; baseline models come from the last 28 training days.
    """
    splits = splits if splits is not None else rolling_origin_splits(series, by, date, horizon=horizon)
    train = _window_rows(splits, series, by, date, -27, 0).withColumn("_j", -F.col("_off"))
    phases = _phase_values(train, by, date, value, "origin")
    steps = _steps(splits.select(by, "origin"), "origin", horizon)
    fc = steps.join(phases, [by, "origin", "phase"], "left")
    fc = fc.select(by, "origin", "step", F.stack(
        F.lit(len(BASELINE_MODELS)), *[x for m in BASELINE_MODELS for x in (F.lit(m), F.col(m))]
    ).alias("model", "forecast"))
    if extra_forecasts is not None:
        fc = fc.unionByName(extra_forecasts.select(by, "origin", "step", "model", "forecast"))
    fc = fc.withColumn("forecast", F.greatest(F.col("forecast"), F.lit(0.0)))
    actual = _window_rows(splits, series, by, date, 1, horizon).select(
        by, "origin", F.col("_off").alias("step"), F.col(value).cast("double").alias("actual"))
    scored = fc.join(actual, [by, "origin", "step"])
    agg = scored.groupBy(by, "origin", "model").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_err"),
        F.sum("actual").alias("actual_sum"))
    scale = mase_scale(series, by, date, value)
    out = agg.join(scale, by, "left").withColumn("mae", F.col("abs_err") / horizon)
    return out.select(by, "origin", "model", "abs_err", "actual_sum", "mae",
                      F.when(F.col("scale") != 0, F.col("mae") / F.col("scale")).alias("mase"))


def backtest_summary(detail: DataFrame) -> DataFrame:
    """Per model: WAPE (ratio of sums), mean MAE, mean MASE and rank by WAPE."""
    agg = detail.groupBy("model").agg(
        F.when(F.sum("actual_sum") != 0, F.sum("abs_err") / F.sum("actual_sum")).alias("wape"),
        F.avg("mae").alias("mae"), F.avg("mase").alias("mase"))
    w = Window.orderBy(F.col("wape").asc_nulls_last(), F.col("model").asc())
    return agg.select("model", "wape", "mae", "mase", F.row_number().over(w).cast("int").alias("rank"))


def backtest_by_city(detail: DataFrame, models=tuple(BASELINE_MODELS), by: str = "city_key") -> DataFrame:
    """WAPE as a city-by-model matrix."""
    per = detail.groupBy(by, "model").agg(
        F.when(F.sum("actual_sum") != 0, F.sum("abs_err") / F.sum("actual_sum")).alias("wape"))
    return per.groupBy(by).pivot("model", list(models)).agg(F.first("wape")).select(by, *models)


# --------------------------------------------------------------------------- Holt-Winters

_HW_SCHEMA = "city_key string, origin date, model string, step int, forecast double"


def _hw_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    city, origin = pdf["city_key"].iloc[0], pdf["origin"].iloc[0]
    horizon = int(pdf["_horizon"].iloc[0])
    out = []
    for model in str(pdf["_models"].iloc[0]).split(","):
        state = hw.fit(pdf["sessions_count"].to_numpy(float), 7, damped=HW_MODELS[model])
        if state is None:
            continue
        fc = hw.forecast(state, horizon)
        out.append(pd.DataFrame({"city_key": city, "origin": origin, "model": model,
                                 "step": range(1, horizon + 1), "forecast": fc}))
    if not out:
        return pd.DataFrame({c: [] for c in ["city_key", "origin", "model", "step", "forecast"]})
    return pd.concat(out, ignore_index=True)


def holt_winters_by_origin(series: DataFrame, splits: DataFrame, models=tuple(HW_MODELS),
                           horizon: int = HORIZON, date: str = "date") -> DataFrame:
    """Holt-Winters forecasts per (city, origin, model), each fitted on that split's training days."""
    days = splits.select("city_key", "origin",
                         F.explode(F.sequence("train_start", "origin", F.expr("INTERVAL 1 DAY"))).alias(date))
    train = (days.join(series, ["city_key", date])
             .select("city_key", "origin", date, "sessions_count",
                     F.lit(horizon).alias("_horizon"), F.lit(",".join(models)).alias("_models")))
    return spread_for_compute(train, "city_key", "origin").groupBy("city_key", "origin").applyInPandas(
        _hw_group, _HW_SCHEMA)


def holt_winters_forecast(series: DataFrame, damped: bool = False, horizon: int = HORIZON,
                          cities: DataFrame | None = None) -> DataFrame:
    """Forecast each series ``horizon`` days past its end; floored at 0 and rounded to 1 decimal."""
    model = "holt_winters_damped" if damped else "holt_winters"
    ends = series.groupBy("city_key").agg(F.max("date").alias("origin"), F.min("date").alias("train_start"))
    fc = holt_winters_by_origin(series, ends, (model,), horizon)
    out = fc.join(ends.select("city_key", "origin"), ["city_key", "origin"]).select(
        "city_key", F.date_add("origin", F.col("step")).alias("date"),
        F.round(F.greatest(F.col("forecast"), F.lit(0.0)), 1).alias("forecast_sessions"),
        F.lit("forecast").alias("type"))
    if cities is not None:
        out = out.join(cities.select("city_key", "city_name"), "city_key", "left")
        return out.select("city_key", "city_name", "date", "forecast_sessions", "type")
    return out


def forecast_vs_recent(series: DataFrame, forecast: DataFrame, days: int = 30) -> DataFrame:
    """Per city: mean forecast beside the mean of the last ``days`` actual days."""
    pos = _with_position_from_end(series, "city_key", "date")
    recent = pos.where(F.col("_back") < days).groupBy("city_key").agg(
        F.avg(F.col("sessions_count").cast("double")).alias("recent_mean"))
    fc = forecast.groupBy("city_key").agg(F.avg("forecast_sessions").alias("forecast_mean"))
    return fc.join(recent, "city_key", "full").select(
        "city_key", "forecast_mean", "recent_mean",
        F.when(F.col("recent_mean") != 0, F.col("forecast_mean") / F.col("recent_mean") - 1).alias("relative_change"))


def network_forecast(forecast: DataFrame) -> DataFrame:
    """Network-wide forecast per date: the sum over cities."""
    return forecast.groupBy("date").agg(F.sum("forecast_sessions").alias("forecast_sessions"),
                                        F.count(F.lit(1)).alias("cities")).orderBy("date")

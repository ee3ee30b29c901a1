"""Demand regressions and their diagnostics.

Rows never leave the executors.  Pooled fits reduce them to sums of products with one
aggregate; models with city levels are in ``fixed_effects``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import distributions as dist
from ..functions.columns import attach_single_row
from .fixed_effects import GroupedFit

BASE_DRIVERS = ["temp_avg_c", "precipitation_mm", "congestion_index", "is_weekend"]
POISSON_DRIVERS = ["cold_deg", "precipitation_mm", "congestion_index", "is_weekend"]
# Log-scale demand effects planted in the session data, to be recovered by the Poisson fit.
KNOWN_EFFECTS = {"is_weekend": -0.2451, "cold_deg": 0.0149, "congestion_index": 0.003, "precipitation_mm": 0.0}


def driver_features(panel: DataFrame, hinge_c: float = 10.0) -> DataFrame:
    """Model rows: complete temperature, congestion and weekend; rain NULL -> 0; cold degrees."""
    rows = panel.where(F.col("temp_avg_c").isNotNull() & F.col("congestion_index").isNotNull()
                       & F.col("is_weekend").isNotNull())
    temp = F.col("temp_avg_c").cast("double")
    return rows.select(
        "city_key", "date", "sessions_count",
        temp.alias("temp_avg_c"),
        F.coalesce(F.col("precipitation_mm").cast("double"), F.lit(0.0)).alias("precipitation_mm"),
        F.col("congestion_index").cast("double").alias("congestion_index"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
        F.greatest(F.lit(hinge_c) - temp, F.lit(0.0)).alias("cold_deg"))


# --------------------------------------------------------------------------- Gram sums

def _x(c: str) -> Column:
    return F.lit(1.0) if c == "const" else F.col(c).cast("double")


def moments(df: DataFrame, xs: list[str], y: str | None = None) -> tuple[np.ndarray, np.ndarray, int, float]:
    """Sums of x_i x_j and x_i y, the rows and the sum of y^2, in one aggregate."""
    k = len(xs)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    yy = F.lit(0.0) if y is None else F.col(y).cast("double")
    row = df.agg(*[F.sum(_x(xs[i]) * _x(xs[j])).alias(f"xx_{i}_{j}") for i, j in pairs],
                 *[F.sum(_x(xs[i]) * yy).alias(f"xy_{i}") for i in range(k)],
                 F.sum(yy * yy).alias("yy"), F.count(F.lit(1)).alias("n")).first()
    xtx = np.zeros((k, k))
    for i, j in pairs:
        xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return xtx, np.array([row[f"xy_{i}"] or 0.0 for i in range(k)]), row["n"], row["yy"] or 0.0


def _linear_predictor(coef: dict[str, float], xs: list[str]) -> Column:
    return sum((F.lit(float(coef[name])) * _x(name) for name in xs), F.lit(0.0))


# --------------------------------------------------------------------------- OLS

@dataclass
class LinearFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    rss: float
    tss: float
    xtx: np.ndarray
    y_mean: float
    extra: dict = field(default_factory=dict)

    def coef_map(self) -> dict[str, float]:
        return dict(zip(self.terms, self.coef))


def fit_ols(df: DataFrame, y: str, xs: list[str]) -> LinearFit:
    """Pooled least squares with an intercept; classical covariance s^2 (X'X)^-1."""
    terms = ["const"] + list(xs)
    xtx, xty, n, yy = moments(df, terms, y)
    beta = np.linalg.solve(xtx, xty)
    rss = float(yy - 2 * beta @ xty + beta @ xtx @ beta)
    y_mean = xty[0] / n
    tss = float(yy - n * y_mean ** 2)
    k = len(terms)
    cov = rss / (n - k) * np.linalg.inv(xtx)
    return LinearFit(terms, beta, cov, n, rss, tss, xtx, float(y_mean))


def _residuals(df: DataFrame, y: str, fit: LinearFit, name: str = "resid") -> DataFrame:
    xs = [t for t in fit.terms if t != "const"]
    return df.withColumn(name, F.col(y).cast("double") - _linear_predictor(fit.coef_map(), ["const"] + xs))


def ols_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Coefficient table with classical t inference and relative effects."""
    k, n = len(fit.terms), fit.n
    dof = n - k
    tq = dist.t_quantile(0.975, dof)
    rows = []
    for i, term in enumerate(fit.terms):
        b, se = float(fit.coef[i]), float(math.sqrt(fit.cov[i, i]))
        t = b / se if se > 0 else float("nan")
        p = dist.t_two_sided_p(t, dof)
        rows.append((term, b, se, t, p, b - tq * se, b + tq * se, bool(p < 0.05),
                     float(b / fit.y_mean) if fit.y_mean else None))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, "
                                       "p_value double, ci_lower double, ci_upper double, "
                                       "significant_at_5pct boolean, relative_effect double")


def ordered_durbin_watson(df: DataFrame, resid: str, by: str, order_by: list[str]) -> tuple[float, float]:
    """Sum of squared successive differences and sum of squares of ``resid`` in global order (by, order_by).

    Differences inside each ``by`` group come from a partitioned ``lag``; the
    differences across group boundaries come from each group's first and last
    value, so no window ever spans the whole table.
    """
    w = Window.partitionBy(by).orderBy(*order_by)
    d = df.withColumn("_d", F.col(resid) - F.lag(resid).over(w))
    order_key = F.struct(*order_by)
    per = d.groupBy(by).agg(
        F.sum(F.col("_d") * F.col("_d")).alias("dd"),
        F.sum(F.col(resid) * F.col(resid)).alias("ss"),
        F.min_by(resid, order_key).alias("first"),
        F.max_by(resid, order_key).alias("last")).orderBy(by).collect()
    num = sum((r["dd"] or 0.0) for r in per)
    den = sum((r["ss"] or 0.0) for r in per)
    for prev, cur in zip(per, per[1:]):
        num += (cur["first"] - prev["last"]) ** 2
    return num, den


def ols_fit_summary(spark: SparkSession, df: DataFrame, y: str, xs: list[str],
                    order_by=("city_key", "date")) -> DataFrame:
    """R^2, F, likelihood criteria, residual moments, normality tests, Durbin-Watson, condition number."""
    fit = fit_ols(df, y, xs)
    n, k = fit.n, len(fit.terms)
    r2 = 1 - fit.rss / fit.tss
    adj = 1 - (1 - r2) * (n - 1) / (n - k)
    f = (r2 / (k - 1)) / ((1 - r2) / (n - k))
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(fit.rss / n) + 1)
    res = _residuals(df, y, fit)
    e = F.col("resid")
    mom = res.agg(*[F.avg(F.pow(e, j)).alias(f"m{j}") for j in (1, 2, 3, 4)]).first()
    m1 = mom["m1"]
    c2 = mom["m2"] - m1 ** 2
    c3 = mom["m3"] - 3 * m1 * mom["m2"] + 2 * m1 ** 3
    c4 = mom["m4"] - 4 * m1 * mom["m3"] + 6 * m1 ** 2 * mom["m2"] - 3 * m1 ** 4
    skew = mom["m3"] / mom["m2"] ** 1.5
    kurt = mom["m4"] / mom["m2"] ** 2
    jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    omni = dist.dagostino_k2(n, c2, c3, c4)
    num, den = ordered_durbin_watson(res, "resid", order_by[0], list(order_by[1:]))
    eig = np.linalg.eigvalsh(fit.xtx)
    cond = math.sqrt(eig.max() / eig.min())
    row = (n, r2, adj, f, dist.f_upper_p(f, k - 1, n - k), llf, 2 * k - 2 * llf, k * math.log(n) - 2 * llf,
           skew, kurt, jb, dist.chi2_upper_p_df2(jb), omni, num / den, cond)
    return spark.createDataFrame([row], "n_obs bigint, r_squared double, adj_r_squared double, "
                                        "f_statistic double, f_p_value double, log_likelihood double, "
                                        "aic double, bic double, residual_skew double, "
                                        "residual_kurtosis double, jarque_bera double, jb_p_value double, "
                                        "omnibus double, durbin_watson double, condition_number double")


def robust_table(spark: SparkSession, fit: GroupedFit) -> DataFrame:
    """Coefficients with normal inference; a term that the data can't determine is NULL throughout."""
    rows = []
    for term, b, se in fit.coefficients:
        if b is None:
            rows.append((term, *[None] * 6))
            continue
        z = b / se if se > 0 else float("nan")
        rows.append((term, b, se, z, dist.normal_two_sided_p(z), b - dist.Z_975 * se, b + dist.Z_975 * se))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z_value double, "
                                       "p_value double, ci_lower double, ci_upper double")


# --------------------------------------------------------------------------- Poisson

def poisson_scored(df: DataFrame, fit: GroupedFit, y: str = "sessions_count") -> DataFrame:
    """Model rows with fitted mean ``mu`` and deviance residual ``dev_resid``."""
    yy = F.col(y).cast("double")
    out = fit.add_predictor(df, "mu").withColumn("mu", F.exp("mu"))
    ylog = F.when(yy > 0, yy * F.log(yy / F.col("mu"))).otherwise(F.lit(0.0))
    dev = F.signum(yy - F.col("mu")) * F.sqrt(F.greatest(F.lit(2.0) * (ylog - (yy - F.col("mu"))), F.lit(0.0)))
    return out.withColumn("dev_resid", dev)


def percent_effects(spark: SparkSession, fit: GroupedFit) -> DataFrame:
    """What one unit of each shared driver changes, in the log scale and as a share."""
    rows = []
    for d, b, se in zip(fit.drivers, fit.slopes.tolist(), fit.slope_errors.tolist()):
        rows.append((d, b, math.expm1(b), dist.normal_two_sided_p(b / se) if se > 0 else None))
    return spark.createDataFrame(rows, "driver string, coefficient_log_scale double, pct_effect double, "
                                       "p_value double")


def parameter_recovery(spark: SparkSession, fit: GroupedFit, truth: dict[str, float] | None = None) -> DataFrame:
    """Whether the 95% interval of each driver's effect holds its known value."""
    truth = truth or KNOWN_EFFECTS
    rows = []
    for d, tv in truth.items():
        i = fit.drivers.index(d)
        b, se = float(fit.slopes[i]), float(fit.slope_errors[i])
        lo, hi = b - dist.Z_975 * se, b + dist.Z_975 * se
        rows.append([d, float(tv), b, lo, hi, bool(lo <= tv <= hi)])
    total = sum(1 for r in rows if r[5])
    return spark.createDataFrame([tuple(r + [total]) for r in rows],
                                 "driver string, true_value double, coefficient double, ci_lower double, "
                                 "ci_upper double, recovered boolean, recovered_total int")


def pearson_dispersion(df: DataFrame, fit: GroupedFit, y: str = "sessions_count") -> DataFrame:
    """Squared errors over the fitted means, per degree of freedom: about 1 if counts vary as Poisson's do."""
    scored = poisson_scored(df, fit, y).where("mu is not null")
    k = sum(value is not None for _, value, _ in fit.coefficients)
    chi = scored.agg(F.sum(F.pow(F.col(y) - F.col("mu"), 2) / F.col("mu")).alias("chi"),
                     F.count(F.lit(1)).alias("n"))
    return chi.select(F.col("n").cast("bigint").alias("n_obs"), F.lit(k).cast("int").alias("n_terms"),
                      (F.col("chi") / (F.col("n") - k)).alias("dispersion"))


def durbin_watson_by_group(df: DataFrame, resid: str = "dev_resid", by: str = "city_key",
                           order_by: str = "date") -> DataFrame:
    """Durbin-Watson of ``resid`` per group in ``order_by`` order and the unweighted mean over groups."""
    w = Window.partitionBy(by).orderBy(order_by)
    d = df.withColumn("_d", F.col(resid) - F.lag(resid).over(w))
    per = d.groupBy(by).agg((F.sum(F.col("_d") * F.col("_d")) / F.sum(F.col(resid) * F.col(resid)))
                            .alias("durbin_watson"))
    mean = per.agg(F.avg("durbin_watson").alias("mean_over_cities"))
    return attach_single_row(per, mean).select(by, "durbin_watson", "mean_over_cities")


def variance_inflation(spark: SparkSession, df: DataFrame, xs=tuple(POISSON_DRIVERS)) -> DataFrame:
    """VIF of each driver: 1 / (1 - R^2) of its regression on the others with an intercept.

    NULL for a constant driver, and for one that the others determine.
    """
    xtx, _, n, _ = moments(df, ["const", *xs])
    mean = xtx[0, 1:] / max(n, 1)
    cov = xtx[1:, 1:] / max(n, 1) - np.outer(mean, mean)
    varies = np.diag(cov) > 1e-12 * np.maximum(mean ** 2, 1e-300)
    rows = []
    for i, driver in enumerate(xs):
        others = [j for j in range(len(xs)) if j != i and varies[j]]
        vif = None
        if varies[i]:
            scale = np.sqrt(np.diag(cov))
            among, own = cov[np.ix_(others, others)] / np.outer(scale[others], scale[others]), cov[others, i] / (scale[others] * scale[i])
            left = 1.0 - float(own @ np.linalg.lstsq(among, own, rcond=1e-10)[0]) if others else 1.0
            vif = 1.0 / left if left > 1e-9 else None
        rows.append((driver, vif))
    return spark.createDataFrame(rows, "driver string, vif double")


def correlation(a: str, b: str) -> Column:
    """Aggregate: Pearson correlation, NULL when either column is constant."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def driver_correlation(df: DataFrame, a: str = "congestion_index", b: str = "is_weekend") -> DataFrame:
    """Correlation of two drivers over the model rows."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_obs"), correlation(a, b).alias("correlation"))


def utilization_anomalies(util: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Station-days deviating more than ``threshold`` population deviations from the station mean."""
    w = Window.partitionBy("station_id")
    rate = F.col("utilization_rate").cast("double")
    sd = F.stddev_pop(rate).over(w)
    z = F.when(sd > 0, (rate - F.avg(rate).over(w)) / sd).otherwise(F.lit(0.0))
    out = util.where(F.col("station_id").isNotNull()).withColumn("z_utilization", z)
    return (out.where(F.abs("z_utilization") > threshold)
            .select("station_id", "city_name", "session_date", "utilization_rate", "z_utilization")
            .orderBy(F.col("z_utilization").desc(), "station_id", "session_date"))


def what_if_demand(spark: SparkSession, fit: GroupedFit, temps=(-5, 0, 5, 10, 15, 20, 25),
                   precipitation_mm: float = 0.0, congestion_index: float = 50.0, hinge_c: float = 10.0) -> DataFrame:
    """Expected daily sessions per city over a weather and weekday grid."""
    grid = (fit.levels.select(fit.group, F.explode(F.array(F.lit(0), F.lit(1))).alias("is_weekend"))
            .select("*", F.explode(F.array(*[F.lit(float(t)) for t in temps])).alias("temp_avg_c"))
            .withColumn("precipitation_mm", F.lit(float(precipitation_mm)))
            .withColumn("congestion_index", F.lit(float(congestion_index)))
            .withColumn("cold_deg", F.greatest(F.lit(hinge_c) - F.col("temp_avg_c"), F.lit(0.0))))
    return fit.add_predictor(grid, "_eta").select(
        fit.group, F.col("is_weekend").cast("int"), "temp_avg_c", F.exp("_eta").alias("expected_sessions"))

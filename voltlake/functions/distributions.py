"""Tail probabilities and quantiles for fitted-model inference.

These run on the Spark driver over a handful of fitted numbers (one per model
term), never over data rows.
"""

from __future__ import annotations

import math

import numpy as np


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta function.

    It is evaluated from the inside out, with twice as many terms until they change nothing.
    """
    def term(i: int) -> float:
        half = i // 2
        if i % 2:
            return -(a + half) * (a + b + half) * x / ((a + i - 1) * (a + i))
        return half * (b - half) * x / ((a + i - 1) * (a + i))

    value, terms = math.nan, 16
    while True:
        inner = 1.0
        for i in range(terms, 0, -1):
            inner = 1.0 + term(i) / inner
        if abs(1.0 / inner - value) <= 1e-15 * abs(value):
            return value
        value, terms = 1.0 / inner, 2 * terms


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x * (a + b + 2.0) > a + 1.0:  # the fraction converges fast on the other side
        return 1.0 - betainc(b, a, 1.0 - x)
    scale = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(scale) / a * _beta_fraction(a, b, x)


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t."""
    if t is None or not np.isfinite(t):
        return 0.0 if t is not None and np.isinf(t) else float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_two_sided_p(t, df)
    return 1.0 - p if t > 0 else p


def t_quantile(q: float, df: float) -> float:
    """Inverse CDF of Student's t by bisection."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of the F distribution."""
    if not np.isfinite(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_p_df2(x: float) -> float:
    """Upper-tail probability of chi-square with 2 degrees of freedom."""
    return math.exp(-x / 2.0)


Z_975 = 1.959963984540054


def _skewness_score(n: int, skewness: float) -> float:
    """Standard normal score of a sample skewness (D'Agostino 1970), by a Johnson S_U curve."""
    variance = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3.0 * (n ** 2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = math.sqrt(2.0 * kurtosis - 2.0) - 1.0
    return math.asinh(skewness / math.sqrt(variance) * math.sqrt((spread - 1.0) / 2.0)) / math.sqrt(math.log(spread) / 2.0)


def _kurtosis_score(n: int, kurtosis: float) -> float:
    """Standard normal score of a sample kurtosis (Anscombe and Glynn 1983), by a cube root of a chi-square."""
    mean = 3.0 * (n - 1) / (n + 1)
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = (6.0 * (n ** 2 - 5 * n + 2) / ((n + 7) * (n + 9))
                * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    freedom = 6.0 + 8.0 / skewness * (2.0 / skewness + math.hypot(1.0, 2.0 / skewness))
    ratio = (1.0 - 2.0 / freedom) / (1.0 + (kurtosis - mean) / math.sqrt(variance) * math.sqrt(2.0 / (freedom - 4.0)))
    error = 2.0 / (9.0 * freedom)
    return (1.0 - error - math.cbrt(ratio)) / math.sqrt(error)


def dagostino_k2(n: int, m2: float, m3: float, m4: float) -> float:
    """D'Agostino-Pearson omnibus K^2 from the central moments of a sample of size n."""
    return _skewness_score(n, m3 / m2 ** 1.5) ** 2 + _kurtosis_score(n, m4 / m2 ** 2) ** 2

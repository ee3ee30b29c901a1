"""Demand models with one level per city, fitted without a column per city.

Given the slopes of the shared drivers, each city's best level has a closed form.  Every
pass therefore reduces the rows to a few sums per city and eliminates the level within the
city; only the sums over all cities, as many as there are pairs of drivers, reach the
Spark driver.  Standard errors come from the same elimination.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


@dataclass
class GroupedFit:
    """Shared slopes, and a table with the level of each group (NULL where it has no events)."""

    group: str
    drivers: list[str]
    slopes: np.ndarray
    slope_errors: np.ndarray
    levels: DataFrame
    coefficients: list[tuple[str, float | None, float | None]]  # term, value, standard error
    n: int
    iterations: int

    @property
    def terms(self) -> list[str]:
        return [term for term, _, _ in self.coefficients]

    def add_predictor(self, df: DataFrame, name: str) -> DataFrame:
        """Adds the linear predictor of each row as column ``name``."""
        joined = df.join(self.levels.select(self.group, F.col("level").alias("_level")), self.group, "left")
        return joined.withColumn(name, F.col("_level") + _slope_part(self.drivers, self.slopes)).drop("_level")


def _slope_part(drivers: list[str], slopes: np.ndarray) -> Column:
    return sum((F.lit(float(b)) * F.col(x).cast("double") for x, b in zip(drivers, slopes)), F.lit(0.0))


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _square(row, prefix: str, k: int) -> np.ndarray:
    out = np.zeros((k, k))
    for i, j in _pairs(k):
        out[i, j] = out[j, i] = row[f"{prefix}_{i}_{j}"] or 0.0
    return out


def _group_sums(df: DataFrame, y: str, drivers: list[str], group: str, weight: Column) -> DataFrame:
    """Per group: rows, events, weight, weighted means of the drivers and what remains around them."""
    x = [F.col(d).cast("double") for d in drivers]
    k = len(x)
    sums = df.withColumn("_w", weight).groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(y).cast("double")).alias("events"), F.sum("_w").alias("weight"),
        *[F.sum(F.col("_w") * x[i]).alias(f"w_{i}") for i in range(k)],
        *[F.sum(F.col(y) * x[i]).alias(f"xy_{i}") for i in range(k)],
        *[F.sum(F.col("_w") * x[i] * x[j]).alias(f"ww_{i}_{j}") for i, j in _pairs(k)])
    means = [F.col(f"w_{i}") / F.col("weight") for i in range(k)]
    return sums.select(
        group, "rows", "events", "weight", *[means[i].alias(f"mean_{i}") for i in range(k)],
        *[(F.col(f"xy_{i}") - F.col("events") * means[i]).alias(f"score_{i}") for i in range(k)],
        *[(F.col(f"ww_{i}_{j}") / F.col("weight") - means[i] * means[j]).alias(f"spread_{i}_{j}")
          for i, j in _pairs(k)])


def _totals(sums: DataFrame, k: int, mass: Column) -> tuple[np.ndarray, np.ndarray]:
    """The information matrix and the score of the slopes, with all levels eliminated."""
    row = sums.agg(*[F.sum(f"score_{i}").alias(f"score_{i}") for i in range(k)],
                   *[F.sum(mass * F.col(f"spread_{i}_{j}")).alias(f"info_{i}_{j}") for i, j in _pairs(k)]).first()
    return _square(row, "info", k), np.array([row[f"score_{i}"] or 0.0 for i in range(k)])


def _finish(df: DataFrame, levels: DataFrame, drivers: list[str], slopes: np.ndarray, info: np.ndarray, group: str,
            squared_error: Column, correct, iterations: int) -> GroupedFit:
    """Robust standard errors.  ``levels`` has level, mass and the drivers' means of each group.

    ``squared_error`` may use the columns of ``df`` and ``levels`` and the centred drivers
    ``_c0``, ``_c1`` ...; ``correct`` gives the small-sample factor from rows and terms.
    """
    k = len(drivers)
    bread = np.linalg.inv(info)
    rows = df.join(levels, group).where("level is not null").withColumns(
        {f"_c{i}": F.col(d).cast("double") - F.col(f"mean_{i}") for i, d in enumerate(drivers)})
    rows = rows.withColumn("_e", squared_error)
    parts = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_e").alias("error"),
        *[F.sum(F.col("_e") * F.col(f"_c{i}")).alias(f"error_{i}") for i in range(k)],
        *[F.sum(F.col("_e") * F.col(f"_c{i}") * F.col(f"_c{j}")).alias(f"error_{i}_{j}") for i, j in _pairs(k)])
    parts = cut_lineage(parts)
    total = parts.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("groups"),
                      *[F.sum(f"error_{i}_{j}").alias(f"error_{i}_{j}") for i, j in _pairs(k)]).first()
    n = int(total["rows"])
    factor = correct(n, k + int(total["groups"]))
    cov = factor * bread @ _square(total, "error", k) @ bread

    # One line per group: its level against that of the first group, which is the constant.
    lines = levels.join(parts.drop("rows"), group, "left").orderBy(group).collect()
    base = next(r for r in lines if r["level"] is not None)

    def parts_of(r):
        mean = np.array([r[f"mean_{i}"] for i in range(k)])
        with_slopes = factor * bread @ np.array([r[f"error_{i}"] for i in range(k)]) / r["mass"]
        return r["level"], mean, factor * r["error"] / r["mass"] ** 2, with_slopes

    level0, mean0, own0, with0 = parts_of(base)
    constant = own0 + mean0 @ cov @ mean0 - 2 * mean0 @ with0
    terms = [("const", level0, math.sqrt(max(constant, 0.0)))]
    terms += [(d, float(b), math.sqrt(max(v, 0.0))) for d, b, v in zip(drivers, slopes, np.diag(cov))]
    for r in lines:
        if r[group] == base[group]:
            continue
        term = f"{group}[T.{r[group]}]"
        if r["level"] is None:
            terms.append((term, None, None))
            continue
        level, mean, own, with_slopes = parts_of(r)
        apart = mean - mean0
        variance = own + own0 + apart @ cov @ apart - 2 * apart @ (with_slopes - with0)
        terms.append((term, level - level0, math.sqrt(max(variance, 0.0))))
    errors = np.sqrt(np.maximum(np.diag(cov), 0.0))
    return GroupedFit(group, list(drivers), slopes, errors, levels.select(group, "level"), terms, n, iterations)


def fit_linear(df: DataFrame, y: str, drivers: list[str], group: str = "city_key") -> GroupedFit:
    """Least squares with a level per group and HC3 standard errors."""
    k = len(drivers)
    rows = cut_lineage(df.select(group, y, *drivers))
    sums = cut_lineage(_group_sums(rows, y, drivers, group, F.lit(1.0)))
    info, score = _totals(sums, k, F.col("weight"))
    slopes = np.linalg.solve(info, score)
    level = F.col("events") / F.col("weight")
    for i, b in enumerate(slopes):
        level = level - F.lit(float(b)) * F.col(f"mean_{i}")
    levels = sums.select(group, level.alias("level"), F.col("weight").alias("mass"), *[f"mean_{i}" for i in range(k)])
    bread = np.linalg.inv(info)
    leverage = 1.0 / F.col("mass")
    for i in range(k):
        for j in range(k):
            leverage = leverage + F.lit(float(bread[i, j])) * F.col(f"_c{i}") * F.col(f"_c{j}")
    left = F.col(y).cast("double") - F.col("level") - _slope_part(drivers, slopes)
    return _finish(rows, levels, drivers, slopes, info, group, F.pow(left / (1.0 - leverage), 2),
                   lambda n, terms: 1.0, 1)


def fit_counts(df: DataFrame, y: str, drivers: list[str], group: str = "city_key", tol: float = 1e-10,
               most: int = 100) -> GroupedFit:
    """Log-link Poisson maximum likelihood with a level per group and HC1 standard errors.

    A group without events has no finite level: it gets NULL and doesn't disturb the others.
    Raises ``ArithmeticError`` if the slopes still move after ``most`` Newton steps.
    """
    k = len(drivers)
    rows = cut_lineage(df.select(group, y, *drivers))
    slopes = np.zeros(k)
    for step_number in range(1, most + 1):
        sums = _group_sums_of_counts(rows, y, drivers, group, slopes)
        info, score = _totals(sums, k, F.col("events"))
        step = np.linalg.solve(info, score)
        slopes = slopes + step
        if np.max(np.abs(step)) < tol:
            break
    else:
        raise ArithmeticError(f"the Poisson fit did not converge in {most} steps")
    sums = cut_lineage(_group_sums_of_counts(rows, y, drivers, group, slopes))
    info, _ = _totals(sums, k, F.col("events"))
    levels = sums.select(group, F.when(F.col("events") > 0, F.log(F.col("events") / F.col("weight"))).alias("level"),
                         F.col("events").alias("mass"), *[f"mean_{i}" for i in range(k)])
    left = F.col(y).cast("double") - F.exp(F.col("level") + _slope_part(drivers, slopes))
    return _finish(rows, levels, drivers, slopes, info, group, F.pow(left, 2),
                   lambda n, terms: n / (n - terms), step_number)


def _group_sums_of_counts(rows: DataFrame, y: str, drivers: list[str], group: str, slopes: np.ndarray) -> DataFrame:
    return _group_sums(rows, y, drivers, group, F.exp(_slope_part(drivers, slopes)))

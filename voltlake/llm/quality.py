"""A text quality score from labelled examples: a support vector machine on naive Bayes features.

Whether an n-gram occurs is weighted by how much more likely it is among good texts than
among bad ones (the log-count ratio).  A linear classifier with hinge loss is fitted on
these weighted indicators by dual coordinate descent, and its margin becomes a probability.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from voltlake.llm import ngrams
from voltlake.llm.batches import with_text_columns

#: Labelled documents on which the classifier is fitted.  Counts cover all labelled documents.
SAMPLE = 6_000
#: How far the weights may leave those of plain naive Bayes, and the cost of a margin violation.
BLEND, COST = 0.75, 1.0


@dataclass
class QualityModel:
    """Weights of n-gram indicators, and the curve from margin to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        present = ngrams.counts(text) > 0
        margin = float(self.weights[present].sum()) / max(1.0, np.sqrt(present.sum()))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, passes: int = 12) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent: one bounded multiplier for each example."""
    weights, multipliers = np.zeros(ngrams.FEATURES), np.zeros(len(rows))
    values = [ratio[r] / max(1.0, np.sqrt(len(r))) for r in rows]
    norms = [max(float(v @ v), 1e-12) for v in values]
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            slack = signs[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(multipliers[i] - slack / norms[i], 0.0), COST)
            if new != multipliers[i]:
                weights[rows[i]] += (new - multipliers[i]) * signs[i] * values[i]
                multipliers[i] = new
    return weights


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits margins to outcomes, by Newton steps."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))  # never quite certain
    points = np.column_stack([margins, np.ones(len(margins))])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -500, 500)))
        slope = points.T @ (chance - target) + 1e-3 * curve
        bend = (points * (chance * (1 - chance))[:, None]).T @ points + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), float(curve[1])


def fit(labelled: DataFrame, documents: int = SAMPLE) -> QualityModel:
    """Fits a model on ``text`` and ``quality`` (1 good, 0 bad); rows without a label are ignored.

    The log-count ratios cover all rows.  The classifier is fitted on about ``documents`` of
    them, of which each fifth one sets the curve.  Without rows of both labels the score is
    the share of good ones, or 0.5 without any.
    """
    labelled = labelled.where("quality in (0, 1)")
    found = ngrams.document_frequencies(labelled, "quality")
    if len(found) < 2:
        known = float(next(iter(found))) if found else 0.5
        return QualityModel(np.zeros(ngrams.FEATURES), 0.0, 8 * (2 * known - 1))
    (bad, bad_with), (good, good_with) = found[0], found[1]
    ratio = np.log((good_with + 1) / (good + 2)) - np.log((bad_with + 1) / (bad + 2))
    rows = ngrams.sample(labelled, "quality", documents, good + bad)
    signs = np.array([2 * label - 1 for label, _, _ in rows])
    fitted = np.arange(len(rows)) % 5 != 0
    weights = _descend([r[1] for r, f in zip(rows, fitted) if f], signs[fitted], ratio)
    weights = BLEND * weights + (1 - BLEND) * np.abs(weights).mean()
    model = QualityModel(weights * ratio, 1.0, 0.0)
    margins = np.array([model.weights[r[1]].sum() / max(1.0, np.sqrt(len(r[1]))) for r in rows])
    judged = ~fitted if len(set(signs[~fitted])) == 2 else np.ones(len(rows), bool)
    model.slope, model.offset = _curve(margins[judged], signs[judged] > 0)
    return model


def add_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, the chance from 0 to 1 that a whole text is good; null counts as empty text."""
    return with_text_columns(docs, "score double", lambda texts: {"score": [model.score(t) for t in texts]})

"""The language of a text, by sparse logistic regression on character n-grams.

Texts are vectors of n-gram counts weighted by rarity (TF-IDF).  A multinomial logistic
regression is trained one text after another with the follow-the-regularised-leader rule:
its absolute penalty keeps most weights at zero and its squared penalty keeps the others
small.  A temperature, fitted on examples that the training didn't see, then turns the
scores into honest probabilities.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from voltlake.llm import ngrams
from voltlake.llm.batches import with_text_columns

#: Documents on which the regression is trained.  N-gram rarity covers all documents.
SAMPLE = 5_000
#: Learning rate, its delay, and the absolute and squared penalties.
RATE, DELAY, ABSOLUTE, SQUARED = 0.5, 1.0, 0.02, 0.02
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def _lower(text: str | None) -> str:
    return (text or "").lower()


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights for each n-gram and language; the last row holds what every text adds."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for texts without a letter."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        values = ngrams.counts(_lower(text)) * self.rarity
        scores = values @ self.weights[:-1] / max(np.sqrt(values @ values), 1e-12) + self.weights[-1]
        chances = _softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _train(rows: list[tuple], classes: int, passes: int = 4) -> np.ndarray:
    """Follow the regularised leader: weights follow from sums of gradients, only where a text has n-grams."""
    sums, squares = np.zeros((2, ngrams.FEATURES + 1, classes))

    def weights_of(total: np.ndarray, square: np.ndarray) -> np.ndarray:
        over = np.sign(total) * np.maximum(np.abs(total) - ABSOLUTE, 0)
        return -over / ((DELAY + np.sqrt(square)) / RATE + SQUARED)

    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            truth, features, values = rows[i]
            total, square = sums[features], squares[features]
            weights = weights_of(total, square)
            wrong = _softmax(values @ weights)
            wrong[truth] -= 1
            gradient = values[:, None] * wrong
            grown = square + gradient**2
            sums[features] = total + gradient - (np.sqrt(grown) - np.sqrt(square)) / RATE * weights
            squares[features] = grown
    return weights_of(sums, squares)


def _temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature at which the probabilities of the true languages are highest."""
    low, high = np.log(0.02), np.log(20.0)

    def loss(at: float) -> float:
        chances = _softmax(scores / np.exp(at))[np.arange(len(truth)), truth]
        return -np.log(np.maximum(chances, 1e-12)).mean()

    while high - low > 1e-3:  # the loss has a single valley
        left, right = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, right) if loss(left) <= loss(right) else (left, high)
    return float(np.exp((low + high) / 2))


def fit(labelled: DataFrame, documents: int = SAMPLE) -> LanguageModel:
    """Fits a model on ``text`` and ``lang``; rows without a language or text are ignored.

    Rarity covers all rows.  The regression is trained on about ``documents`` of them, of
    which each fifth one sets the temperature.
    """
    labelled = labelled.where("lang is not null and text is not null")
    found = ngrams.document_frequencies(labelled, "lang", _lower)
    languages = sorted(found)
    total = sum(n for n, _ in found.values())
    rarity = np.log((total + 1) / (sum((f for _, f in found.values()), np.zeros(ngrams.FEATURES)) + 1)) + 1
    if len(languages) < 2:
        return LanguageModel(languages, rarity, np.zeros((ngrams.FEATURES + 1, len(languages))))
    rows = []
    for language, features, counts in ngrams.sample(labelled, "lang", documents, total, _lower):
        values = counts * rarity[features]
        rows.append((languages.index(language), np.append(features, ngrams.FEATURES),
                     np.append(values / max(np.sqrt(values @ values), 1e-12), 1.0)))
    judged = rows[::5]
    model = LanguageModel(languages, rarity, _train([r for i, r in enumerate(rows) if i % 5], len(languages)))
    scores = np.array([values @ model.weights[features] for _, features, values in judged])
    model.temperature = _temperature(scores, np.array([truth for truth, _, _ in judged]))
    return model


def add_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` for each whole text; columns of these names are replaced."""
    def make(texts: list) -> dict:
        found = [model.predict(t) for t in texts]
        return {"lang_pred": [language for language, _ in found], "score": [chance for _, chance in found]}

    return with_text_columns(docs, "lang_pred string, score double", make)

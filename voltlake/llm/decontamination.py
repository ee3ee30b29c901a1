"""Finds benchmark texts inside documents, also if a few characters were changed.

A passage that differs from a benchmark text of m characters by at most e edits still
shares m + 1 - q (e + 1) of its q-grams with it, and all of them lie on at most e + 1
neighbouring diagonals, which are the differences between a q-gram's two positions (the
q-gram lemma).  So shared q-grams are counted in overlapping bands of diagonals, bands with
enough of them are kept, and an alignment within the band gives the number of edits.

Letters and digits are compared in lower case, and whatever stands between them as one space.
"""
from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.batches import with_text_columns
from voltlake.session import cut_lineage

#: Length of the q-grams; a power of two.
Q = 8
#: Edits allowed for each character of a benchmark text.
RATE = 0.08
#: Characters of benchmark texts that are sent to all tasks at once.  A larger benchmark is searched in parts.
PART_CHARS = 4_000_000
#: Shared q-grams, once for each benchmark text that has them, that are looked at together unless one document has more.
SHARED = 2_000_000
#: Regions are first counted in stretches of this many characters.
STRETCH = 100

_BETWEEN = re.compile(r"[\W_]+")
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def plain(text: str | None) -> np.ndarray:
    """The characters of a text that are compared, as code points."""
    return np.frombuffer(_BETWEEN.sub(" ", (text or "").lower()).strip().encode("utf-32-le"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position, by doubling the length."""
    found, size = codes.astype(np.uint64) + np.uint64(1), 1
    for factor in _FACTORS[:Q.bit_length() - 1]:
        found = found[:-size] * factor + (found[size:] ^ found[size:] >> np.uint64(31))
        size *= 2
    return found * _FACTORS[0]


def edits_within(item: np.ndarray, region: np.ndarray) -> int:
    """The fewest edits that turn a text into some part of a region."""
    place = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for done, code in enumerate(item, 1):
        below = np.empty_like(row)
        below[0] = done
        np.minimum(row[1:] + 1, row[:-1] + (region != code), out=below[1:])
        row = np.minimum.accumulate(below - place) + place  # extra characters of the region
    return int(row.min())


class Passages:
    """Benchmark texts, ready to be searched for in many documents."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(i, plain(t)) for i, t in items]
        texts = [(i, t) for i, t in texts if len(t) >= Q]
        self.ids, self.texts = [i for i, _ in texts], [t for _, t in texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((sizes * RATE).astype(np.int64), sizes // Q - 1)
        self.needed = sizes + 1 - Q * (self.edits + 1)
        grams = [_grams(t) for t in self.texts]
        found = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(found, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, self.first, self.times = np.unique(found[order], return_index=True, return_counts=True)
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.grams >> np.uint64(42)] = True
        reach = sizes + self.edits
        self.reach = int(reach.max()) if len(reach) else 0
        # whatever holds a text has a stretch with its share of the needed q-grams
        self.dense = int((-(-self.needed // -(-reach // STRETCH))).min()) if len(reach) else 0

    def find(self, texts: list) -> list[list[tuple[int, int]]]:
        """For each text the benchmark items in it, with their edits."""
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not self.ids:
            return found
        codes = [plain(t) for t in texts]
        gap = np.zeros(1, np.uint32)
        joined = np.concatenate([part for c in codes for part in (c, gap)] + [np.zeros(Q, np.uint32)])
        ends = np.cumsum([len(c) + 1 for c in codes])
        grams = _grams(joined)
        at = np.flatnonzero(self.likely[grams >> np.uint64(42)])
        gram = np.searchsorted(self.grams, grams[at])
        real = self.grams[np.minimum(gram, len(self.grams) - 1)] == grams[at]
        at, gram = at[real], gram[real]
        # Keep q-grams near a stretch with enough of them.
        many = np.searchsorted(at, at + STRETCH) - np.arange(len(at)) >= self.dense
        marks = np.zeros(len(joined) + 1, np.int32)
        np.add.at(marks, np.maximum(at[many] - self.reach, 0), 1)
        np.add.at(marks, np.minimum(at[many] + STRETCH + self.reach, len(joined)), -1)
        near = np.cumsum(marks)[at] > 0
        at, gram = at[near], gram[near]
        if not len(at):
            return found
        times = self.times[gram]
        if len(texts) > 1 and times.sum() > SHARED:  # a phrase that many benchmark texts share
            middle = len(texts) // 2
            return self.find(texts[:middle]) + self.find(texts[middle:])
        entry = np.repeat(self.first[gram] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[entry], np.repeat(at, times) - self.place[entry] + self.reach
        width = self.edits[item] + 1
        band = diagonal // width  # each diagonal lies in the bands that begin here and one before
        bands = np.concatenate([item << 40 | band, item << 40 | np.maximum(band - 1, 0)])
        bands, shared = np.unique(bands, return_counts=True)
        enough = shared >= self.needed[bands >> 40]
        bands, shared = bands[enough], shared[enough]
        done = set()
        for key in bands[np.argsort(-shared, kind="stable")].tolist():
            item, band = key >> 40, key & (1 << 40) - 1
            edits, size = int(self.edits[item]), len(self.texts[item])
            start = band * (edits + 1) - self.reach
            doc = int(np.searchsorted(ends, max(start + size // 2, 0), "right"))
            if doc == len(texts) or (doc, item) in done:
                continue
            low = int(ends[doc]) - len(codes[doc]) - 1
            region = codes[doc][max(start - edits - low, 0):max(start + 3 * edits + 2 + size - low, 0)]
            changed = edits_within(self.texts[item], region)
            if changed <= edits:
                done.add((doc, item))
                found[doc].append((self.ids[item], changed))
        return [sorted(f) for f in found]


def add_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds ``leaks`` to ``docs``: the ``item_id`` and ``edits`` of each benchmark text found in a document.

    ``benchmark`` has ``item_id`` and ``text``.  A text counts as found if a passage of the
    document differs from it by at most 8% of its characters, and less for texts of under 25.
    Items that are null or have fewer than eight characters to compare are found nowhere; null
    and empty documents hold nothing.  An input column named ``leaks`` is replaced.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PART_CHARS))
    columns = [f"leaks_{i}" for i in range(parts)]
    found = docs.drop("leaks")
    for i, column in enumerate(columns):
        if i:  # one part after another, so that only one is in memory
            found = cut_lineage(found)
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == i).collect()
        found = _search(found, column, [(r.item_id, r.text) for r in rows])
    leaks = reduce(F.concat, [F.col(c) for c in columns])
    return found.withColumn("leaks", F.array_sort(leaks)).drop(*columns)


def _search(docs: DataFrame, column: str, items: list[tuple[int, str]]) -> DataFrame:
    held: list[Passages] = []

    def make(texts: list) -> dict:
        if not held:
            held.append(Passages(items))
        return {column: [[{"item_id": i, "edits": e} for i, e in f] for f in held[0].find(texts)]}

    return with_text_columns(docs, f"{column} array<struct<item_id: bigint, edits: int>>", make)

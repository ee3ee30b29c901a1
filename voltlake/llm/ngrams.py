"""Character n-grams of whole texts as numbered features, and their counts over a corpus."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed to this many features.
FEATURES = 1 << 16
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def counts(text: str | None) -> np.ndarray:
    """How often each feature occurs in a text: its n-grams of one, two and three characters."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    found, grams = np.zeros(FEATURES, np.int64), np.zeros(len(codes), np.uint32)
    for size, factor in enumerate(_FACTORS, 1):
        if len(codes) < size:
            break
        grams = (grams[:len(codes) - size + 1] ^ codes[size - 1:]) * factor
        grams ^= grams >> np.uint32(15)
        found += np.bincount(grams * _FACTORS[0] >> np.uint32(16), minlength=FEATURES)
    return found


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its key as text; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_frequencies(docs: DataFrame, label: str, text=lambda t: t) -> dict:
    """For each label, the number of documents and how many of them hold each feature.

    Every document counts.  Each task adds up its own part, so what is moved doesn't depend
    on the number of documents.
    """
    kind = docs.schema[label].dataType.simpleString()

    def add_up(batches) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        kind = None
        for batch in batches:
            kind = batch.column("label").type
            for value, content in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                if value not in held:
                    held[value] = np.zeros(FEATURES + 1, np.int64)
                held[value][:-1] += counts(text(content)) > 0
                held[value][-1] += 1
        for value, total in held.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(used), kind), pa.array(used, pa.int32()), pa.array(total[used])],
                names=["label", "feature", "documents"])

    parts = docs.select(F.col(label).alias("label"), "text").mapInArrow(
        add_up, f"label {kind}, feature int, documents bigint")
    found: dict = {}
    for row in parts.groupBy("label", "feature").agg(F.sum("documents").alias("documents")).toLocalIterator():
        found.setdefault(row.label, np.zeros(FEATURES + 1))[row.feature] = row.documents
    return {value: (total[-1], total[:-1]) for value, total in found.items()}


def sample(docs: DataFrame, label: str, documents: int, total: float, text=lambda t: t) -> list[tuple]:
    """Labels, features and counts of about ``documents`` rows out of ``total``, chosen by the hash of their id and text.

    Copies of a text under different ids are thus chosen one by one.  Labels take no part, so
    the choice is made before labels are joined to texts.
    """
    kind = docs.schema[label].dataType.simpleString()
    share = min(1.0, documents / max(total, 1))
    keys = [c for c in ("doc_id", "text") if c in docs.columns]
    chosen = docs.where(F.xxhash64(*keys, F.lit(11)) <= int((share - 0.5) * 2**64 * (1 - 1e-15)))

    def features(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, content in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                held = counts(text(content))
                used = np.flatnonzero(held)
                packed = [pa.array([a.astype("<i4").tobytes()], pa.binary()) for a in (used, held[used])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], batch.column("label").type), *packed], names=["label", "features", "counts"])

    rows = chosen.select(F.col(label).alias("label"), "text").mapInArrow(
        features, f"label {kind}, features binary, counts binary").collect()
    if total and not rows:
        raise ValueError(f"none of {total:.0f} labelled rows was chosen for training")
    rows.sort(key=lambda r: (bytes(r.features), bytes(r.counts), str(r.label)))  # the same order in every run
    return [(r.label, np.frombuffer(r.features, "<i4"), np.frombuffer(r.counts, "<i4")) for r in rows]

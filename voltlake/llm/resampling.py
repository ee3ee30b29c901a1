"""Draws documents that resemble a target collection, by importance weights on hashed n-grams.

Runs of words are features, and a feature's bucket is its CRC-32 modulo the number of
buckets.  How much more common each bucket is in the target than in the corpus gives a
document's weight; adding Gumbel noise and taking the highest scores is a weighted draw
without replacement.

Few words make up most of every text.  Tasks get the CRC-32 of the most frequent words and
pairs of words in a table, and compute it only for the rare rest.  A CRC can be continued:
that of a run of words follows from that of the run without its last word.  The table saves
time only.  Every feature counts, and its bucket is the same whether or not it is in the table.
"""
from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.batches import slices
from voltlake.llm.positions import add_positions
from voltlake.session import cut_lineage

#: Frequent words, and frequent pairs of words, whose CRC-32 tasks look up.
HEAD = 30_000
#: Words and pairs that a task counts at once, and the longest that may be in the table, in bytes.
COUNTED, HEAD_BYTES = 400_000, 40

#: A to Z become lower case, digits and all bytes of other scripts stay, the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Checksums(dict):
    """The CRC-32 of words; those that aren't in the table are computed each time."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Head:
    """Checksums of frequent words and pairs of words."""

    def __init__(self, frequent: list[bytes]):
        self.words = Checksums((w, crc32(w)) for w in frequent if b" " not in w)
        self.pairs = {tuple(w.split()): crc32(w) for w in frequent if b" " in w}

    def features(self, found: list[bytes], longest: int) -> np.ndarray:
        """The CRC-32 of every run of up to ``longest`` words, joined by one space."""
        sums = list(map(self.words.__getitem__, found))
        features = sums.copy()
        for size in range(2, min(longest, len(found)) + 1):
            ends = islice(found, size - 1, None)
            if size == 2:
                known = map(self.pairs.get, zip(found, found[1:]))
                sums = [crc32(b" " + end, start) if pair is None else pair for pair, start, end in zip(known, sums, ends)]
            else:
                sums = [crc32(b" " + end, start) for start, end in zip(sums, ends)]
            features += sums
        return np.array(features, np.int64)


def frequent_runs(docs: DataFrame, longest: int) -> Head:
    """The most frequent words of all documents, and pairs if features have two words or more.

    Tasks count what they read and drop rare entries when they hold too many.
    """
    def count(batches) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = words(text)
                held[0].update(found)
                if longest > 1:
                    held[1].update(map(b" ".join, zip(found, found[1:])))
                for i, counts in enumerate(held):
                    if len(counts) > COUNTED:
                        held = *held[:i], Counter(dict(counts.most_common(COUNTED // 2))), *held[i + 1:]
        for counts in held:
            top = [(w, n) for w, n in counts.most_common(HEAD) if len(w) <= HEAD_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], names=["run", "times"])

    runs = docs.select("text").mapInArrow(count, "run binary, times bigint").groupBy("run").agg(F.sum("times").alias("times"))
    pair = F.instr(F.col("run").cast("string"), " ") > 0
    top = [r.run for kind in ([~pair, pair] if longest > 1 else [~pair])
           for r in runs.where(kind).orderBy(F.desc("times"), "run").limit(HEAD).collect()]
    return Head([bytes(w) for w in top])


def bucket_totals(docs: DataFrame, head, longest: int, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket; each task adds up its own part."""
    def add_up(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(head.value.features(words(text), longest) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    found = np.zeros(buckets, np.int64)
    parts = docs.select("text").mapInArrow(add_up, "bucket bigint, features bigint")
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        found[row.bucket] = row.features
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, both smoothed by one."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _add_weights(docs: DataFrame, head, gain: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [words(t) for t in part.column("text").to_pylist()]
                features = [head.value.features(w, longest) for w in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(map(len, found), pa.int64()),
                     pa.array(map(len, features), pa.int64()),
                     pa.array([int(gain[f % len(gain)].sum()) for f in features], pa.int64())],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Scores all documents by their likeness to ``target`` and draws ``percent`` of them.

    Features are all runs of 1 to ``longest`` words.  Documents with fewer than
    ``least_words`` words are scored, but neither drawn nor counted in the percentage.
    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; null texts have no words.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise,
    in thousandths) and ``rank``, which is 1 for the highest score and null for documents that
    aren't drawn.  Ties go to the smaller ``doc_id``; rows that share an id have the same noise
    and are drawn one by one.  An empty target prefers rare words.
    """
    head = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, longest))
    gain = gains(bucket_totals(docs, head, longest, buckets), bucket_totals(target, head, longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = cut_lineage(_add_weights(docs, head, gain, longest).withColumn(
        "score", F.col("weight") + F.coalesce(noise, F.lit(0))))

    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = add_positions(scored, [F.desc(enough), F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))

"""Removal of word sequences that a corpus has had before.

A window of words is repeated only if its two halves are.  So windows of half the length
are compared first, and only those that occur more than once are extended to the full
length and compared again.  Every longer repeat is covered by repeated windows, so the
doubling ends there.

Comparing all half windows would move the whole corpus once for every level.  A full
window is therefore represented by the half window in it that has the smallest hash.
Equal windows choose equal halves, so nothing is missed, and neighbouring windows mostly
share their choice, so few halves need to be compared.  Each carries one hash of the set of
full windows that chose it.  Where an earlier half has the same set, as in copies, all of
them are repeated.  Only where one half stands for different sets do their windows have to be
compared one by one, and of equal sets only the first takes part.

Where a half is very common, its full windows are compared one by one at once, so they meet
by their own hashes in many tasks.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.batches import slices
from voltlake.operators.joins import hot_keys

#: Texts whose repeats among themselves are settled before anything is shuffled hold about this many bytes.
TOGETHER = 4_000_000
#: A half window is common with more than this share of the rows, as seen in this part of the documents.  Results don't
#: depend on it, only how evenly the work is spread.
COMMON, SEEN = 1e-4, 1 / 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Runs of ``count`` neighbouring windows.  Those with the same ``key`` and ``same`` are equal.  ``place`` is a text's hash
#: and the number of the first word.  A negative count says that the windows are known to be repeated.
_RUNS = "key bigint, same bigint, doc_id bigint, place bigint, count int"


def words_of(text: str | None) -> list[bytes]:
    """What ASCII white space separates, as UTF-8."""
    return (text or "").encode().split()


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash from two, which depends on their order."""
    mixed = left * _ODD + (right ^ right >> np.uint64(29))
    return (mixed ^ mixed >> np.uint64(32)) * _ODD


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes."""
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _ODD + words[i:i + count]
    return (total ^ total >> np.uint64(31)) * _ODD


def _ids(column: pa.Array) -> np.ndarray:
    """Document ids, a null as the smallest number."""
    return column.fill_null(-2**63).to_numpy(zero_copy_only=False)


def _nullable(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, mask=ids == -2**63)


def _earlier_first(key: np.ndarray, ids: np.ndarray, text_hash: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have a key that also stands at an earlier place."""
    order, later = np.lexsort((start, text_hash, ids)), np.empty(len(key), bool)
    _, first, group = np.unique(key[order], return_index=True, return_inverse=True)
    later[order] = np.logical_or.reduce([p[order] != p[order][first][group] for p in (ids, text_hash, start)])
    return later


def _runs(key, same, ids, text_hash, start, count, known) -> pa.RecordBatch:
    """Rows of ``_RUNS``, in which neighbours that are known to be repeated become one."""
    joined = np.zeros(len(key), bool)
    joined[1:] = (known[1:] & known[:-1] & (ids[1:] == ids[:-1]) & (text_hash[1:] == text_hash[:-1])
                  & (start[1:] == start[:-1] + count[:-1]))
    new = np.flatnonzero(~joined)
    total = np.add.reduceat(count, new) if len(new) else count
    key, same, ids, text_hash, start, known = (c[new] for c in (key, same, ids, text_hash, start, known))
    # Known rows needn't meet any others, so they are spread evenly.
    key = np.where(known, _mix(ids.astype(np.uint64), start.astype(np.uint64)), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(np.where(known, 0, same.view(np.int64))), _nullable(ids),
         pa.array(text_hash.astype(np.int64) << 32 | start), pa.array(np.where(known, -total, total).astype(np.int32))],
        names=["key", "same", "doc_id", "place", "count"])


class _Windows:
    """The hashes of all windows of some texts."""

    def __init__(self, part: pa.RecordBatch, window: int):
        texts = [words_of(t) for t in part.column("text").to_pylist()]
        sizes = np.array([len(t) for t in texts])
        words = np.array([xxhash.xxh3_64_intdigest(w) for t in texts for w in t], np.uint64)
        half = (window + 1) // 2
        self.first = np.cumsum(sizes) - sizes  # word of each text
        if len(words) < window:
            self.halves = self.full = self.second = np.empty(0, np.uint64)
        else:
            self.halves = _window_hashes(words, half)
            left, right = self.halves[:len(self.halves) - window + half], self.halves[window - half:]
            self.full, self.second = _mix(left, right), _mix(right, left)
        self.doc = np.repeat(np.arange(len(texts)), sizes)[:len(self.full)]
        #: where a window lies in one text
        self.starts = np.flatnonzero(np.arange(len(self.full)) + window <= np.cumsum(sizes)[self.doc])
        self.ids, self.text_hash = _ids(part.column("doc_id")), part.column("text_hash").to_numpy()

    def one_by_one(self, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Columns for ``_runs`` of the windows that start at these words."""
        doc = self.doc[at]
        ids, text_hash, start = self.ids[doc], self.text_hash[doc], at - self.first[doc]
        known = _earlier_first(self.full[at], ids, text_hash, start)
        return self.full[at], self.second[at], ids, text_hash, start, np.ones(len(at), np.int64), known


def _half_windows(window: int, common: np.ndarray):
    """Finds the half windows that stand for the full windows of each text, or the full windows of ``common`` halves."""
    inside = window // 2 + 1  # half windows in a full one

    def find(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=TOGETHER):
                all_ = _Windows(part, window)
                starts, full, halves = all_.starts, all_.full, all_.halves
                if not len(starts):
                    continue
                chosen = np.empty(len(full), np.int64)
                around = np.lib.stride_tricks.sliding_window_view(halves, inside)
                for at in range(0, len(full), 1 << 18):
                    chosen[at:at + (1 << 18)] = around[at:at + (1 << 18)].argmin(axis=1)
                chosen += np.arange(len(full))
                own, doc = chosen[starts], all_.doc[starts]
                new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])]))
                count = np.diff([*new, len(starts)])
                doc, first = doc[new], starts[new] - all_.first[doc[new]]
                ids, text_hash, key = all_.ids[doc], all_.text_hash[doc], halves[own[new]]
                same = np.add.reduceat(full[starts] * (full[starts] | np.uint64(1)), new)
                # What stands here before with the same windows is repeated, whatever other texts hold.
                known = _earlier_first(_mix(key, same), ids, text_hash, first)
                alone = ~known & np.isin(key, common)
                yield _runs(*(c[~alone] for c in (key, same, ids, text_hash, first, count, known)))
                if alone.any():
                    yield _runs(*all_.one_by_one(starts[np.repeat(alone, count)]))

    return find


def _full_windows(window: int):
    """Extends half windows that stand for different full windows; what is known to be repeated is passed on."""
    def find(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=TOGETHER):
                all_ = _Windows(part, window)
                lists = part.column("runs")
                runs, doc = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                start, count = (runs.field(n).to_numpy().astype(np.int64) for n in ("start", "count"))
                known = count < 0
                order = np.lexsort((start[known], doc[known]))
                settled, start_known, size = doc[known][order], start[known][order], -count[known][order]
                nothing = np.zeros(len(settled), np.uint64)
                yield _runs(nothing, nothing, all_.ids[settled], all_.text_hash[settled], start_known, size,
                            np.ones(len(settled), bool))
                first, size = (start + all_.first[doc])[~known], count[~known]
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                yield _runs(*all_.one_by_one(np.sort(at)))

    return find


def _compared(runs: DataFrame) -> DataFrame:
    """Adds ``later``, if equal windows start earlier, and ``mixed``, if others with the same key differ."""
    equal = Window.partitionBy("key", "same").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, 0)
    alike = Window.partitionBy("key")
    first = F.first(F.struct("doc_id", "place")).over(equal)
    return (runs.repartition("key").sortWithinPartitions("key", "same", "doc_id", "place")
            .withColumn("later", (F.col("count") < 0) | ~first.eqNullSafe(F.struct("doc_id", "place")))
            .withColumn("mixed", F.min("same").over(alike) != F.max("same").over(alike)))


def _by_text(runs: DataFrame) -> DataFrame:
    """The runs of each text as one list, no longer than the text; the count of repeated windows is negative."""
    count = F.when(F.col("later"), -F.abs("count")).otherwise(F.col("count"))
    start = F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    return runs.groupBy(F.col("doc_id").alias("in_id"), F.shiftright("place", 32).cast("int").alias("in_hash")).agg(
        F.collect_list(F.struct(start.alias("start"), count.alias("count"))).alias("runs"))


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    return docs.join(_by_text(runs), F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_hash")), how)


def half_windows(docs: DataFrame, window: int) -> DataFrame:
    """The rows that are compared first: those that may hold equal windows have the same ``key``."""
    docs = docs.select("doc_id", "text_hash", "text")
    seen = docs.sample(SEEN, seed=0).mapInArrow(_half_windows(window, np.empty(0, np.uint64)), _RUNS)
    common = [r.key for r in hot_keys(seen, "key", COMMON).collect()]  # at most 1 / COMMON numbers
    return docs.mapInArrow(_half_windows(window, np.array(common, np.int64).view(np.uint64)), _RUNS)


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Removes each word that a window of ``window`` words covers which also starts earlier in the corpus.

    Earlier is a smaller ``doc_id``, or a smaller start in the same document; windows are
    judged on the input, not on what is left.  Returns for each row of ``docs`` its
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    Null and empty texts have no words.  Rows that repeat an id and its text are one document
    and get the same result; other texts under the same id stand in the order of their
    hashes.  Documents without an id come first.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    docs = docs.select("doc_id", "text", F.hash("text").alias("text_hash"))
    halves = _compared(half_windows(docs, window)).where("later or mixed")
    extended = _with_runs(docs, halves, "inner").select("doc_id", "text_hash", "text", "runs").mapInArrow(
        _full_windows(window), _RUNS)
    marked = _with_runs(docs, _compared(extended).where("later"), "left")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, removed, kept = [], [], []
                for text, runs in zip(part.column("text").to_pylist(), part.column("runs")):
                    words = words_of(text)
                    sizes.append(len(words))
                    if runs.is_valid:
                        start, count = (runs.values.field(n).to_numpy() for n in ("start", "count"))
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, start, 1)
                        np.add.at(steps, start - count - 1 + window, -1)
                        stays = np.cumsum(steps[:-1]) == 0
                        words = [words[i] for i in np.flatnonzero(stays).tolist()]
                    removed.append(sizes[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return marked.select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")

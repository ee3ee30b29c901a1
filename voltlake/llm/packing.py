"""Packs documents into sequences of equal length that all hold the same mixture of sources.

Each source has a queue of tokens.  Every sequence visits the queues in turn and takes from
each its share of the sequence, plus what the queue still owes from earlier sequences or
less what it gave too much.  What is owed stays below a token for each queue, so it is never
more than rounding, and it follows from the number of tokens taken so far.  A task can
therefore begin at any sequence with the right balance and needs no earlier task.

Queues that run dry leave their share to the others.  As documents may be cut anywhere, only
the last sequence is shorter than the rest.
"""
from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.batches import slices
from voltlake.llm.token_store import library_encoder
from voltlake.session import scratch_path

#: Sources with a queue of their own; all smaller ones share one more queue.
QUEUES = 63
#: Starts of queues in tasks that are sent to all machines; there are at most 64 for each task that encodes.
BROADCAST_ROWS = 500_000

_PIECE = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Mixture:
    """Which tokens of each queue go to which sequence.

    ``totals`` has the tokens in each queue and ``weights`` the share that each should have.
    Queues of weight 0 follow once all others have run dry.
    """

    def __init__(self, totals: list[int], weights: list[float], length: int):
        self.length, self.total = length, sum(totals)
        self.starts: list[int] = []  # a phase ends when a queue runs dry: its first token,
        self.taken: list[list[int]] = []  # what each queue gave before it,
        self.sums: list[list[int]] = []  # and the running sum of what each queue gives in it
        left, at = list(totals), 0
        while any(left):
            shares = [Fraction(w) if n else 0 for w, n in zip(weights, left)]
            if not any(shares):
                shares = left
            rounds = min(Fraction(n) / s for n, s in zip(left, shares) if s)
            given = [int(s * rounds) for s in shares]
            self.starts.append(at)
            self.taken.append([n - m for n, m in zip(totals, left)])
            self.sums.append([0, *accumulate(given)])
            left = [n - g for n, g in zip(left, given)]
            at += sum(given)
        self.borders = lru_cache(maxsize=4096)(self._borders)

    def _borders(self, phase: int, tokens: int) -> list[int]:
        """How many of a phase's first ``tokens`` tokens come from the first queue, the first two, and so on.

        Each border keeps its proportion to the next one.  It never moves back, and all
        borders are exact at the end of the phase.
        """
        sums = self.sums[phase]
        found = [0] * len(sums)
        found[-1] = tokens
        for queue in range(len(sums) - 2, 0, -1):
            found[queue] = found[queue + 1] * sums[queue] // sums[queue + 1] if sums[queue + 1] else 0
        return found

    def given(self, queue: int, at: int) -> int:
        """Tokens that a queue has given to the first ``at`` tokens of all sequences."""
        phase = bisect_right(self.starts, at) - 1
        borders = self.borders(phase, at - self.starts[phase])
        return self.taken[phase][queue] + borders[queue + 1] - borders[queue]

    def pieces(self, queue: int, first: int, count: int) -> Iterator[tuple[int, int, int]]:
        """Sequence, offset and length of the pieces into which ``count`` tokens of a queue are cut."""
        low, high = 0, self.total // self.length  # the last sequence that begins before the first token is taken
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.given(queue, middle * self.length) <= first else (low, middle - 1)
        at = low * self.length
        while count:
            phase = bisect_right(self.starts, at) - 1
            phase_end = self.starts[phase + 1] if phase + 1 < len(self.starts) else self.total
            end = min(at - at % self.length + self.length, phase_end)
            before = self.borders(phase, at - self.starts[phase])
            after = self.borders(phase, end - self.starts[phase])
            start = self.taken[phase][queue] + before[queue + 1] - before[queue]
            stop = self.taken[phase][queue] + after[queue + 1] - after[queue]
            if first < stop:
                size = min(count, stop - first)
                place = at % self.length + after[queue] - before[queue] + first - start
                yield at // self.length, place, size
                first, count = first + size, count - size
            at = end


def _encode(docs: DataFrame, vocabulary: str, end_id: int, queues: dict[str | None, int]) -> DataFrame:
    """Each document's ids, its queue, and the tokens that its task has put into that queue before it."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get().partitionId(), library_encoder(vocabulary).encode
        filled = [0] * (len(queues) + 1)
        for batch in batches:
            for part in slices(batch):
                found = [np.array([*encode(text or ""), end_id], "<u4") for text in part.column("text").to_pylist()]
                into = [queues.get(source, len(queues)) for source in part.column("source").to_pylist()]
                before = []
                for queue, ids in zip(into, found):
                    before.append(filled[queue])
                    filled[queue] += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([task] * len(into), pa.int32()), pa.array(into, pa.int32()),
                     pa.array(before, pa.int64()), pa.array(map(len, found), pa.int64()),
                     pa.array([ids.tobytes() for ids in found], pa.binary())],
                    names=["doc_id", "task", "queue", "before", "n_tokens", "ids"])

    return docs.select("doc_id", "source", "text").mapInArrow(
        work, "doc_id bigint, task int, queue int, before bigint, n_tokens bigint, ids binary")


def pack(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048,
         shares: dict[str | None, float] | None = None) -> DataFrame:
    """Cuts documents into pieces and gives each its place in a sequence of ``length`` tokens.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Each document's ids are followed by
    ``end_id``, also if its text is null or empty.  ``shares`` names the sources' proportions
    in every sequence (sources that it leaves out follow when those have run dry); without it,
    they are those of the whole corpus.  The largest sources have queues of their own, all
    others share one.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (32-bit little-endian integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  Rows that share an id are packed one by one.  The encoded documents stay in
    the shared scratch folder, from which the result is read.
    """
    spark = docs.sparkSession
    if shares is None:
        sizes = docs.groupBy("source").agg(F.sum(F.octet_length("text")).alias("size"))
        named = [r.source for r in sizes.orderBy(F.desc_nulls_last("size"), "source").limit(QUEUES).collect()]
    elif len(shares) <= QUEUES and all(s > 0 for s in shares.values()):
        named = list(shares)
    else:
        raise ValueError(f"shares must be positive and name at most {QUEUES} sources")
    path = scratch_path(spark, "packing")
    _encode(docs, vocabulary, end_id, {source: i for i, source in enumerate(named)}).write.parquet(path)
    tokens = spark.read.parquet(path)

    parts = tokens.groupBy("queue", "task").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("queue", "task", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))
    filled = {r.queue: r for r in parts.groupBy("queue").agg(
        F.sum("part_tokens").alias("tokens"), F.count("*").alias("parts")).collect()}
    totals = [filled[queue].tokens if queue in filled else 0 for queue in range(len(named) + 1)]
    weights = [shares[source] for source in named] + [0] if shares else totals

    def cut(batches) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(totals, weights, length)
        for batch in batches:
            for part in slices(batch, "ids"):
                rows = []
                for doc_id, queue, first, count, ids in zip(*(part.column(c).to_pylist() for c in part.schema.names)):
                    start = 0
                    for sequence, offset, size in mixture.pieces(queue, first, count):
                        rows.append((doc_id, start, size, ids[4 * start:4 * (start + size)], count, sequence, offset))
                        start += size
                kinds = [pa.binary() if f == 3 else pa.int64() for f in range(7)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    if sum(r.parts for r in filled.values()) <= BROADCAST_ROWS:  # beyond that, the ids are shuffled to join
        starts = F.broadcast(starts)
    placed = tokens.join(starts, ["queue", "task"]).select(
        "doc_id", "queue", (F.col("part_start") + F.col("before")).alias("first"), "n_tokens", "ids")
    return placed.mapInArrow(cut, _PIECE)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the tokens of each whole sequence, from the rows of ``pack``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one piece for each token of a sequence
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))

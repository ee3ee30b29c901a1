"""Exact search for the vectors with the highest inner products.

Vectors are cut into slices of dimensions, and each slice gives a partial score.  Three
phases find the best k rows of each query without ranking all scores:

1. Each block of rows lists its k best partial scores of each slice.  The totals of the
   listed rows are gathered, and the k-th best total of a query is a safe cutoff.
2. The cutoff goes back to the blocks.  With m slices, a row whose partial scores all lie
   below the m-th part of the cutoff can't reach it, so only the other rows are collected.
3. The remaining slices of those rows are added up, and totals below the cutoff go.

Queries and rows are dealt into blocks of bounded size, and each pair of blocks is one
task, so neither side is ever held or broadcast whole.
"""
from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import cut_lineage

#: Rows and queries in a block, and the queries that are scored at once within it.
ROWS, QUERIES, AT_ONCE = 16_384, 4_096, 128
SLICES = 4

_FOUND = "query_id bigint, query_copy int, vec_id bigint, copy int, score bigint"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``copy``, ``size`` and ``parts``: floor(scale * x) of each of ``size`` components, as packed integers.

    They have 32 bits, or 64 in a vector that needs them; larger ones are an error.  Vectors
    that are null or empty, or hold a null or a non-finite value, are left out.  ``copy``
    numbers the rows that share an id.
    """
    def pack(batches):
        for batch in batches:
            kept, sizes, parts = [], [], []
            for row, vector in enumerate(batch.column("embedding")):
                if vector.is_valid and len(vector) and not vector.values.null_count:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(values).all():
                        scaled = np.floor(scale * values)
                        largest = np.abs(scaled).max()
                        if largest >= 2**63:
                            raise OverflowError(f"vector {batch.column('vec_id')[row]} has a component beyond 64 bits")
                        kept.append(row)
                        sizes.append(len(values))
                        parts.append(scaled.astype(np.int32 if largest < 2**31 else np.int64).tobytes())
            ids = batch.column("vec_id").take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(sizes, pa.int32()), pa.array(parts, pa.binary())], ["vec_id", "size", "parts"])

    copies = Window.partitionBy("vec_id").orderBy("parts")
    packed = vectors.select("vec_id", "embedding").mapInArrow(pack, "vec_id bigint, size int, parts binary")
    return packed.where("vec_id is not null").withColumn("copy", F.row_number().over(copies))


def _matrix(parts: pa.ChunkedArray, size: int) -> np.ndarray:
    packed = parts.to_pylist()
    if all(len(p) == 4 * size for p in packed):
        return np.frombuffer(b"".join(packed), np.int32).reshape(-1, size)
    return np.array([np.frombuffer(p, np.int32 if len(p) == 4 * size else np.int64) for p in packed], np.int64)


def _partial_scores(queries: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Each slice's inner products, in numbers wide enough to be exact for the ``wanted`` pairs."""
    sizes = [np.abs(m, dtype=np.int64) for m in (queries, rows)]
    largest = int(sizes[0].max()) * int(sizes[1].max()) * rows.shape[1]
    if largest >= 2**63:
        sums = sizes[0].astype(np.float64) @ sizes[1].astype(np.float64).T
        if sums[wanted].max(initial=0) >= 2**63 * (1 - 1e-9):
            raise OverflowError("the components are so large that inner products leave 64 bits")
    exact = np.float64 if largest < 2**53 else np.int64
    cuts = np.array_split(np.arange(rows.shape[1]), min(SLICES, rows.shape[1]))
    return [queries[:, c].astype(exact) @ rows[:, c].astype(exact).T for c in cuts]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, in any order."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.broadcast_to(
        np.arange(scores.shape[1]), scores.shape)


def _search_blocks(k: int, with_cutoff: bool):
    """What a task does with a block of queries and a block of rows."""
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[], [], [], [], []]
        if queries.num_rows and rows.num_rows:
            size = rows["size"][0].as_py()
            matrix, ids, copies = _matrix(rows["parts"], size), rows["vec_id"].to_numpy(), rows["copy"].to_numpy()
            for start in range(0, queries.num_rows, AT_ONCE):
                part = queries.slice(start, AT_ONCE)
                own, own_copy = part["query_id"].to_numpy(), part["query_copy"].to_numpy()
                other = (own[:, None] != ids) | (own_copy[:, None] != copies)
                partial = _partial_scores(_matrix(part["query_parts"], size), matrix, other)
                enough = np.zeros(other.shape, bool)
                if with_cutoff:
                    share = -(-part["cutoff"].to_numpy()[:, None] // len(partial))  # rounded up
                    for scores in partial:
                        enough |= scores >= share
                else:
                    for scores in partial:  # one more, as the query itself may be listed
                        np.put_along_axis(enough, _best(scores, k + 1), True, axis=1)
                query, row = np.nonzero(enough & other)
                total = sum(scores[query, row] for scores in partial).astype(np.int64)
                if with_cutoff:
                    reached = total >= part["cutoff"].to_numpy()[query]
                    query, row, total = query[reached], row[reached], total[reached]
                order = np.lexsort((copies[row], ids[row], -total, query))
                query, row, total = query[order], row[order], total[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, row, total = query[place < k], row[place < k], total[place < k]
                for column, values in zip(found, (own[query], own_copy[query], ids[row], copies[row], total)):
                    column.append(values)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
        columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(found, types)]
        return pa.Table.from_arrays(columns, names=["query_id", "query_copy", "vec_id", "copy", "score"])

    return search


def top_k(vectors: DataFrame, is_query, k: int, scale: int = 1024) -> DataFrame:
    """The k rows with the highest integer inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query`` holds are
    searched against every row but themselves.  Components count as floor(scale * x).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``.  A query with fewer than k candidates gets all of them.  Rows
    without an id and vectors that ``whole_vectors`` leaves out take no part; vectors are
    compared with those of their own length.  Rows that share an id are rows of their own.
    Components too large for 64-bit scores raise an ``OverflowError``.
    """
    rows = cut_lineage(whole_vectors(vectors, scale))
    queries = rows.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("copy").alias("query_copy"), F.col("parts").alias("query_parts"),
        F.col("size").alias("query_size"))
    row_blocks = max(1, math.ceil(rows.count() / ROWS))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES))

    def own(count: int, *key: str):
        return F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = (rows.withColumn("row_block", own(row_blocks, "vec_id", "copy"))
             .withColumn("query_block", every(query_blocks)).groupBy("size", "row_block", "query_block"))

    def search(asked: DataFrame, with_cutoff: bool) -> DataFrame:
        asked = (asked.withColumn("in_block", own(query_blocks, "query_id", "query_copy"))
                 .withColumn("meets_block", every(row_blocks)).groupBy("query_size", "meets_block", "in_block"))
        return asked.cogroup(dealt).applyInArrow(_search_blocks(k, with_cutoff), _FOUND)

    best = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id", "copy")
    listed = search(queries, False).withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    cutoffs = listed.select("query_id", "query_copy", F.col("score").alias("cutoff"))
    lowest = F.lit(1 - 2**63).cast("long")  # with fewer than k candidates, all of them are wanted
    asked = queries.join(cutoffs, ["query_id", "query_copy"], "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    return (search(asked, True).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

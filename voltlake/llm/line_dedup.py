"""Removal of runs of lines that a corpus has had before.

Of each window of neighbouring lines, the line with the smallest hash is its fingerprint
(winnowing).  Equal windows choose the same line, so any repeated run that is as long as a
window shares a fingerprint with its first occurrence, and most lines needn't be compared.
Positions are joined on fingerprints; where one occurs more than once, the match is
extended over the lines before and after it, and runs that also stand earlier are deleted.
A line that very many documents share is spread over several tasks.

The beginning and the end of a document count as lines here.  So one line that many
documents begin or end with, such as a header or a licence, is a repeated run as well.

A long line, such as a paragraph, hardly recurs by chance.  It is a run of its own, whatever
stands around it, and always a fingerprint.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from voltlake.llm.batches import slices
from voltlake.operators.joins import salted_join
from voltlake.session import cut_lineage

#: Stands for the beginning and the end of a document.  It is the largest hash, so it is never a fingerprint.
EDGE = 2**63 - 1

#: Hashes of short lines start here and those of long lines end here, so that windows choose long lines first.
SHORT = 2**61

_MARKS = "doc_id bigint, text_hash int, at int, around array<bigint>"


def _owners(lines: list[str]) -> np.ndarray:
    """For each line the number of the visible line that it belongs to: blank lines go with the one before."""
    return np.cumsum([bool(line.strip()) for line in lines], dtype=np.int64) - 1


def _line_hash(line: str, alone: int) -> int:
    """A hash below ``SHORT`` for a line of ``alone`` words; without spaces, eight characters count as a word."""
    long = len(line) >= 8 * alone or len(line) >= 2 * alone - 1 and len(line.split()) >= alone
    return (xxhash.xxh3_64_intdigest(line) >> 3) + (0 if long else SHORT)


def _fingerprints(run: int, alone: int):
    """Finds the fingerprint lines of each text, each with the ``run`` - 1 lines before and after it."""
    def find(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, hashes, found, around = part.column("doc_id"), part.column("text_hash"), [], []
                rows = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    visible = [line for line in map(str.strip, (text or "").split("\n")) if line]
                    if not visible:
                        continue
                    lines = np.array([EDGE, *(_line_hash(v, alone) for v in visible), EDGE], np.int64)
                    chosen = np.flatnonzero(lines < SHORT)
                    if len(lines) >= run:
                        windows = np.lib.stride_tricks.sliding_window_view(lines, run)
                        chosen = np.union1d(chosen, windows.argmin(axis=1) + np.arange(len(windows)))
                    padded = np.concatenate([np.full(run - 1, -1), lines, np.full(run - 1, -1)])
                    around.append(np.lib.stride_tricks.sliding_window_view(padded, 2 * run - 1)[chosen])
                    found.append(chosen)
                    rows.append(np.full(len(chosen), row))
                if found:
                    around, rows = np.concatenate(around), pa.array(np.concatenate(rows))
                    values = pa.array(around.ravel(), mask=around.ravel() < 0)
                    offsets = pa.array(np.arange(len(around) + 1) * (2 * run - 1), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(rows), hashes.take(rows), pa.array(np.concatenate(found), pa.int32()),
                         pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "text_hash", "at", "around"])

    return find


def repeated_runs(docs: DataFrame, run: int, alone: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and ``size`` of each run of lines that also starts earlier.

    A run has ``run`` lines, or is one line of at least ``alone`` words.
    """
    marks = docs.select("doc_id", "text_hash", "text").mapInArrow(_fingerprints(run, alone), _MARKS)
    marks = cut_lineage(marks.withColumn("fingerprint", F.col("around")[run - 1]))
    shared = marks.groupBy("fingerprint").agg(F.count("*").alias("times")).where("times > 1")
    met = salted_join(marks, shared, "fingerprint", "inner", salt_by=["doc_id", "at"])
    windows = F.transform(F.sequence(F.lit(0), F.lit(run - 1)), lambda i: F.struct(
        (F.col("at") + i - run + 1).alias("start"), F.slice("around", i + 1, run).alias("lines")))
    single = F.array(F.struct(F.col("at").alias("start"), F.array("fingerprint").alias("lines")))
    windows = F.when(F.col("fingerprint") < SHORT, F.concat(windows, single)).otherwise(windows)
    extended = met.select("doc_id", "text_hash", F.explode(windows).alias("window")).where(
        "not exists(window.lines, line -> line is null)")
    extended = extended.select(F.struct("doc_id", "text_hash", "window.start").alias("place"),
                               F.size("window.lines").alias("size"), F.xxhash64("window.lines").alias("lines"))
    first = extended.groupBy("lines").agg(F.min("place").alias("first"))
    matched = salted_join(extended, first, "lines", "inner", salt_by=["place"])
    return matched.where(~F.col("place").eqNullSafe(F.col("first"))).select("place.*", "size").distinct()


def remove_repeated_lines(docs: DataFrame, run: int = 2, alone: int = 50) -> DataFrame:
    """Deletes each line covered by ``run`` successive lines that also occur earlier in the corpus.

    A line of at least ``alone`` words, or of eight times as many characters, is deleted
    wherever it occurs again.  Earlier is a smaller ``doc_id``, or an earlier line of the same document; runs are judged
    on the input.  Lines are compared without outer white space.  A blank line is none: it
    stays or goes with the line before it.  The ends of a document count as lines.

    Returns the rows and columns of ``docs`` with what is left in ``text``, and ``n_lines`` and
    ``n_removed`` (visible lines), which replace input columns of these names.  A null text
    stays null.  Rows that repeat an id and its text are one document and get the same result;
    other texts under the same id stand in the order of their hashes, and documents without
    an id come first.
    """
    if run < 2:
        raise ValueError("a run has at least two lines")
    added = ["n_lines", "n_removed"]
    kept = [f for f in docs.schema.fields if f.name not in added]
    keyed = docs.select(*[f"`{f.name}`" for f in kept]).select(F.struct("*").alias("row"))
    keyed = keyed.select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"),
                         F.hash("row.text").alias("text_hash"))
    runs = repeated_runs(keyed, run, alone).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.array("start", "size")).alias("runs"))  # no more than twice as many as a text has lines
    runs = runs.select(F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_hash"), "runs")
    marked = keyed.join(runs, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_hash")),
                        "left").select("row.*", "runs")
    marked = marked.toDF(*[f"c{i}" for i in range(len(kept))], "runs")
    place = [f.name for f in kept].index("text")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"c{place}"):
                texts, sizes, removed = [], [], []
                for text, runs in zip(part.column(f"c{place}").to_pylist(), part.column("runs").to_pylist()):
                    lines = (text or "").split("\n")
                    owners = _owners(lines)
                    gone = np.zeros(owners[-1] + 3, bool)  # with both ends
                    for start, size in runs or ():
                        gone[start:start + size] = True
                    gone[0] = False
                    texts.append("\n".join([line for line, out in zip(lines, gone[owners + 1]) if not out])
                                 if runs else text)
                    sizes.append(int(owners[-1]) + 1)
                    removed.append(int(gone[1:-1].sum()))
                columns = [pa.array(texts, pa.string()) if i == place else part.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                                                 names=[*[f.name for f in kept], *added])

    fields = [StructField("text", StringType()) if f.name == "text" else f for f in kept]
    return marked.mapInArrow(cut, StructType([*fields, *[StructField(n, LongType()) for n in added]]))

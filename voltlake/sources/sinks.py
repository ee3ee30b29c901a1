"""Sinks: warehouse tables, partitioned clean tables and BI exports.

Every write replaces earlier output.  Row counts are read back from what was
written, so a manifest always describes the files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import SORTED_ROWS

#: Delimited files keep outer spaces, quotes and line breaks of their values.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_options(spark: SparkSession, path: str) -> dict:
    """Options to read the delimited files at ``path``, in splits unless values hold line breaks.

    A quoted value with a line break leaves a line with an odd number of quotes.  Files
    without such lines can be read by many tasks each, others only whole.
    """
    lines = spark.read.text(path)
    broken = lines.where(F.length("value") % 2 != F.length(F.replace("value", F.lit('"'), F.lit(""))) % 2)
    return CSV_OPTIONS | {"multiLine": not broken.isEmpty()}


#: Rows that one task writes at most, on average.
TASK_ROWS = 5_000_000


def deal_by(df: DataFrame, column: str) -> DataFrame:
    """Deals rows to tasks for writing them partitioned by ``column``.

    Each value goes to one task, or to several once values have many rows.  Adaptive
    execution would leave many small partitions to a single task, which writes file by file.
    A task has to sort its rows by value, so the number of tasks grows with the rows.
    """
    size = df.agg(F.count_distinct(column).alias("values"), F.count(F.lit(1)).alias("rows")).first()
    pieces = 1 + size.rows // (TASK_ROWS * max(size["values"], 1))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, size["values"] * pieces if pieces > 1 else 1,
                size.rows // SORTED_ROWS)
    return df.repartition(tasks, F.col(column), F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))


def write_table(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, optionally partitioned; partitions it no longer has go."""
    if partition_by:
        # let adaptive execution size the write tasks by partition value, so each
        # task writes few folders and no file is tiny or huge
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and structs become JSON text so every column fits a delimited file."""
    cols = []
    for f in df.schema.fields:
        simple = f.dataType.simpleString()
        if simple.startswith(("array", "struct", "map")):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame | None], root: str,
                  json_tables: dict[str, DataFrame | None] | None = None) -> DataFrame:
    """Export tables as headered CSV, compressed with gzip (and validation results as JSON) with a manifest.

    A table given as None is skipped without error.  Row counts are the data
    rows read back from each written export.
    """
    rows = []
    base = root.rstrip("/")
    for name, df in tables.items():
        if df is None:
            continue
        path = f"{base}/{name}"
        _csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS, compression="gzip").csv(path)
        rows.append((name, "csv", spark.read.options(**csv_options(spark, path)).csv(path).count()))
    for name, df in (json_tables or {}).items():
        if df is None:
            continue
        path = f"{base}/{name}_json"
        df.write.mode("overwrite").json(path)
        rows.append((name, "json", spark.read.json(path).count()))
    return spark.createDataFrame(rows, "table_name string, format string, row_count bigint")

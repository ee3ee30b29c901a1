"""Readers for the raw feeds, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS
from .sinks import csv_options


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    ``root`` holds one ``<name>.parquet`` (file or folder) per table; ``fmt`` may
    be ``csv`` for headered delimited exports, where an empty field is NULL.
    """
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv(spark, path, RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headered CSV source; an empty field is NULL."""
    return spark.read.schema(schema).options(**csv_options(spark, path)).csv(path)


class RawFeeds:
    """Lazy access to every raw feed under one folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

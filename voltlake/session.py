"""Spark session defaults and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning
# (partition coalescing, size-checked broadcast conversion, skew splitting),
# zone-less UTC wall-clock time and Arrow transfer for grouped pandas steps.
# Streams keep their state on disk, and checkpoints go once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "voltlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    The master and the number of shuffle partitions stay as the cluster or the
    submit command sets them, unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session with no
    setting gets a fresh private folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="voltlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` reliably in the checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as a compressed table in a new scratch folder and read it from there, for plans that use it several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_tables(spark: SparkSession):
    """Gives a function that stores a frame as a compressed table and returns that; the tables go at the end.

    Checkpoints hold rows as they are in memory, which takes many times the disk space.
    """
    root = scratch_path(spark, "kept")

    def keep(df):
        path = f"{root}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def spread_for_compute(df, *keys, factor: int = 2):
    """Hash-partition ``df`` by ``keys`` into a fixed number of partitions.

    Grouped pandas steps are CPU-bound on little data; adaptive execution would
    merge their small shuffle partitions into one task and serialise the work.
    An explicit partition count is kept as given, and the grouped step reuses
    this partitioning without a second shuffle.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism * factor, 1)
    return df.repartition(n, *keys)


#: Rows that one task sorts, on average.
SORTED_ROWS = 500_000


def spread_for_sort(df, *keys, rows: int = SORTED_ROWS, counted=None):
    """Hash-partition ``df`` by ``keys`` into tasks of at most about ``rows`` rows each.

    A sort keeps its rows in memory, so a fixed number of tasks would need more of it with
    every row.  ``df``, or ``counted`` in its place, is counted, which takes little time for stored tables.
    """
    n = -(-(df if counted is None else counted).count() // rows)
    return df.repartition(max(n, df.sparkSession.sparkContext.defaultParallelism), *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

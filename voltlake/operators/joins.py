"""Joins that stay balanced when one key carries a large share of the rows.

A busy station can hold a third of all sessions.  A plain shuffle join sends
all of its rows to one task.  ``salted_join`` spreads them instead:

* key counts are pre-aggregated (map-side partial counts over the key column
  only), and a key is *hot* when it holds more than ``hot_fraction`` of the
  counted rows, so there are at most ``1 / hot_fraction`` hot keys — a proven
  bound, which makes the hot-key list safe to broadcast;
* left rows with a hot key or none get a salt from a hash of ``salt_by`` (stable, so a
  retried task reproduces it), other rows salt 0;
* right rows with a hot key are repeated once per salt value, other rows once
  with salt 0, and the join runs on (key, salt).

The left side is read once; only the hot keys' right rows are multiplied, by
``salt_buckets``.  When adaptive execution finds the right side small enough
it still turns the join into a broadcast join, and the salt is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, hot_fraction: float = 1e-3) -> DataFrame:
    """Keys holding more than ``hot_fraction`` of the non-NULL rows (at most 1 / hot_fraction keys)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * F.lit(hot_fraction)).select(key)


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", salt_by=None,
                hot_from: DataFrame | None = None, salt_buckets: int = 64, hot_fraction: float = 1e-3) -> DataFrame:
    """``left.join(right, key, how)`` with hot keys of ``left`` spread over ``salt_buckets`` tasks.

    ``hot_from`` (default ``left``) is where key frequencies are counted; any
    frame with the same key distribution will do, such as the raw table the
    left side was cleaned from, which keeps the count off the cleaned plan.
    """
    source = hot_from if hot_from is not None else left
    hot = F.broadcast(hot_keys(source.select(key), key, hot_fraction).withColumn("_hot", F.lit(True)))
    salt_cols = [F.col(c) for c in (salt_by or left.columns)]
    spread_out = F.col("_hot") | F.col(key).isNull()  # rows without a key match nothing, so any task will do
    salt = F.when(spread_out, F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))).otherwise(F.lit(0))
    l = left.join(hot, key, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    r = right.join(hot, key, "left").withColumn("_salt", F.explode(spread)).drop("_hot")
    return l.join(r, [key, "_salt"], how).drop("_salt")

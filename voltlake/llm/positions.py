"""Exact places of rows in a global order, without sorting everything in one task."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import cut_lineage


def add_positions(rows: DataFrame, order: list[str | Column], within: str | None = None) -> DataFrame:
    """Adds ``position``, each row's place in ``order`` counted from 0, and ``size``, the number of rows.

    With ``within``, both refer to the rows that share that column's value; nulls share one.
    Rows are dealt to tasks by ranges of the order, so a frequent value is spread as well,
    and only the number of rows in each task and group is added up.  Rows that tie in
    ``order`` get different places.  Columns named ``position`` and ``size`` are replaced.
    """
    group = F.col(f"`{within}`") if within else F.lit(0)
    keys = [group, *order] if within else order
    rows = cut_lineage(rows.drop("position", "size"))  # the ranges come from a sample, which would compute rows twice
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = cut_lineage(dealt.withColumn("__at", F.monotonically_increasing_id()))

    task = F.shiftright("__at", 33)  # the upper bits of the number name the task
    parts = dealt.groupBy(group.alias("__group"), task.alias("__task")).agg(
        F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    group_rows = Window.partitionBy("__group")
    earlier = group_rows.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "__group", "__task", F.sum("__rows").over(group_rows).alias("size"),
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    same = (task == F.col("__task")) & group.eqNullSafe(F.col("__group"))
    return dealt.join(parts, same).withColumn("position", F.col("__at") + F.col("__shift")).drop(
        "__group", "__task", "__shift", "__at")

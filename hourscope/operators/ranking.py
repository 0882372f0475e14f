"""Positions of rows within groups, without sorting a whole group in one task.

``positions_within`` numbers every row of each group 1, 2, ... in a total
order.  A window partitioned by the group would sort a hot group in a single
task; instead the rows are range-partitioned by (group, order) with a global
sort, so a hot group is split over many tasks.  Each task's rows of a group
are contiguous in the order, so a small table of per-task counts gives every
task its starting offset.  The positioned rows are checkpointed, so the counts
and the rows always describe the same split, even if a task is rerun.

``top_within`` keeps the first ``k`` rows per group with ``row_number``;
Spark plans the ``<= k`` filter as a partial per-task limit before the
shuffle, so only ``k`` rows per group and task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourscope.session import cut_lineage


def positions_within(df: DataFrame, group: list[str], order: list[Column], out: str = "position") -> DataFrame:
    ordered = df.sort(*[F.col(g) for g in group], *order)
    local = (ordered.withColumn("_pid", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    # Task ids and in-task positions depend on how the sorted data was split, so the
    # positioned rows are materialised once and both the counts and the rows read that copy.
    local = cut_lineage(local)
    counts = local.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = local.join(offsets.drop("_n"), [*group, "_pid"], "left")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_local", "_first", "_offset"))


def leading_rows(df: DataFrame, group: list[str], bucket: Column, k: int) -> DataFrame:
    """Only the rows in the lowest buckets that together hold the first ``k`` rows of each group.

    ``bucket`` must rise with the order that the rows will be ranked in.  Its
    counts tell how far to read, so that what is sorted afterwards grows with
    ``k`` and not with the group.
    """
    df = df.withColumn("_bucket", bucket)
    counts = df.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wanted = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(F.col("_before") < k)
    return df.join(wanted.select(*group, "_bucket"), [*group, "_bucket"], "left_semi").drop("_bucket")


def top_within(df: DataFrame, group: list[str], order: list[Column], k: int, out: str = "position") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long")).filter(F.col(out) <= k)

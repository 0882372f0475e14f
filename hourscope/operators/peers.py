"""Peer comparison of each employee-day with its department.

A department can hold a large share of an upload, so nothing here sorts a
department's days in one task.  Days are first counted per distinct daily
total (partial aggregation); the exact median and the average rank are then
read from the cumulative counts of distinct values, a table bounded by the
number of distinct hour totals, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["upload_id", "department"]


def department_value_ranks(daily: DataFrame) -> DataFrame:
    """Per department and distinct daily total: its average rank and the department size."""
    counts = daily.groupBy(*GROUP, "daily_total_hours").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*GROUP).orderBy("daily_total_hours")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*GROUP)
    return (counts.withColumn("_cum", F.sum("_c").over(running))
            .withColumn("_n", F.sum("_c").over(whole))
            .withColumn("_avg_rank", F.col("_cum") - (F.col("_c") - 1) / 2.0))


def department_medians(ranks: DataFrame) -> DataFrame:
    """Exact median per department from cumulative value counts."""
    lo = F.floor((F.col("_n") + 1) / 2.0)
    hi = F.ceil((F.col("_n") + 1) / 2.0)
    return ranks.groupBy(*GROUP).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col("daily_total_hours"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col("daily_total_hours"))).alias("_hi"),
    ).select(*GROUP, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("dept_median_daily_hours"))


def with_peer_comparison(daily: DataFrame) -> DataFrame:
    """Ratio of each day to the department median and its average-rank percentile."""
    ranks = department_value_ranks(daily)
    medians = department_medians(ranks)
    pct = ranks.select(*GROUP, "daily_total_hours",
                       (100.0 * F.col("_avg_rank") / F.col("_n")).alias("peer_rank_percentile"))
    out = (daily.join(medians, GROUP, "left")
           .join(pct, GROUP + ["daily_total_hours"], "left"))
    med = F.col("dept_median_daily_hours")
    ratio = F.when(med == 0, F.lit(1.0)).otherwise(F.col("daily_total_hours") / med)
    return out.withColumn("peer_ratio", ratio)


def with_peer_ratio_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Peer ratio against an approximate median (rank error well under 1 percent).

    ``percentile_approx`` keeps a bounded sketch per department and merges
    partial sketches, so it suits departments too large for exact ranking.
    It returns an actual daily total of the group.
    """
    medians = daily.groupBy(*GROUP).agg(
        F.percentile_approx("daily_total_hours", 0.5, accuracy).alias("median_approx"))
    out = daily.join(medians, GROUP, "left")
    med = F.col("median_approx")
    return out.withColumn("peer_ratio_approx",
                          F.when(med == 0, F.lit(1.0)).otherwise(F.col("daily_total_hours") / med))

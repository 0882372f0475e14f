"""Entry-grain statistics: round-number share, task rarity, duplicate claims, workload flags.

Group counts are grouped aggregates (map-side combined) rather than windows
over entries, so a hot employee or a large group of copied lines is reduced
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourscope.operators.streaks import exact8

EMP = ["upload_id", "employee"]
CLAIM = ["upload_id", "employee", "work_date", "task", "hours"]


def is_round(c: str = "hours") -> Column:
    """Fractional part at most 0.01 (8, 0 and 8.005 are round; 7.995 is not)."""
    return (F.col(c) - F.floor(F.col(c))) <= 0.01


def round_number_ratio(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*EMP).agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(is_round().cast("double")).alias("round_number_ratio"))


def claim_counts(entries: DataFrame) -> DataFrame:
    """Per claim (employee, date, task, hours): its copies and the employee's count of that task.

    The task count is a window over claims, whose number per employee and task
    is bounded by days times distinct hour values.
    """
    claims = entries.groupBy(*CLAIM).agg(F.count(F.lit(1)).alias("copies"))
    task_w = Window.partitionBy("upload_id", "employee", "task")
    return claims.withColumn("task_entries", F.sum("copies").over(task_w))


def with_claim_counts(entries: DataFrame) -> DataFrame:
    """Adds ``copies`` and ``task_entries`` of :func:`claim_counts` to every entry, in one shuffle by employee and task."""
    task = Window.partitionBy("upload_id", "employee", "task")
    return (entries.withColumn("task_entries", F.count(F.lit(1)).over(task))
            .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*CLAIM))))


def task_rarity_column(task_entries: str = "task_entries", entries: str = "entries") -> Column:
    return F.when(F.col("task") == "", F.lit(1.0)).otherwise(
        1.0 - F.col(task_entries) / F.col(entries))


def duplicate_flag() -> Column:
    return (F.col("hours") > 0) & (F.col("copies") > 1)


def workload_flag_columns() -> list[Column]:
    day = F.col("daily_total_hours")
    workday = F.col("day_of_week") < 5
    return [
        (F.col("hours") - 8).alias("hours_deviation_from_8"),
        (day > 8).alias("daily_overtime_flag"),
        (day > 12).alias("extreme_day_flag"),
        ((F.col("hours") > 24) | (day > 24)).alias("impossible_flag"),
        (workday & (day > 9)).alias("is_overtime_gt9_workday"),
        (workday & exact8()).alias("is_exact8_workday"),
    ]

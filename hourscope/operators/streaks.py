"""Running streaks and rolling counts over an employee's logged days.

A streak counts consecutive logged days that meet a condition.  Over the
employee's days in date order, a day *starts* a streak when it meets the
condition and the previous logged day either failed it or is not the next
day on the chosen calendar.  The streak value is then the distance in rows to
the latest start, plus one.  This is a handful of window functions over day
grain, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMP = ["upload_id", "employee"]


def calendar_index(date_col: str = "work_date") -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.col(date_col)).cast("long")


def business_day_index(date_col: str = "work_date") -> Column:
    """Monday-to-Friday day counter: Friday + 1 is the next Monday.

    1970-01-01 is a Thursday; shifting by 3 makes Monday position 0 of each
    7-day block, and Saturday and Sunday share the next Monday's index.
    """
    k = F.unix_date(F.col(date_col)).cast("long") + 3
    return 5 * F.floor(k / 7) + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def running_streak(df: DataFrame, condition: Column, index: Column, out: str) -> DataFrame:
    w = Window.partitionBy(*EMP).orderBy("work_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tmp = (df.withColumn("_cond", F.coalesce(condition, F.lit(False)))
           .withColumn("_t", index)
           .withColumn("_rn", F.row_number().over(w)))
    linked = (F.coalesce(F.lag("_cond").over(w), F.lit(False))
              & ((F.col("_t") - F.lag("_t").over(w)) == 1))
    tmp = tmp.withColumn("_start", F.col("_cond") & ~F.coalesce(linked, F.lit(False)))
    last_start = F.max(F.when(F.col("_start"), F.col("_rn"))).over(running)
    return (tmp.withColumn(out, F.when(F.col("_cond"), F.col("_rn") - last_start + 1)
                           .otherwise(F.lit(0)).cast("int"))
            .drop("_cond", "_t", "_rn", "_start"))


def with_overtime_streak(daily: DataFrame) -> DataFrame:
    """Consecutive calendar days over 8 hours."""
    return running_streak(daily, F.col("daily_total_hours") > 8, calendar_index(),
                          "consecutive_overtime_days")


def is_workday(date_col: str = "work_date") -> Column:
    return F.weekday(F.col(date_col)) < 5


def with_over9_streak(daily: DataFrame) -> DataFrame:
    """Consecutive business days over 9 hours; a logged weekend day resets it."""
    return running_streak(daily, is_workday() & (F.col("daily_total_hours") > 9),
                          business_day_index(), "consecutive_over9_workdays")


def exact8(c: str = "daily_total_hours") -> Column:
    return F.abs(F.col(c) - 8) <= F.lit(0.01008)


def with_exact8_streak(daily: DataFrame) -> DataFrame:
    """Consecutive business days of exactly 8 hours; suspicious past 15."""
    out = running_streak(daily, is_workday() & exact8(), business_day_index(), "exact8_workday_streak")
    return out.withColumn("suspicious_round_hours", F.col("exact8_workday_streak") > 15)


def with_weekend_frequency(daily: DataFrame) -> DataFrame:
    """Weekend days the employee logged in the 30 days ending on each day."""
    w = (Window.partitionBy(*EMP).orderBy(calendar_index())
         .rangeBetween(-29, Window.currentRow))
    weekend = (F.weekday(F.col("work_date")) >= 5).cast("double")
    return daily.withColumn("weekend_frequency_30d", F.sum(weekend).over(w))

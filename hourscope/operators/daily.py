"""Employee-day rollup and period features.

Entries are dealt out by employee-day and added up there, so a hot employee or
upload is spread over as many tasks as it has days.  The few columns of an entry
take less room in the shuffle than the sets and sums of a half-finished day.  Every window below runs at day grain and is partitioned by
``(upload_id, employee)``: its size is bounded by the number of calendar days
an employee can log, not by the number of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourscope.functions.text import exact_hours_sum
from hourscope.operators.calendar import with_calendar, with_work_type

EMP = ["upload_id", "employee"]
DAY = ["upload_id", "employee", "work_date"]


def daily_rollup(entries: DataFrame) -> DataFrame:
    """One row per ``(upload_id, employee, work_date)`` with the day's totals."""
    typed = with_work_type(entries).repartition(*DAY)
    daily = typed.groupBy(*DAY).agg(
        F.min_by("department", "row_index").alias("department"),
        exact_hours_sum("hours").alias("daily_total_hours"),
        F.count(F.lit(1)).alias("daily_entry_count"),
        F.size(F.collect_set("client")).cast("long").alias("daily_unique_clients"),
        F.size(F.collect_set("task")).cast("long").alias("daily_unique_tasks"),
        F.max("hours").alias("daily_max_single_entry"),
        F.bool_or("is_holiday").alias("is_holiday_day"),
    )
    return with_calendar(daily)


def with_period_totals(daily: DataFrame) -> DataFrame:
    """Weekly (calendar year with ISO week) and monthly hour totals per employee-day."""
    week = Window.partitionBy(*EMP, "year", "week_number")
    month = Window.partitionBy(*EMP, "year_month")
    return (daily.withColumn("weekly_total_hours", F.sum("daily_total_hours").over(week))
            .withColumn("monthly_total_hours", F.sum("daily_total_hours").over(month)))


def weekly_trend(daily: DataFrame) -> DataFrame:
    """Least-squares slope of weekly totals against week order, 0 under 3 weeks."""
    weeks = daily.groupBy(*EMP, "year", "week_number").agg(F.sum("daily_total_hours").alias("week_hours"))
    order = Window.partitionBy(*EMP).orderBy("year", "week_number")
    ranked = weeks.withColumn("x", (F.row_number().over(order) - 1).cast("double"))
    return ranked.groupBy(*EMP).agg(
        F.count(F.lit(1)).cast("int").alias("week_count"),
        F.regr_slope("week_hours", "x").alias("slope"),
    ).select(*EMP, "week_count",
             F.when(F.col("week_count") < 3, F.lit(0.0))
             .otherwise(F.coalesce(F.col("slope"), F.lit(0.0))).alias("weekly_hours_trend"))


def burnout_months(daily: DataFrame) -> DataFrame:
    """Employee-months with weekend work, a day over 10 hours and over 200 hours."""
    return daily.groupBy(*EMP, "year_month").agg(
        F.bool_or("is_weekend").alias("has_weekend"),
        F.max("daily_total_hours").alias("max_day"),
        F.sum("daily_total_hours").alias("month_hours"),
    ).withColumn("burnout_pattern", F.col("has_weekend") & (F.col("max_day") > 10)
                 & (F.col("month_hours") > 200))


def date_headcount(entries: DataFrame) -> DataFrame:
    """Distinct employees (any hours) and total hours per upload date."""
    per_emp = entries.groupBy("upload_id", "work_date", "employee").agg(F.sum("hours").alias("h"))
    return per_emp.groupBy("upload_id", "work_date").agg(
        F.count(F.lit(1)).alias("headcount"), F.sum("h").alias("hours"))


def date_headcount_exact(entries: DataFrame) -> DataFrame:
    """As :func:`date_headcount` with hours summed exactly."""
    counts = entries.groupBy("upload_id", "work_date").agg(
        F.count_distinct("employee").alias("headcount"), exact_hours_sum("hours").alias("hours"))
    return counts

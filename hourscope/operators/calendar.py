"""Per-entry calendar parts and work-type classification (row-local, no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_of_week(date_col: str = "work_date") -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(F.col(date_col)).cast("int")


def with_calendar(df: DataFrame, date_col: str = "work_date") -> DataFrame:
    """Weekday, weekend flag, ISO week, calendar year (not ISO year) and year-month."""
    d = F.col(date_col)
    return (df.withColumn("day_of_week", day_of_week(date_col))
            .withColumn("is_weekend", F.col("day_of_week") >= 5)
            .withColumn("week_number", F.weekofyear(d).cast("int"))
            .withColumn("year", F.year(d).cast("int"))
            .withColumn("year_month", F.date_format(d, "yyyy-MM")))


def with_work_type(df: DataFrame) -> DataFrame:
    """Leave, holiday, internal overhead or billable, from task and client text."""
    task = F.lower(F.col("task"))
    client = F.lower(F.col("client"))
    return (df.withColumn("is_leave", task.contains("leave"))
            .withColumn("is_holiday", task.contains("holiday"))
            .withColumn("is_internal", F.col("is_leave") | F.col("is_holiday") | client.contains("internal"))
            .withColumn("work_type", F.when(F.col("is_internal"), F.lit("Internal/Overhead"))
                        .otherwise(F.lit("Billable"))))

"""z-scores of hours against employee, department and upload baselines.

Employee baselines at day grain use windows over the employee's days (bounded
by the calendar).  Department and upload baselines are grouped aggregates
joined back; they are small (one row per department or upload), so adaptive
execution broadcasts them at run time when they fit, and they can never skew
a window because no window is partitioned by department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMP = ["upload_id", "employee"]


def _z(value: Column, mean: Column, sd: Column) -> Column:
    """(value − mean) / sd, null when sd is null or 0."""
    return F.when(sd.isNotNull() & (sd != 0), (value - mean) / sd)


def spread(value: Column, window=None) -> Column:
    """Sample deviation, exactly 0 where all values are equal; rounding alone would leave a tiny one."""
    over = (lambda c: c.over(window)) if window is not None else (lambda c: c)
    deviation = over(F.stddev_samp(value))
    return F.when(over(F.min(value)) == over(F.max(value)), deviation * 0).otherwise(deviation)


def with_daily_zscore(daily: DataFrame) -> DataFrame:
    """Employee z of each day, falling back to department, upload, then 0."""
    w = Window.partitionBy(*EMP)
    dept = daily.groupBy("upload_id", "department").agg(
        F.avg("daily_total_hours").alias("_dm"), spread(F.col("daily_total_hours")).alias("_ds"))
    upload = daily.groupBy("upload_id").agg(
        F.avg("daily_total_hours").alias("_um"), spread(F.col("daily_total_hours")).alias("_us"))
    day = F.col("daily_total_hours")
    out = (daily.withColumn("emp_mean_daily_hours", F.avg(day).over(w))
           .withColumn("emp_std_daily_hours", spread(day, w))
           .join(dept, ["upload_id", "department"], "left")
           .join(upload, ["upload_id"], "left"))
    z = F.coalesce(_z(day, F.col("emp_mean_daily_hours"), F.col("emp_std_daily_hours")),
                   _z(day, F.col("_dm"), F.col("_ds")),
                   _z(day, F.col("_um"), F.col("_us")), F.lit(0.0))
    return out.withColumn("emp_z_score_daily", z).drop("_dm", "_ds", "_um", "_us")


def department_day_stats(daily: DataFrame) -> DataFrame:
    return daily.groupBy("upload_id", "department").agg(
        F.avg("daily_total_hours").alias("dept_mean_daily_hours"),
        spread(F.col("daily_total_hours")).alias("dept_std_daily_hours"))


def with_department_zscore(daily: DataFrame) -> DataFrame:
    """z of each day against all days of its department in the upload, else 0."""
    out = daily.join(department_day_stats(daily), ["upload_id", "department"], "left")
    z = _z(F.col("daily_total_hours"), F.col("dept_mean_daily_hours"), F.col("dept_std_daily_hours"))
    return out.withColumn("dept_z_score_daily", F.coalesce(z, F.lit(0.0)))


def employee_entry_stats(entries: DataFrame) -> DataFrame:
    """Per employee: entry count, mean and sd of entry hours and round-entry count.

    A grouped aggregate with partial aggregation, so even an employee holding
    a large share of the rows is combined map-side before the shuffle.
    """
    frac = F.col("hours") - F.floor(F.col("hours"))
    return entries.groupBy(*EMP).agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("hours").alias("emp_mean_entry_hours"),
        spread(F.col("hours")).alias("_emp_sd"),
        F.sum((frac <= 0.01).cast("long")).alias("round_entries"),
    ).withColumn("emp_std_entry_hours", F.when(F.col("_emp_sd") != 0, F.col("_emp_sd"))).drop("_emp_sd")


def department_entry_stats(entries: DataFrame) -> DataFrame:
    """Per department (the entry's own): mean and sd of entry hours; sd 0 as null."""
    return entries.groupBy("upload_id", "department").agg(
        F.avg("hours").alias("dept_mean_entry_hours"),
        spread(F.col("hours")).alias("_dept_sd"),
    ).withColumn("dept_std_entry_hours", F.when(F.col("_dept_sd") != 0, F.col("_dept_sd"))).drop("_dept_sd")


def entry_zscore_column() -> Column:
    h = F.col("hours")
    return F.coalesce(_z(h, F.col("emp_mean_entry_hours"), F.col("emp_std_entry_hours")),
                      _z(h, F.col("dept_mean_entry_hours"), F.col("dept_std_entry_hours")),
                      F.lit(0.0))


def with_entry_zscore(entries: DataFrame) -> DataFrame:
    """z of each entry's hours against its employee, then its own department, then 0."""
    emp = employee_entry_stats(entries).select(*EMP, "emp_mean_entry_hours", "emp_std_entry_hours")
    out = (entries.join(emp, EMP, "left")
           .join(department_entry_stats(entries), ["upload_id", "department"], "left"))
    return out.withColumn("entry_z_score", entry_zscore_column())


def with_period_zscores(daily: DataFrame) -> DataFrame:
    """Employee z of weekly and monthly totals, each day weighted by its entry count.

    Weighting a day by its entries equals computing over entry rows, so the
    mean and sample sd are taken at day grain without touching entries.
    """
    w = Window.partitionBy(*EMP)
    c = F.col("daily_entry_count").cast("double")
    out = daily.withColumn("_n", F.sum(c).over(w))
    for src, dst in (("weekly_total_hours", "weekly_z_score"), ("monthly_total_hours", "monthly_z_score")):
        v = F.col(src)
        out = out.withColumn("_m", F.sum(c * v).over(w) / F.col("_n"))
        out = out.withColumn("_ss", F.sum(c * (v - F.col("_m")) * (v - F.col("_m"))).over(w))
        constant = F.min(v).over(w) == F.max(v).over(w)
        sd = F.when(constant | (F.col("_n") < 2), F.lit(None).cast("double")).otherwise(
            F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
        out = out.withColumn(dst, F.coalesce(_z(v, F.col("_m"), sd), F.lit(0.0)))
    return out.drop("_n", "_m", "_ss")

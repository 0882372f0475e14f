"""The per-entry feature table of the audit.

Shape of the plan:

1. clean entries (one shuffle on ``(upload_id, row_index)`` to drop copies);
2. employee-days by a partially aggregated group-by; all time-series
   features as windows over an employee's days (bounded by the calendar);
3. small department, date and upload statistics joined at day grain
   (adaptive execution broadcasts them when they fit);
4. copies of claims ``(employee, date, task, hours)`` and entries of a task
   counted where an employee's entries of a task lie together, before the wide
   day features are joined in a single equi-join.

Every statistic is per upload, so uploads audited together give the same
answer as uploads audited apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourscope.operators.calendar import with_calendar, with_work_type
from hourscope.operators.daily import (
    DAY, EMP, burnout_months, daily_rollup, weekly_trend, with_period_totals,
)
from hourscope.operators.entry_stats import (
    task_rarity_column, with_claim_counts, workload_flag_columns,
)
from hourscope.operators.peers import with_peer_comparison
from hourscope.operators.reviewer import label_column
from hourscope.operators.streaks import (
    with_exact8_streak, with_over9_streak, with_overtime_streak, with_weekend_frequency,
)
from hourscope.session import cut_lineage, settled
from hourscope.operators.zscores import (
    department_day_stats, department_entry_stats, employee_entry_stats, entry_zscore_column,
    with_daily_zscore, with_period_zscores,
)


def day_features(entries: DataFrame) -> DataFrame:
    """Every employee-day feature: totals, streaks, z-scores, peers, trend, burnout, headcount.

    The day-grain table is stored before its windows, because department and
    upload baselines read it too, and once they are computed: it is read by four
    aggregates and a join, and is far smaller than the entries.  All windows lie
    within an employee, so the days are dealt out by employee once.
    """
    daily = cut_lineage(daily_rollup(entries)).repartition(*EMP)
    daily = with_period_totals(daily)
    daily = with_overtime_streak(daily)
    daily = with_over9_streak(daily)
    daily = with_exact8_streak(daily)
    daily = with_weekend_frequency(daily)
    daily = with_period_zscores(daily)
    daily = with_daily_zscore(daily)
    dept = department_day_stats(daily)
    daily = daily.join(dept, ["upload_id", "department"], "left")
    dz = F.when(F.col("dept_std_daily_hours").isNotNull() & (F.col("dept_std_daily_hours") != 0),
                (F.col("daily_total_hours") - F.col("dept_mean_daily_hours")) / F.col("dept_std_daily_hours"))
    daily = daily.withColumn("dept_z_score_daily", F.coalesce(dz, F.lit(0.0)))
    daily = cut_lineage(with_peer_comparison(daily))
    trend = weekly_trend(daily)
    burnout = burnout_months(daily).select(*EMP, "year_month", "burnout_pattern")
    heads = daily.groupBy("upload_id", "work_date").agg(F.count(F.lit(1)).alias("date_headcount"))
    emp = employee_entry_stats(entries).select(
        *EMP, "entries", "emp_mean_entry_hours", "emp_std_entry_hours",
        (F.col("round_entries") / F.col("entries")).alias("round_number_ratio"))
    return (daily.join(trend, EMP, "left")
            .join(burnout, EMP + ["year_month"], "left")
            .join(heads, ["upload_id", "work_date"], "left")
            .join(emp, EMP, "left"))


DAY_FEATURE_COLUMNS = [
    "daily_total_hours", "daily_entry_count", "daily_unique_clients", "daily_unique_tasks",
    "daily_max_single_entry", "is_holiday_day", "weekly_total_hours", "monthly_total_hours",
    "consecutive_overtime_days", "consecutive_over9_workdays", "exact8_workday_streak",
    "suspicious_round_hours", "weekend_frequency_30d", "weekly_z_score", "monthly_z_score",
    "emp_mean_daily_hours", "emp_std_daily_hours", "emp_z_score_daily", "dept_mean_daily_hours",
    "dept_std_daily_hours", "dept_z_score_daily", "dept_median_daily_hours", "peer_ratio",
    "peer_rank_percentile", "week_count", "weekly_hours_trend", "burnout_pattern", "date_headcount",
    "entries", "emp_mean_entry_hours", "emp_std_entry_hours", "round_number_ratio",
]


def entry_features(entries: DataFrame) -> DataFrame:
    """One row per clean entry with every feature the detectors and rules read.

    The clean entries are checkpointed first: they feed the day rollup, four
    grouped statistics and the final join.  Of the reviewer's comment only the
    label stays, and of the notes nothing, so the long texts are not stored.
    The stages that lead to the day features go when these are stored.
    """
    entries = cut_lineage(entries.withColumn("label", label_column()).drop("notes", "reviewer_comment"))
    days = settled(lambda: day_features(entries).select(*DAY, *DAY_FEATURE_COLUMNS))
    out = with_claim_counts(entries).join(days, DAY, "left")
    out = out.join(department_entry_stats(entries), ["upload_id", "department"], "left")
    out = with_work_type(with_calendar(out))
    out = out.select("*", *workload_flag_columns(),
                     entry_zscore_column().alias("entry_z_score"),
                     task_rarity_column().alias("task_rarity_score"))
    z = F.greatest(F.abs("entry_z_score"), F.abs("emp_z_score_daily"),
                   F.abs("weekly_z_score"), F.abs("monthly_z_score"))
    return (out.withColumn("zscore_max", z)
            .withColumn("zscore_flag_moderate", F.col("zscore_max") > 2)
            .withColumn("zscore_flag_severe", F.col("zscore_max") > 3)
            .withColumn("zscore_norm", F.least(F.col("zscore_max") / 4.0, F.lit(1.0))))

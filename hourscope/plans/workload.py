"""Workload jobs over the template feed: clean entries and their features.

Each job takes ``(spark, data_dir)``, reads ``timesheet_entries`` from the data
folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.operators import cleaning
from hourscope.operators.calendar import with_calendar, with_work_type
from hourscope.operators.daily import (
    DAY, EMP, burnout_months, daily_rollup, date_headcount_exact, weekly_trend, with_period_totals,
)
from hourscope.operators.entry_stats import (
    claim_counts, round_number_ratio, task_rarity_column, workload_flag_columns,
)
from hourscope.operators.peers import with_peer_comparison, with_peer_ratio_approx
from hourscope.operators.streaks import (
    with_exact8_streak, with_over9_streak, with_overtime_streak, with_weekend_frequency,
)
from hourscope.operators.zscores import (
    with_daily_zscore, with_department_zscore, with_entry_zscore, with_period_zscores,
)
from hourscope.plans.features import entry_features as build_entry_features
from hourscope.session import cut_lineage, scratch_path
from hourscope.sources.tables import timesheet_entries


def load_clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_entries(timesheet_entries(spark, data_dir))


def stored_entries(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The given columns of the clean entries, cleaned once for a job that reads them several times."""
    return cut_lineage(load_clean_entries(spark, data_dir).select("upload_id", "row_index", *cols))


def clean_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit-ready entries: tidy text, coerced hours, total/invalid lines dropped.

    They are written to ``out_dir``, partitioned by upload, with the dropped
    lines and their reasons beside them.
    """
    out_dir = out_dir or scratch_path(spark, "clean-entries")
    raw = timesheet_entries(spark, data_dir)
    cleaning.write_clean_entries(raw, f"{out_dir}/entries", f"{out_dir}/dropped")
    schema = cleaning.clean_entries(raw).select(*cleaning.ENTRY_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/entries").select(*cleaning.ENTRY_COLUMNS)


def total_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed before auditing, with the first test each failed."""
    return cleaning.quarantine(timesheet_entries(spark, data_dir))


def entry_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    e = with_calendar(load_clean_entries(spark, data_dir))
    return e.select("upload_id", "row_index", "work_date", "day_of_week", "is_weekend",
                    "week_number", "year", "year_month")


def work_type_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    e = with_work_type(load_clean_entries(spark, data_dir))
    return e.select("upload_id", "row_index", "is_leave", "is_holiday", "is_internal", "work_type")


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    e = load_clean_entries(spark, data_dir)
    return e.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("employee").alias("employee_count"),
        F.min("work_date").alias("date_range_start"),
        F.max("work_date").alias("date_range_end"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rollup(load_clean_entries(spark, data_dir))


def _daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and hours of every employee-day, added up once for jobs that compare days with a baseline."""
    return cut_lineage(_daily(spark, data_dir).select(*DAY, "department", "daily_total_hours"))


def daily_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(
        *DAY, "department", "daily_total_hours", "daily_entry_count", "daily_unique_clients",
        "daily_unique_tasks", "daily_max_single_entry", "is_holiday_day", "is_weekend")


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_period_totals(_daily(spark, data_dir)).select(
        *DAY, "year", "week_number", "year_month", "weekly_total_hours", "monthly_total_hours")


def weekly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_trend(_daily(spark, data_dir))


def burnout_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return burnout_months(_daily(spark, data_dir))


def date_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_headcount_exact(load_clean_entries(spark, data_dir))


def daily_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_daily_zscore(_daily_hours(spark, data_dir)).select(
        *DAY, "emp_mean_daily_hours", "emp_std_daily_hours", "emp_z_score_daily")


def department_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_department_zscore(_daily_hours(spark, data_dir)).select(
        *DAY, "department", "dept_mean_daily_hours", "dept_std_daily_hours", "dept_z_score_daily")


def entry_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_entry_zscore(stored_entries(spark, data_dir, "employee", "department", "hours")).select(
        "upload_id", "row_index", "emp_mean_entry_hours", "emp_std_entry_hours",
        "dept_mean_entry_hours", "dept_std_entry_hours", "entry_z_score")


def period_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = stored_entries(spark, data_dir, "employee", "work_date", "department", "client", "task", "hours")
    days = with_period_zscores(with_period_totals(daily_rollup(entries))).select(
        *DAY, "weekly_total_hours", "monthly_total_hours", "weekly_z_score", "monthly_z_score")
    return entries.select("upload_id", "row_index", *DAY[1:]).join(days, DAY, "left").select(
        "upload_id", "row_index", "weekly_total_hours", "monthly_total_hours",
        "weekly_z_score", "monthly_z_score")


def overtime_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_overtime_streak(_daily(spark, data_dir)).select(
        *DAY, "daily_total_hours", "consecutive_overtime_days")


def over9_workday_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_over9_streak(_daily(spark, data_dir)).select(*DAY, "consecutive_over9_workdays")


def exact8_workday_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_exact8_streak(_daily(spark, data_dir)).select(
        *DAY, "exact8_workday_streak", "suspicious_round_hours")


def weekend_frequency_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_weekend_frequency(_daily(spark, data_dir)).select(*DAY, "weekend_frequency_30d")


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_peer_comparison(_daily_hours(spark, data_dir)).select(
        *DAY, "department", "peer_ratio", "peer_rank_percentile")


def peer_ratio_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_peer_ratio_approx(_daily_hours(spark, data_dir)).select(
        *DAY, "department", "median_approx", "peer_ratio_approx")


def round_number_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_number_ratio(load_clean_entries(spark, data_dir))


def task_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = stored_entries(spark, data_dir, "employee", "work_date", "task", "hours")
    counts = claim_counts(entries).select("upload_id", "employee", "task", "task_entries").distinct()
    totals = entries.groupBy(*EMP).agg(F.count(F.lit(1)).alias("entries"))
    out = entries.join(counts, ["upload_id", "employee", "task"], "left").join(totals, EMP, "left")
    return out.select("upload_id", "row_index", task_rarity_column().alias("task_rarity_score"))


def workload_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = stored_entries(spark, data_dir, "employee", "work_date", "department", "client", "task", "hours")
    days = daily_rollup(entries).select(*DAY, "daily_total_hours")
    out = with_calendar(entries.join(days, DAY, "left"))
    return out.select("upload_id", "row_index", "daily_total_hours", *workload_flag_columns())


def entry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-entry feature table (day, week, month, peer, streak, trend, rarity, z)."""
    return build_entry_features(load_clean_entries(spark, data_dir))

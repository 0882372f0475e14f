"""Policy-rule jobs: entries breaking each family of rules, and all rules at once.

Each family job attaches only the features its rules read, so a daily-hours
check does not pay for streaks, peers or trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.functions.catalogue import RULE_IDS, severity_label
from hourscope.functions.text import exact_hours_sum
from hourscope.operators.calendar import with_calendar
from hourscope.operators.daily import (
    DAY, EMP, burnout_months, daily_rollup, date_headcount, weekly_trend, with_period_totals,
)
from hourscope.operators.entry_stats import CLAIM, claim_counts, round_number_ratio
from hourscope.operators.rules import fired_rules, rule_predicates, rule_rank, with_rules
from hourscope.operators.streaks import with_exact8_streak, with_over9_streak
from hourscope.plans.features import entry_features
from hourscope.plans.workload import load_clean_entries, stored_entries


def _with_days(entries: DataFrame, days: DataFrame, cols: list[str]) -> DataFrame:
    return entries.join(days.select(*DAY, *cols), DAY, "left")


def daily_hours_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    out = _with_days(entries, daily_rollup(entries), ["daily_total_hours"])
    out = out.withColumn("rules", fired_rules(["R01", "R02", "R03", "R04", "R05"])).filter(F.size("rules") > 0)
    return out.select("upload_id", "row_index", "employee", "work_date", "hours", "daily_total_hours",
                      "rules", severity_label(rule_rank(F.col("rules"))).alias("max_severity"))


def period_hours_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    days = with_period_totals(daily_rollup(entries))
    out = _with_days(entries, days, ["weekly_total_hours", "monthly_total_hours"])
    out = out.withColumn("rules", fired_rules(["R06", "R07", "R08", "R09"])).filter(F.size("rules") > 0)
    return out.select("upload_id", "row_index", "employee", "weekly_total_hours", "monthly_total_hours", "rules")


def weekend_and_holiday_work(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    out = _with_days(entries, daily_rollup(entries), ["daily_total_hours"])
    out = out.withColumn("rules", fired_rules(["R10", "R11"])).filter(F.size("rules") > 0)
    return out.select("upload_id", "row_index", "employee", "work_date", "task", "rules")


def missing_task_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    return entries.filter(rule_predicates()["R13"]).select(
        "upload_id", "row_index", "employee", "work_date", "hours")


def uniform_and_chronic_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = stored_entries(spark, data_dir, "employee", "work_date", "department", "client", "task", "hours")
    days = with_over9_streak(with_exact8_streak(daily_rollup(entries)))
    out = _with_days(entries, days, ["exact8_workday_streak", "consecutive_over9_workdays"])
    out = out.withColumn("rules", fired_rules(["R12", "R14"])).filter(F.size("rules") > 0)
    return out.select("upload_id", "row_index", "employee", "work_date", "exact8_workday_streak",
                      "consecutive_over9_workdays", "rules")


def burnout_and_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = with_calendar(stored_entries(spark, data_dir, "employee", "work_date", "department", "client", "task", "hours"))
    daily = daily_rollup(entries)
    burn = burnout_months(daily).select(*EMP, "year_month", "burnout_pattern")
    trend = weekly_trend(daily)
    out = entries.join(burn, EMP + ["year_month"], "left").join(trend, EMP, "left")
    out = out.withColumn("rules", fired_rules(["R15", "R16"])).filter(F.size("rules") > 0)
    return out.select("upload_id", "row_index", "employee", "year_month", "weekly_hours_trend", "rules")


def ghost_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = stored_entries(spark, data_dir, "employee", "work_date", "hours")
    heads = date_headcount(entries).select("upload_id", "work_date", F.col("headcount").alias("date_headcount"))
    out = entries.join(heads, ["upload_id", "work_date"], "left").filter(rule_predicates()["R17"])
    return out.select("upload_id", "row_index", "employee", "work_date", "hours")


def round_number_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    out = entries.join(round_number_ratio(entries).drop("entries"), EMP, "left").filter(rule_predicates()["R18"])
    return out.select("upload_id", "row_index", "employee", "round_number_ratio")


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    out = entries.join(claim_counts(entries).drop("task_entries"), CLAIM, "left").filter(rule_predicates()["R19"])
    return out.select("upload_id", "row_index", "employee", "work_date", "task", "hours", "copies")


def project_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = stored_entries(spark, data_dir, "employee", "work_date", "department", "client", "task", "hours")
    out = _with_days(entries, daily_rollup(entries), ["daily_unique_clients"]).filter(rule_predicates()["R20"])
    return out.select("upload_id", "row_index", "employee", "work_date", "daily_unique_clients")


def scored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rules(entry_features(load_clean_entries(spark, data_dir)))


def rules_triggered(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scored_rules(spark, data_dir)
    return out.select("upload_id", "row_index", "rules", "rule_severity", "rule_rank")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and rule id, entries firing it, their hours and distinct employees.

    Rule hits are aggregated per (upload, rule) after exploding the fired ids;
    every upload then lists all twenty ids (an exploded literal array) joined
    to the hits.
    """
    scored = scored_rules(spark, data_dir).select("upload_id", "employee", "hours", "rules")
    hits = (scored.select("upload_id", "employee", "hours", F.explode("rules").alias("rule_id"))
            .groupBy("upload_id", "rule_id").agg(
                F.count(F.lit(1)).alias("entries"), exact_hours_sum("hours").alias("hours"),
                F.count_distinct("employee").alias("employees")))
    grid = scored.select("upload_id").distinct().select(
        "upload_id", F.explode(F.array(*[F.lit(r) for r in RULE_IDS])).alias("rule_id"))
    out = grid.join(hits, ["upload_id", "rule_id"], "left")
    return out.select("upload_id", "rule_id", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
                      F.coalesce("hours", F.lit(0.0)).alias("hours"),
                      F.coalesce("employees", F.lit(0)).cast("long").alias("employees"))

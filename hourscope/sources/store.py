"""Typed views and writers for the findings, summaries and status-event stores.

The earlier store kept rule lists, signal records and summaries as JSON text.
These decoders turn them into nested Spark columns with ``from_json`` (no
Python), treating text that does not parse as missing.  Writers partition by
``upload_id`` and overwrite only the uploads present, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ML_SCORE_FIELDS = ["isolation_forest", "lof", "dbscan", "zscore", "reviewer", "daily_total_hours",
                   "emp_mean_daily_hours", "emp_z_score_daily", "entry_z_score"]
ML_SCORES_SCHEMA = "struct<" + ",".join(f"{f}:double" for f in ML_SCORE_FIELDS) + ">"

SUMMARY_SCHEMA = (
    "struct<severity_counts:map<string,bigint>, weights:map<string,double>,"
    " reviewer_model:struct<enabled:boolean,used_cached:boolean,model_kind:string>,"
    " flagged_count:bigint, flagged_pct:double, flagged_hours:double,"
    " department_breakdown:array<struct<department:string,CRITICAL:bigint,HIGH:bigint,MODERATE:bigint,LOW:bigint>>,"
    " score_histogram:array<struct<range:string,count:bigint>>,"
    " top_risk_employees:array<struct<employee:string,mean_score:double,max_score:double,"
    "flagged_entries:bigint,total_entries:bigint,risk_score:double>>>")


def decode_rules(c: str = "rules_triggered") -> Column:
    """Decoded JSON array of rule ids; null or undecodable text gives an empty array."""
    return F.coalesce(F.from_json(F.col(c), "array<string>"), F.array().cast("array<string>"))


def decode_ml_scores(c: str = "ml_scores") -> Column:
    """Nine signal values; a missing key or JSON null gives null, bad text gives all null."""
    parsed = F.from_json(F.col(c), ML_SCORES_SCHEMA)
    return F.struct(*[parsed[f].alias(f) for f in ML_SCORE_FIELDS])


def is_json_object(c: str) -> Column:
    return F.from_json(F.col(c), "map<string,string>").isNotNull()


def parse_date(c: str = "date") -> Column:
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


FINDING_COLUMNS = ["finding_id", "upload_id", "row_index", "employee", "department", "date", "hours",
                   "task", "client", "composite_score", "severity", "rules_triggered", "ml_scores",
                   "explanation", "ai_recommended", "flag_reason", "model_agreement", "created_at"]


def typed_findings(stored: DataFrame) -> DataFrame:
    """Stored findings with decoded dates, rule lists, signal records and flags."""
    return stored.select(
        "finding_id", "upload_id", "row_index", "employee", "department",
        parse_date("date").alias("date"), "hours", "task", "client", "composite_score", "severity",
        decode_rules().alias("rules_triggered"), decode_ml_scores().alias("ml_scores"),
        "explanation", (F.col("ai_recommended") == 1).alias("ai_recommended"), "flag_reason",
        "model_agreement", "created_at")


def typed_summaries(stored: DataFrame) -> DataFrame:
    """Stored summaries with the JSON document unpacked into nested columns."""
    s = F.from_json(F.col("summary_json"), SUMMARY_SCHEMA)
    return stored.select(
        "summary_id", "upload_id", "total_entries", "critical_count", "high_count", "moderate_count",
        "low_count", "billable_utilization", "total_hours", "employee_count", "department_count",
        s["severity_counts"].alias("severity_counts"), s["weights"].alias("weights"),
        s["reviewer_model"]["enabled"].alias("reviewer_enabled"),
        s["reviewer_model"]["model_kind"].alias("model_kind"),
        s["flagged_count"].alias("flagged_count"), s["flagged_pct"].alias("flagged_pct"),
        s["flagged_hours"].alias("flagged_hours"),
        s["department_breakdown"].alias("department_breakdown"),
        s["score_histogram"].alias("score_histogram"),
        s["top_risk_employees"].alias("top_risk_employees"))


def newest_summaries(summaries: DataFrame) -> DataFrame:
    """The row with the highest ``summary_id`` per upload, plus the number of runs.

    ``max_by`` is a partial aggregate: each task keeps one candidate per upload.
    """
    cols = [c for c in summaries.columns if c != "upload_id"]
    newest = summaries.groupBy("upload_id").agg(
        F.max_by(F.struct(*cols), F.col("summary_id")).alias("_s"), F.count(F.lit(1)).alias("runs"))
    return newest.select("upload_id", *[F.col("_s")[c].alias(c) for c in cols], "runs")


def write_partitioned(df: DataFrame, path: str, *more_keys: str, keep_order: bool = False) -> None:
    """Overwrite only the partitions, by ``upload_id`` and ``more_keys``, that are present in ``df``.

    Rows are gathered by upload first, so that small uploads make one file and
    large ones are still written by many tasks; ``keep_order`` leaves them as they are.
    """
    gathered = df if keep_order else df.hint("rebalance", "upload_id")
    (gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upload_id", *more_keys).parquet(path))


def published(df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by upload, replacing the uploads in ``df``, and read it back."""
    write_partitioned(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_sheet(df: DataFrame, path: str) -> None:
    """One CSV sheet with a header for every upload; a rerun replaces an upload's sheet."""
    (df.repartition("upload_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("escape", '"').partitionBy("upload_id").csv(path))

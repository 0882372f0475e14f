"""Reports, rechecks and search over the findings and summaries of earlier runs.

Every job takes ``(spark, data_dir)`` and reads the store tables from the
folder.  Per-upload counts are grouped aggregates with conditional counts, so
each upload's figures come from one pass with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.functions.catalogue import (
    CONFIDENCE_WORDS, RULE_IDS, SCORE_BANDS, SEVERITIES, max_rule_rank, score_rank, severity_label,
    severity_rank,
)
from hourscope.functions.text import exact_hours_sum
from hourscope.operators.ranking import leading_rows, positions_within, top_within
from hourscope.session import scratch_path
from hourscope.sources import store
from hourscope.sources.tables import stored_findings, stored_summaries, upload_events
from hourscope.streaming.status import apply_status_batch, current_status, read_status

SEVERITY_ORDER = ["CRITICAL", "HIGH", "MODERATE", "LOW"]


def score_step() -> F.Column:
    """Rises as scores fall, in hundredths."""
    return -F.floor(F.col("composite_score") * 100)


def _findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored findings; ``finding_id`` is unique."""
    return stored_findings(spark, data_dir)


def findings_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the stored findings into a table partitioned by upload; a rerun replaces an upload's rows."""
    return store.published(store.typed_findings(_findings(spark, data_dir)), out_dir or scratch_path(spark, "findings"))


def summaries_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the stored summaries into a table partitioned by upload; a rerun replaces an upload's rows."""
    return store.published(store.typed_summaries(stored_summaries(spark, data_dir)), out_dir or scratch_path(spark, "summaries"))


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.newest_summaries(stored_summaries(spark, data_dir))


METRICS = [("Total Entries", "total_entries"), ("Critical", "critical_count"), ("High", "high_count"),
           ("Moderate", "moderate_count"), ("Low", "low_count"),
           ("Billable Utilization %", "billable_utilization"), ("Total Hours", "total_hours"),
           ("Employees", "employee_count"), ("Departments", "department_count")]


def report_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine headline metrics per upload from its newest summary, written as one sheet an upload."""
    metrics = headline_metrics(spark, data_dir)
    store.write_sheet(metrics, f"{out_dir or scratch_path(spark, 'sheets')}/metrics")
    return metrics


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    newest = store.newest_summaries(stored_summaries(spark, data_dir))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("metric"),
                              F.col(col).cast("double").alias("value"))
                     for i, (name, col) in enumerate(METRICS)])
    return newest.select("upload_id", F.inline(rows))


def report_findings_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All findings as text, written as two sheets an upload: all, and those with ``is_critical``."""
    out_dir = out_dir or scratch_path(spark, "sheets")
    lines = finding_lines(spark, data_dir)
    store.write_sheet(lines, f"{out_dir}/all-findings")
    store.write_sheet(lines.where("is_critical"), f"{out_dir}/critical-findings")
    return lines


def finding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings with rules as text and signals as JSON text."""
    f = _findings(spark, data_dir)
    return f.select(
        "finding_id", "upload_id", "row_index", "employee", "department", "date", "hours", "task", "client",
        "composite_score", "severity",
        F.array_join(store.decode_rules(), ", ").alias("rules_text"),
        F.when(store.is_json_object("ml_scores"), F.col("ml_scores")).otherwise(F.lit("{}")).alias("scores_json"),
        "explanation", "flag_reason", "model_agreement",
        (F.col("severity") == "CRITICAL").alias("is_critical"))


def report_severity_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Findings per severity, zero-filled, written as one sheet an upload."""
    f = _findings(spark, data_dir)
    counts = f.groupBy("upload_id").agg(*[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITY_ORDER])
    rows = F.array(*[F.struct(F.lit(s).alias("severity"), F.col(s).cast("long").alias("findings"))
                     for s in SEVERITY_ORDER])
    sheet = counts.select("upload_id", F.inline(rows))
    store.write_sheet(sheet, f"{out_dir or scratch_path(spark, 'sheets')}/severities")
    return sheet


REPORT_SHEETS = ["Summary", "All Findings", "Critical Items", "Charts"]


def write_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every upload's report below ``out_dir``, in one partition per upload.

    A row is one line of a sheet: its position in the report, the sheet's name
    and the line as CSV.  Findings stand by falling score.  Writing a report
    again replaces the upload's whole partition, with all four sheets.
    """
    newest = store.newest_summaries(stored_summaries(spark, data_dir))
    line = lambda *columns: F.to_csv(F.struct(*columns))
    no_score, no_id = F.lit(None).cast("double").alias("composite_score"), F.lit(None).cast("long").alias("finding_id")
    metrics = headline_metrics(spark, data_dir).select(
        "upload_id", F.lit(1).alias("position"), no_score, F.col("position").cast("long").alias("finding_id"), line("metric", "value").alias("line"))
    findings = finding_lines(spark, data_dir).join(newest.select("upload_id"), "upload_id", "left_semi")
    columns = [c for c in findings.columns if c not in ("upload_id", "is_critical")]
    sheets = F.explode(F.when(F.col("is_critical"), F.array(F.lit(2), F.lit(3))).otherwise(F.array(F.lit(2))))
    listed = findings.select("upload_id", sheets.alias("position"), "composite_score", "finding_id", line(*columns).alias("line"))
    severities = F.array(*(F.struct(F.lit(s).alias("severity"), F.col(f"{s.lower()}_count").alias("findings")) for s in SEVERITY_ORDER))
    charts = newest.select("upload_id", F.inline(severities)).select(
        "upload_id", F.lit(4).alias("position"), no_score, no_id, line("severity", "findings").alias("line"))
    order = ["upload_id", "position", F.desc("composite_score"), "finding_id"]
    lines = metrics.unionByName(listed).unionByName(charts).repartitionByRange(*order).sortWithinPartitions(*order)
    sheet = F.get(F.array(*map(F.lit, REPORT_SHEETS)), F.col("position") - 1)
    store.write_partitioned(lines.select("upload_id", "position", sheet.alias("sheet"), "line"), out_dir, keep_order=True)


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the reports of all uploads with a summary, and list their sheets with the lines each holds."""
    out_dir = out_dir or scratch_path(spark, "reports")
    write_report(spark, data_dir, out_dir)
    uploads = stored_summaries(spark, data_dir).select("upload_id").distinct()
    sheets = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("sheet")) for i, name in enumerate(REPORT_SHEETS)))
    counts = spark.read.parquet(out_dir).groupBy(F.col("upload_id").cast("long").alias("upload_id"), "position").agg(F.count(F.lit(1)).alias("n"))
    return uploads.select("upload_id", F.inline(sheets)).join(counts, ["upload_id", "position"], "left").select(
        "upload_id", "position", "sheet", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))


def upload_history(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Newest uploads (highest id) with status and newest severity counts."""
    limit = max(1, min(int(limit), 1000))
    status = current_status(upload_events(spark, data_dir))
    newest = store.newest_summaries(stored_summaries(spark, data_dir)).select(
        "upload_id", "critical_count", "high_count", "moderate_count")
    top = status.select("upload_id", "file_name", F.col("first_seen").alias("uploaded_at"), "status") \
        .orderBy(F.desc("upload_id")).limit(limit)
    out = top.join(newest, "upload_id", "left")
    return out.select(
        F.row_number().over(_global_desc()).cast("int").alias("rank"), "upload_id", "file_name", "uploaded_at",
        "status", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                    for c in ("critical_count", "high_count", "moderate_count")])


def _global_desc():
    from pyspark.sql import Window
    # Applied only to at most ``limit`` (<= 1000) rows after the top-k.
    return Window.orderBy(F.desc("upload_id"))


def upload_results(spark: SparkSession, data_dir: str, limit: int = 10000, offset: int = 0) -> DataFrame:
    """Per upload: status, newest summary and one page of finding ids by score."""
    limit = max(1, min(int(limit), 500000))
    offset = max(0, int(offset))
    status = current_status(upload_events(spark, data_dir)).select("upload_id", "status")
    newest = store.newest_summaries(stored_summaries(spark, data_dir)).select(
        "upload_id", "summary_id", "total_entries")
    order = [F.desc("composite_score"), F.asc("row_index"), F.asc("finding_id")]
    scores = _findings(spark, data_dir).select("upload_id", "finding_id", "composite_score", "row_index")
    page = top_within(leading_rows(scores, ["upload_id"], score_step(), offset + limit), ["upload_id"], order, offset + limit).filter(F.col("position") > offset)
    ids = page.groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "finding_id"))).alias("_p"))
    out = status.join(newest, "upload_id", "left").join(ids, "upload_id", "left")
    finding_ids = F.coalesce(F.transform("_p", lambda s: s["finding_id"]), F.array().cast("array<bigint>"))
    return out.select("upload_id", "status", "summary_id", "total_entries", finding_ids.alias("finding_ids"),
                      F.size(finding_ids).cast("int").alias("finding_count"))


def _billable() -> F.Column:
    task = F.lower(F.coalesce(F.col("task"), F.lit("")))
    client = F.lower(F.coalesce(F.col("client"), F.lit("")))
    return ~(task.contains("leave") | task.contains("holiday") | client.contains("internal"))


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per upload recomputed from its findings."""
    f = _findings(spark, data_dir)
    flagged = F.col("ai_recommended") == 1
    agg = f.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_entries"),
        exact_hours_sum("hours").alias("_hours"),
        exact_hours_sum(F.when(_billable(), F.col("hours")).otherwise(F.lit(0.0))).alias("_billable"),
        F.count_distinct("employee").alias("employee_count"),
        F.count_distinct("department").alias("department_count"),
        *[F.count_if(F.col("severity") == s).cast("long").alias(f"{s.lower()}_count") for s in SEVERITY_ORDER],
        F.count_if(flagged).cast("long").alias("flagged_count"),
        exact_hours_sum(F.when(flagged, F.col("hours")).otherwise(F.lit(0.0))).alias("_flagged_hours"),
    )
    util = F.when(F.col("_hours") == 0, F.lit(0.0)).otherwise(100.0 * F.col("_billable") / F.col("_hours"))
    return agg.select(
        "upload_id", "total_entries", F.bround("_hours", 2).alias("total_hours"),
        F.bround(util, 2).alias("billable_utilization"), "employee_count", "department_count",
        "critical_count", "high_count", "moderate_count", "low_count", "flagged_count",
        F.bround(100.0 * F.col("flagged_count") / F.col("total_entries"), 1).alias("flagged_pct"),
        F.bround("_flagged_hours", 2).alias("flagged_hours"))


def department_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    dept = F.coalesce(F.nullif(F.col("department"), F.lit("")), F.lit("Unknown"))
    counts = f.groupBy("upload_id", dept.alias("department")).agg(
        *[F.count_if(F.col("severity") == s).cast("long").alias(s) for s in SEVERITY_ORDER],
        F.count(F.lit(1)).alias("total"))
    ranked = top_within(counts, ["upload_id"], [F.desc("total"), F.asc("department")], 1 << 30, "rank")
    return ranked.select("upload_id", "department", *SEVERITY_ORDER, "total", F.col("rank").cast("int"))


def score_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    s = F.col("composite_score")
    conds = [(s >= 0) & (s <= hi) if band == 1 else (s > lo) & (s <= hi) for band, _, lo, hi in SCORE_BANDS]
    counts = f.groupBy("upload_id").agg(*[F.count_if(c).alias(f"b{i}") for i, c in enumerate(conds)])
    rows = F.array(*[F.struct(F.lit(band).alias("band"), F.lit(label).alias("range"),
                              F.col(f"b{i}").cast("long").alias("count"))
                     for i, (band, label, _, _) in enumerate(SCORE_BANDS)])
    return counts.select("upload_id", F.inline(rows))


def score_decile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    s = F.col("composite_score")
    inside = (s >= 0) & (s <= 100)
    bin_ = F.least(F.lit(9), F.floor(s / 10)).cast("int")
    counts = f.groupBy("upload_id").agg(*[F.count_if(inside & (bin_ == b)).alias(f"d{b}") for b in range(10)])
    rows = F.array(*[F.struct(F.lit(b).alias("bin"), F.lit(f"{10 * b}-{10 * b + 9}").alias("label"),
                              F.col(f"d{b}").cast("long").alias("count")) for b in range(10)])
    return counts.select("upload_id", F.inline(rows))


def top_risk_employees(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = _findings(spark, data_dir)
    per = f.groupBy("upload_id", "employee").agg(
        F.avg("composite_score").alias("mean_score"), F.max("composite_score").alias("max_score"),
        F.count_if(F.col("ai_recommended") == 1).cast("long").alias("flagged_entries"),
        F.count(F.lit(1)).alias("total_entries"))
    per = per.withColumn("risk_score", 0.4 * F.col("mean_score") + 0.6 * F.col("max_score"))
    top = top_within(per, ["upload_id"], [F.desc("risk_score"), F.asc("employee")], k, "rank")
    return top.select("upload_id", F.col("rank").cast("int"), "employee", F.bround("mean_score", 1).alias("mean_score"),
                      F.bround("max_score", 1).alias("max_score"), "flagged_entries", "total_entries",
                      F.bround("risk_score", 1).alias("risk_score"))


def employee_daily_series(spark: SparkSession, data_dir: str, employee: str | None = None) -> DataFrame:
    f = _findings(spark, data_dir).withColumn("_d", store.parse_date("date")).filter(F.col("_d").isNotNull())
    if employee is not None:
        f = f.filter(F.col("employee") == employee)
    out = f.groupBy("upload_id", "employee", F.col("_d").alias("date")).agg(
        exact_hours_sum("hours").alias("hours"), F.count(F.lit(1)).alias("findings"),
        F.max("composite_score").alias("max_score"))
    return out.orderBy("upload_id", "employee", "date")


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    pairs = f.select("upload_id", F.inline(F.array(
        F.struct(F.lit("department").alias("facet"), F.col("department").alias("value")),
        F.struct(F.lit("employee").alias("facet"), F.col("employee").alias("value")))))
    value = F.coalesce(F.nullif(F.col("value"), F.lit("")), F.lit("Unknown"))
    return pairs.groupBy("upload_id", "facet", value.alias("value")).agg(F.count(F.lit(1)).alias("findings"))


def composite_score_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir).withColumn("_m", store.decode_ml_scores())
    fo, lo, db, z, r = (F.col("_m")[k] for k in ("isolation_forest", "lof", "dbscan", "zscore", "reviewer"))
    zn = F.least(z / 4.0, F.lit(1.0))
    with_r = 100.0 * (0.20 * fo + 0.15 * lo + 0.10 * db + 0.25 * zn + 0.30 * r)
    without = 100.0 * (0.275 * fo + 0.225 * lo + 0.175 * db + 0.325 * zn)
    recomputed = F.when(fo.isNull() | lo.isNull() | db.isNull() | z.isNull(), F.lit(None).cast("double")) \
        .when(r.isNotNull(), with_r).otherwise(without)
    return f.select("finding_id", "upload_id", recomputed.alias("recomputed"),
                    F.col("composite_score").alias("stored"),
                    (F.bround(recomputed, 2) == F.col("composite_score")).alias("agrees"))


def score_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    rank = score_rank("composite_score")
    return f.select("finding_id", "upload_id", "composite_score", severity_label(rank).alias("score_level"),
                    rank.alias("score_rank"))


def severity_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    rule = max_rule_rank(store.decode_rules())
    score = score_rank("composite_score")
    final = F.greatest(rule, score)
    return f.select("finding_id", "upload_id", severity_label(rule).alias("rule_severity"),
                    severity_label(score).alias("score_level"), severity_label(final).alias("final_severity"),
                    F.col("severity").alias("stored_severity"),
                    (severity_label(final) == F.col("severity")).alias("agrees"))


def review_flag_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    reviewer = store.decode_ml_scores()["reviewer"]
    recommended = ((F.col("composite_score") >= 65) | (max_rule_rank(store.decode_rules()) >= 2)
                   | (reviewer.isNotNull() & (reviewer >= 0.60)))
    recommended = F.coalesce(recommended, F.lit(False))
    stored = F.col("ai_recommended") == 1
    return f.select("finding_id", "upload_id", recommended.alias("recommended"), stored.alias("stored"),
                    (recommended == stored).alias("agrees"))


def main_finding_source(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    known = F.array_sort(F.filter(store.decode_rules(), lambda r: r.isin(*RULE_IDS)))
    first = F.try_element_at(known, F.lit(1))
    band = severity_label(score_rank("composite_score"))
    return f.select("finding_id", "upload_id", F.coalesce(first, band).alias("source"),
                    F.when(first.isNotNull(), F.lit("rule")).otherwise(F.lit("band")).alias("source_kind"))


def recommended_action(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    rules = store.decode_rules()
    sev = F.col("severity")
    action = (F.when((sev == "CRITICAL") & (F.array_contains(rules, "R01") | F.array_contains(rules, "R02")),
                     F.lit("correct_entry"))
              .when(sev == "CRITICAL", F.lit("escalate"))
              .when(sev == "HIGH", F.lit("ask_employee"))
              .when(sev == "MODERATE", F.lit("verify"))
              .when(sev == "LOW", F.lit("no_action")))
    return f.select("finding_id", "upload_id", "severity", action.alias("action"))


def confidence_label(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir)
    words = F.array(*[F.lit(w) for w in CONFIDENCE_WORDS])
    return f.select("finding_id", "model_agreement", F.get(words, F.col("model_agreement")).alias("confidence"))


def _pattern(text: str) -> str:
    return "%" + text.replace("\\", "\\\\") + "%"


def findings_search(spark: SparkSession, data_dir: str, severity: str | None = "high",
                    employee: str | None = None, department: str | None = "media",
                    search: str | None = "arden") -> DataFrame:
    """Server-side search: optional filters ANDed; '%' and '_' are wildcards; case-blind."""
    f = _findings(spark, data_dir)
    if severity:
        f = f.filter(F.col("severity") == severity.upper())
    if employee:
        f = f.filter(F.col("employee").ilike(_pattern(employee)))
    if department:
        f = f.filter(F.col("department").ilike(_pattern(department)))
    if search:
        p = _pattern(search)
        f = f.filter(F.coalesce(F.col("employee").ilike(p), F.lit(False))
                     | F.coalesce(F.col("task").ilike(p), F.lit(False))
                     | F.coalesce(F.col("client").ilike(p), F.lit(False))
                     | F.coalesce(F.col("explanation").ilike(p), F.lit(False)))
    f = f.select("upload_id", "finding_id", "employee", "department", "severity", "composite_score")
    ranked = positions_within(f, ["upload_id"], [F.desc("composite_score"), F.asc("finding_id")], "rank")
    return ranked.select("upload_id", F.col("rank").cast("int"), "finding_id", "employee", "department",
                         "severity", "composite_score")


def findings_page(spark: SparkSession, data_dir: str, limit: int = 10000, offset: int = 0) -> DataFrame:
    limit = max(1, min(int(limit), 500000))
    offset = max(0, int(offset))
    f = _findings(spark, data_dir).select("upload_id", "finding_id", "row_index", "composite_score", "severity")
    f = leading_rows(f, ["upload_id"], score_step(), offset + limit)
    page = top_within(f, ["upload_id"], [F.desc("composite_score"), F.asc("finding_id")], offset + limit)
    return page.filter(F.col("position") > offset).select(
        "upload_id", "position", "finding_id", "row_index", "composite_score", "severity")


def review_queue(spark: SparkSession, data_dir: str, flagged_only: bool = True, severity: str | None = None,
                 department: str | None = None, employee: str | None = None,
                 search: str | None = "weekend") -> DataFrame:
    """Reviewer work list with exact filters and a literal, case-blind text search."""
    f = _findings(spark, data_dir)
    if flagged_only:
        f = f.filter(F.col("ai_recommended") == 1)
    if severity is not None:
        f = f.filter(F.col("severity") == severity)
    if department is not None:
        f = f.filter(F.col("department") == department)
    if employee is not None:
        f = f.filter(F.col("employee") == employee)
    term = (search or "").strip()
    if term:
        hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(""))
                                         for c in ("employee", "department", "task", "client", "explanation")]))
        f = f.filter(hay.contains(term.lower()))
    f = f.select("upload_id", "finding_id", "employee", "department", "severity", "composite_score")
    ranked = positions_within(f, ["upload_id"], [F.desc("composite_score"), F.asc("finding_id")])
    return ranked.select("upload_id", "position", "finding_id", "employee", "department", "severity",
                         "composite_score")


SORT_KEYS = ["severity", "employee", "department", "date", "hours", "composite_score", "explanation"]


def findings_sort(spark: SparkSession, data_dir: str, key: str = "employee", direction: str = "asc",
                  page: int = 0) -> DataFrame:
    """A 50-row page sorted by one column, stable over the score order."""
    if key not in SORT_KEYS:
        raise ValueError(f"unknown sort key {key!r}")
    f = _findings(spark, data_dir)
    if key == "severity":
        k = severity_rank("severity")
    elif key == "date":
        k = store.parse_date("date")
    else:
        k = F.col(key)
    f = f.withColumn("_k", k)
    primary = F.col("_k").asc_nulls_first() if direction == "asc" else F.col("_k").desc_nulls_last()
    order = [primary, F.desc("composite_score"), F.asc("finding_id")]
    page = max(0, int(page))
    top = top_within(f, ["upload_id"], order, (page + 1) * 50).filter(F.col("position") > page * 50)
    return top.select("upload_id", "position", "finding_id", "employee", "composite_score")


def findings_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _findings(spark, data_dir).withColumn("_d", store.parse_date("date")).filter(F.col("_d").isNotNull())
    out = f.select("upload_id", "finding_id", F.col("_d").alias("date"),
                   F.coalesce("hours", F.lit(0.0)).alias("hours"), "severity",
                   F.greatest(F.lit(4.0), F.coalesce("composite_score", F.lit(0.0)) / 20.0).alias("marker_size"))
    return out.orderBy("upload_id", "date", "finding_id")


def upload_status_ledger(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add the events to the append-only event table below ``work_dir`` and publish every upload's current state."""
    work_dir = work_dir or scratch_path(spark, "upload-status")
    apply_status_batch(upload_events(spark, data_dir), f"{work_dir}/events", f"{work_dir}/state")
    return read_status(spark, f"{work_dir}/state")

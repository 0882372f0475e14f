"""Reference SQL (DuckDB dialect) stating what the report and store jobs return.

Tests run these with DuckDB over the same Parquet tables and compare them with
the Spark jobs in :mod:`hourscope.plans.reports`.
"""

from __future__ import annotations

_RULES = ("CASE WHEN json_valid(rules_triggered) AND coalesce(try(json_type(rules_triggered)), '') = 'ARRAY' "
          "THEN coalesce(try(from_json(rules_triggered, '[\"VARCHAR\"]')), []::VARCHAR[]) ELSE []::VARCHAR[] END")


def _ml(field: str) -> str:
    return (f"CASE WHEN json_valid(ml_scores) AND coalesce(try(json_type(ml_scores)), '') = 'OBJECT' "
            f"THEN TRY_CAST(try(json_extract_string(ml_scores, '$.{field}')) AS DOUBLE) END")


_SCORE_RANK = ("CASE WHEN composite_score >= 85 THEN 3 WHEN composite_score >= 65 THEN 2 "
               "WHEN composite_score >= 45 THEN 1 ELSE 0 END")
_RULE_RANK = (f"coalesce(list_max(list_transform({_RULES}, lambda r: CASE "
              "WHEN r IN ('R01','R02','R03','R15') THEN 3 "
              "WHEN r IN ('R04','R06','R08','R11','R14','R17','R19') THEN 2 "
              "WHEN r IN ('R05','R07','R09','R10','R12','R13','R16','R18','R20') THEN 1 ELSE 0 END)), 0)")
_LEVELS = "['LOW','MODERATE','HIGH','CRITICAL']"

_CURRENT = """
ev AS (SELECT DISTINCT * FROM upload_events),
cur AS (
  SELECT upload_id, file_name, status, message, recorded_at AS last_changed
  FROM ev QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY seq DESC, recorded_at DESC, event_id DESC) = 1
),
ledger AS (
  SELECT c.upload_id, c.file_name, c.status, c.message, s.first_seen, c.last_changed, s.attempts, s.failures
  FROM cur c JOIN (SELECT upload_id, MIN(recorded_at) AS first_seen,
                          COUNT(DISTINCT CASE WHEN status = 'processing' THEN event_id END) AS attempts,
                          COUNT(DISTINCT CASE WHEN status = 'failed' THEN event_id END) AS failures
                   FROM ev GROUP BY upload_id) s USING (upload_id)
),
newest AS (
  SELECT * FROM stored_summaries QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY summary_id DESC) = 1
)"""

UPLOAD_STATUS_LEDGER_SQL = "WITH " + _CURRENT + " SELECT * FROM ledger"

LATEST_SUMMARY_SQL = """
SELECT s.*, r.runs FROM stored_summaries s
JOIN (SELECT upload_id, MAX(summary_id) AS summary_id, COUNT(*) AS runs FROM stored_summaries GROUP BY ALL) r
USING (upload_id, summary_id)"""

REPORT_METRICS_SQL = """
WITH newest AS (SELECT * FROM stored_summaries QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY summary_id DESC) = 1)
SELECT upload_id, position, metric, value FROM (
  SELECT upload_id, 1 AS position, 'Total Entries' AS metric, CAST(total_entries AS DOUBLE) AS value FROM newest
  UNION ALL SELECT upload_id, 2, 'Critical', CAST(critical_count AS DOUBLE) FROM newest
  UNION ALL SELECT upload_id, 3, 'High', CAST(high_count AS DOUBLE) FROM newest
  UNION ALL SELECT upload_id, 4, 'Moderate', CAST(moderate_count AS DOUBLE) FROM newest
  UNION ALL SELECT upload_id, 5, 'Low', CAST(low_count AS DOUBLE) FROM newest
  UNION ALL SELECT upload_id, 6, 'Billable Utilization %', billable_utilization FROM newest
  UNION ALL SELECT upload_id, 7, 'Total Hours', total_hours FROM newest
  UNION ALL SELECT upload_id, 8, 'Employees', CAST(employee_count AS DOUBLE) FROM newest
  UNION ALL SELECT upload_id, 9, 'Departments', CAST(department_count AS DOUBLE) FROM newest)"""

REPORT_SEVERITY_COUNTS_SQL = """
SELECT u.upload_id, s.severity, COUNT(f.finding_id) AS findings
FROM (SELECT DISTINCT upload_id FROM stored_findings) u
CROSS JOIN (SELECT unnest(['CRITICAL','HIGH','MODERATE','LOW']) AS severity) s
LEFT JOIN stored_findings f ON f.upload_id = u.upload_id AND f.severity = s.severity
GROUP BY ALL"""

UPLOAD_HISTORY_SQL = "WITH " + _CURRENT + """
SELECT CAST(row_number() OVER (ORDER BY l.upload_id DESC) AS INT) AS rank, l.upload_id, l.file_name,
       l.first_seen AS uploaded_at, l.status,
       coalesce(n.critical_count, 0) AS critical_count, coalesce(n.high_count, 0) AS high_count,
       coalesce(n.moderate_count, 0) AS moderate_count
FROM ledger l LEFT JOIN newest n USING (upload_id)
ORDER BY l.upload_id DESC LIMIT 100"""

UPLOAD_RESULTS_SQL = "WITH " + _CURRENT + """,
pages AS (
  SELECT upload_id, list(finding_id ORDER BY composite_score DESC, row_index, finding_id) AS ids
  FROM stored_findings GROUP BY upload_id
)
SELECT l.upload_id, l.status, n.summary_id, n.total_entries,
       coalesce(p.ids[1:10000], []::BIGINT[]) AS finding_ids,
       CAST(len(coalesce(p.ids[1:10000], []::BIGINT[])) AS INT) AS finding_count
FROM ledger l LEFT JOIN newest n USING (upload_id) LEFT JOIN pages p USING (upload_id)"""

UPLOAD_SUMMARY_SQL = """
WITH f AS (
  SELECT *, NOT (contains(lower(coalesce(task, '')), 'leave') OR contains(lower(coalesce(task, '')), 'holiday')
                 OR contains(lower(coalesce(client, '')), 'internal')) AS billable
  FROM stored_findings
), a AS (
  SELECT upload_id, COUNT(*) AS total_entries,
         CAST(SUM(CAST(hours AS DECIMAL(30, 6))) AS DOUBLE) AS h,
         CAST(SUM(CASE WHEN billable THEN CAST(hours AS DECIMAL(30, 6)) ELSE 0 END) AS DOUBLE) AS b,
         COUNT(DISTINCT employee) AS employee_count, COUNT(DISTINCT department) AS department_count,
         COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count,
         COUNT(*) FILTER (WHERE severity = 'HIGH') AS high_count,
         COUNT(*) FILTER (WHERE severity = 'MODERATE') AS moderate_count,
         COUNT(*) FILTER (WHERE severity = 'LOW') AS low_count,
         COUNT(*) FILTER (WHERE ai_recommended = 1) AS flagged_count,
         CAST(SUM(CASE WHEN ai_recommended = 1 THEN CAST(hours AS DECIMAL(30, 6)) ELSE 0 END) AS DOUBLE) AS fh
  FROM f GROUP BY upload_id
)
SELECT upload_id, total_entries, round_even(h, 2) AS total_hours,
       round_even(CASE WHEN h = 0 THEN 0.0 ELSE 100.0 * b / h END, 2) AS billable_utilization,
       employee_count, department_count, critical_count, high_count, moderate_count, low_count, flagged_count,
       round_even(100.0 * flagged_count / total_entries, 1) AS flagged_pct, round_even(fh, 2) AS flagged_hours
FROM a"""

DEPARTMENT_BREAKDOWN_SQL = """
WITH c AS (
  SELECT upload_id, coalesce(nullif(department, ''), 'Unknown') AS department,
         COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS "CRITICAL",
         COUNT(*) FILTER (WHERE severity = 'HIGH') AS "HIGH",
         COUNT(*) FILTER (WHERE severity = 'MODERATE') AS "MODERATE",
         COUNT(*) FILTER (WHERE severity = 'LOW') AS "LOW", COUNT(*) AS total
  FROM stored_findings GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, department COLLATE "binary") AS INT) AS rank FROM c"""

SCORE_BAND_HISTOGRAM_SQL = """
SELECT u.upload_id, b.band, b.range,
       COUNT(f.finding_id) AS count
FROM (SELECT DISTINCT upload_id FROM stored_findings) u
CROSS JOIN (VALUES (1, '[0, 45]', -1e-300, 45.0), (2, '(45, 65]', 45.0, 65.0),
                   (3, '(65, 85]', 65.0, 85.0), (4, '(85, 100]', 85.0, 100.0)) b(band, range, lo, hi)
LEFT JOIN stored_findings f ON f.upload_id = u.upload_id AND f.composite_score <= b.hi
     AND (f.composite_score > b.lo OR (b.band = 1 AND f.composite_score >= 0))
GROUP BY ALL"""

SCORE_DECILE_HISTOGRAM_SQL = """
SELECT u.upload_id, CAST(b.bin AS INT) AS bin, (b.bin * 10) || '-' || (b.bin * 10 + 9) AS label,
       COUNT(f.finding_id) AS count
FROM (SELECT DISTINCT upload_id FROM stored_findings) u
CROSS JOIN (SELECT unnest(range(10)) AS bin) b
LEFT JOIN stored_findings f ON f.upload_id = u.upload_id AND f.composite_score BETWEEN 0 AND 100
     AND least(9, floor(f.composite_score / 10)) = b.bin
GROUP BY ALL"""

TOP_RISK_EMPLOYEES_SQL = """
WITH e AS (
  SELECT upload_id, employee, AVG(composite_score) AS m, MAX(composite_score) AS x,
         COUNT(*) FILTER (WHERE ai_recommended = 1) AS flagged_entries, COUNT(*) AS total_entries,
         0.4 * AVG(composite_score) + 0.6 * MAX(composite_score) AS r
  FROM stored_findings GROUP BY ALL
)
SELECT upload_id, CAST(rank AS INT) AS rank, employee, round_even(m, 1) AS mean_score, round_even(x, 1) AS max_score,
       flagged_entries, total_entries, round_even(r, 1) AS risk_score
FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY r DESC, employee) AS rank FROM e)
WHERE rank <= 10"""

EMPLOYEE_DAILY_SERIES_SQL = """
SELECT upload_id, employee, TRY_CAST(date AS DATE) AS date,
       CAST(SUM(CAST(hours AS DECIMAL(30, 6))) AS DOUBLE) AS hours, COUNT(*) AS findings,
       MAX(composite_score) AS max_score
FROM stored_findings WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY ALL"""

FILTER_FACETS_SQL = """
SELECT upload_id, facet, value, COUNT(*) AS findings FROM (
  SELECT upload_id, 'department' AS facet, coalesce(nullif(department, ''), 'Unknown') AS value FROM stored_findings
  UNION ALL
  SELECT upload_id, 'employee', coalesce(nullif(employee, ''), 'Unknown') FROM stored_findings)
GROUP BY ALL"""

COMPOSITE_SCORE_RECHECK_SQL = f"""
WITH d AS (
  SELECT finding_id, upload_id, composite_score, {_ml('isolation_forest')} AS f, {_ml('lof')} AS l,
         {_ml('dbscan')} AS db, {_ml('zscore')} AS z, {_ml('reviewer')} AS r
  FROM stored_findings
), s AS (
  SELECT *, CASE WHEN f IS NULL OR l IS NULL OR db IS NULL OR z IS NULL THEN NULL
                 WHEN r IS NOT NULL THEN 100 * (0.20 * f + 0.15 * l + 0.10 * db + 0.25 * least(z / 4, 1) + 0.30 * r)
                 ELSE 100 * (0.275 * f + 0.225 * l + 0.175 * db + 0.325 * least(z / 4, 1)) END AS recomputed
  FROM d
)
SELECT finding_id, upload_id, CAST(recomputed AS DOUBLE) AS recomputed, composite_score AS stored,
       round_even(CAST(recomputed AS DOUBLE), 2) = composite_score AS agrees
FROM s"""

SCORE_SEVERITY_SQL = f"""
SELECT finding_id, upload_id, composite_score, {_LEVELS}[{_SCORE_RANK} + 1] AS score_level,
       CAST({_SCORE_RANK} AS INT) AS score_rank
FROM stored_findings"""

SEVERITY_RECHECK_SQL = f"""
SELECT finding_id, upload_id, {_LEVELS}[{_RULE_RANK} + 1] AS rule_severity,
       {_LEVELS}[{_SCORE_RANK} + 1] AS score_level,
       {_LEVELS}[greatest({_RULE_RANK}, {_SCORE_RANK}) + 1] AS final_severity,
       severity AS stored_severity,
       {_LEVELS}[greatest({_RULE_RANK}, {_SCORE_RANK}) + 1] = severity AS agrees
FROM stored_findings"""

REVIEW_FLAG_RECHECK_SQL = f"""
SELECT finding_id, upload_id,
       coalesce(composite_score >= 65 OR {_RULE_RANK} >= 2 OR coalesce({_ml('reviewer')} >= 0.60, false), false) AS recommended,
       ai_recommended = 1 AS stored,
       coalesce(composite_score >= 65 OR {_RULE_RANK} >= 2 OR coalesce({_ml('reviewer')} >= 0.60, false), false)
         = (ai_recommended = 1) AS agrees
FROM stored_findings"""

MAIN_FINDING_SOURCE_SQL = f"""
WITH r AS (
  SELECT finding_id, upload_id, composite_score,
         list_min(list_filter({_RULES}, lambda x: regexp_full_match(x, 'R(0[1-9]|1[0-9]|20)'))) AS first_rule
  FROM stored_findings
)
SELECT finding_id, upload_id, coalesce(first_rule, {_LEVELS}[{_SCORE_RANK} + 1]) AS source,
       CASE WHEN first_rule IS NULL THEN 'band' ELSE 'rule' END AS source_kind
FROM r"""

RECOMMENDED_ACTION_SQL = f"""
SELECT finding_id, upload_id, severity,
       CASE WHEN severity = 'CRITICAL' AND (list_contains({_RULES}, 'R01') OR list_contains({_RULES}, 'R02'))
            THEN 'correct_entry'
            WHEN severity = 'CRITICAL' THEN 'escalate' WHEN severity = 'HIGH' THEN 'ask_employee'
            WHEN severity = 'MODERATE' THEN 'verify' WHEN severity = 'LOW' THEN 'no_action' END AS action
FROM stored_findings"""

CONFIDENCE_LABEL_SQL = """
SELECT finding_id, model_agreement,
       CASE model_agreement WHEN 0 THEN 'None' WHEN 1 THEN 'Low' WHEN 2 THEN 'Low' WHEN 3 THEN 'Moderate'
                            WHEN 4 THEN 'High' WHEN 5 THEN 'Very High' END AS confidence
FROM stored_findings"""

FINDINGS_SEARCH_SQL = """
WITH m AS (
  SELECT * FROM stored_findings
  WHERE severity = 'HIGH' AND department ILIKE '%media%'
    AND (employee ILIKE '%arden%' OR task ILIKE '%arden%' OR client ILIKE '%arden%' OR explanation ILIKE '%arden%')
)
SELECT upload_id, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY composite_score DESC, finding_id) AS INT) AS rank,
       finding_id, employee, department, severity, composite_score
FROM m"""

FINDINGS_PAGE_SQL = """
SELECT upload_id, position, finding_id, row_index, composite_score, severity FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY composite_score DESC, finding_id) AS position
  FROM stored_findings)
WHERE position <= 10000"""

REVIEW_QUEUE_SQL = """
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY composite_score DESC, finding_id) AS position,
       finding_id, employee, department, severity, composite_score
FROM stored_findings
WHERE ai_recommended = 1
  AND contains(lower(concat_ws(' ', coalesce(employee, ''), coalesce(department, ''), coalesce(task, ''),
                               coalesce(client, ''), coalesce(explanation, ''))), 'weekend')"""

FINDINGS_SORT_SQL = """
SELECT upload_id, position, finding_id, employee, composite_score FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id
                               ORDER BY employee COLLATE "binary" ASC NULLS FIRST, composite_score DESC, finding_id) AS position
  FROM stored_findings)
WHERE position <= 50"""

FINDINGS_TIMELINE_SQL = """
SELECT upload_id, finding_id, TRY_CAST(date AS DATE) AS date, coalesce(hours, 0.0) AS hours, severity,
       greatest(4.0, coalesce(composite_score, 0.0) / 20.0) AS marker_size
FROM stored_findings
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL"""

REPORT_FINDINGS_EXPORT_SQL = f"""
SELECT finding_id, upload_id, row_index, employee, department, date, hours, task, client, composite_score,
       severity, array_to_string({_RULES}, ', ') AS rules_text, explanation, flag_reason, model_agreement,
       severity = 'CRITICAL' AS is_critical
FROM stored_findings"""

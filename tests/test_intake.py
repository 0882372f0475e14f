"""Files whose headers say too little, and jobs that write tables; the lines are made up for the test."""

import os

from hourscope.plans import reports, workload


def test_written_tables_hold_every_row_once_after_a_rerun(spark, tiny_dir, workdir):
    jobs = {"clean": (workload.clean_entries, "clean/entries"), "findings": (reports.findings_import, "findings"),
            "summaries": (reports.summaries_import, "summaries"), "status": (reports.upload_status_ledger, "status/state")}
    for name, (job, table) in jobs.items():
        counts = [job(spark, tiny_dir, os.path.join(workdir, name)).count() for _ in range(2)]
        assert counts[0] == counts[1] == spark.read.parquet(os.path.join(workdir, table)).count() > 0
    events = spark.read.parquet(os.path.join(workdir, "status/events"))
    assert events.count() == events.select("event_id").distinct().count()
    sheets = {"metrics": reports.report_metrics, "all-findings": reports.report_findings_export, "severities": reports.report_severity_counts}
    for sheet, job in sheets.items():
        rows = [job(spark, tiny_dir, os.path.join(workdir, "sheets")).count() for _ in range(2)]
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(os.path.join(workdir, "sheets", sheet))
        assert written.count() == rows[0] == rows[1]

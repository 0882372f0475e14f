"""Follow-up jobs and generated texts on small tables that are made up for the test."""

import datetime as dt
import os
from hourscope.plans import reports


def test_reports_hold_four_sheets_and_are_replaced(spark, tiny_dir, workdir):
    findings = reports.report_findings_export(spark, tiny_dir).groupBy("upload_id").agg({"*": "count"}).collect()
    expected = {r[0]: r[1] for r in findings}
    for _ in range(2):
        sheets = reports.report_export(spark, tiny_dir, os.path.join(workdir, "reports")).collect()
        assert {r.row_count for r in sheets if r.position == 1} == {9} and {r.row_count for r in sheets if r.position == 4} == {4}
        assert all(r.row_count == expected.get(r.upload_id, 0) for r in sheets if r.position == 2)
        assert len(sheets) == 4 * len({r.upload_id for r in sheets})

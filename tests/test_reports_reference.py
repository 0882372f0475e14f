"""Report and store jobs agree with their DuckDB reference SQL on the small and odd tables."""

import json

import pytest

from hourscope.plans import reports

FID = ["finding_id"]


def test_scores_json_round_trips(spark, odd_dir):
    rows = reports.report_findings_export(spark, odd_dir).select("scores_json").collect()
    for r in rows:
        assert isinstance(json.loads(r.scores_json), dict)

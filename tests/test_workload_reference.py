"""Workload and rule jobs agree with their DuckDB reference SQL on the small and odd tables."""

import pytest

from hourscope.plans import policy, reference_sql as ref, workload
from tests.helpers import assert_same, duck

DAY = ["upload_id", "employee", "work_date"]
ENTRY = ["upload_id", "row_index"]

CASES = [
    (workload.clean_entries, ref.CLEAN_ENTRIES_SQL, ENTRY),
    (workload.total_line_quarantine, ref.TOTAL_LINE_QUARANTINE_SQL, ENTRY),
    (workload.entry_calendar_fields, ref.ENTRY_CALENDAR_FIELDS_SQL, ENTRY),
    (workload.work_type_classification, ref.WORK_TYPE_CLASSIFICATION_SQL, ENTRY),
    (workload.upload_profile, ref.UPLOAD_PROFILE_SQL, ["upload_id"]),
    (workload.daily_rollup_job, ref.DAILY_ROLLUP_SQL, DAY),
    (workload.period_totals, ref.PERIOD_TOTALS_SQL, DAY),
    (workload.weekly_trend_job, ref.WEEKLY_TREND_SQL, ["upload_id", "employee"]),
    (workload.burnout_months_job, ref.BURNOUT_MONTHS_SQL, ["upload_id", "employee", "year_month"]),
    (workload.date_headcount, ref.DATE_HEADCOUNT_SQL, ["upload_id", "work_date"]),
    (workload.daily_zscore, ref.DAILY_ZSCORE_SQL, DAY),
    (workload.department_zscore, ref.DEPARTMENT_ZSCORE_SQL, DAY),
    (workload.entry_zscore, ref.ENTRY_ZSCORE_SQL, ENTRY),
    (workload.period_zscores, ref.PERIOD_ZSCORES_SQL, ENTRY),
    (workload.overtime_streak, ref.OVERTIME_STREAK_SQL, DAY),
    (workload.over9_workday_streak, ref.OVER9_WORKDAY_STREAK_SQL, DAY),
    (workload.exact8_workday_streak, ref.EXACT8_WORKDAY_STREAK_SQL, DAY),
    (workload.weekend_frequency_30d, ref.WEEKEND_FREQUENCY_30D_SQL, DAY),
    (workload.peer_comparison, ref.PEER_COMPARISON_SQL, DAY),
    (workload.round_number_ratio_job, ref.ROUND_NUMBER_RATIO_SQL, ["upload_id", "employee"]),
    (workload.task_rarity, ref.TASK_RARITY_SQL, ENTRY),
    (workload.workload_flags, ref.WORKLOAD_FLAGS_SQL, ENTRY),
    (policy.daily_hours_violations, ref.DAILY_HOURS_VIOLATIONS_SQL, ENTRY),
    (policy.period_hours_violations, ref.PERIOD_HOURS_VIOLATIONS_SQL, ENTRY),
    (policy.weekend_and_holiday_work, ref.WEEKEND_AND_HOLIDAY_WORK_SQL, ENTRY),
    (policy.missing_task_entries, ref.MISSING_TASK_ENTRIES_SQL, ENTRY),
    (policy.uniform_and_chronic_streaks, ref.UNIFORM_AND_CHRONIC_STREAKS_SQL, ENTRY),
    (policy.burnout_and_escalation, ref.BURNOUT_AND_ESCALATION_SQL, ENTRY),
    (policy.ghost_entries, ref.GHOST_ENTRIES_SQL, ENTRY),
    (policy.round_number_bias, ref.ROUND_NUMBER_BIAS_SQL, ENTRY),
    (policy.duplicate_claims, ref.DUPLICATE_CLAIMS_SQL, ENTRY),
    (policy.project_hopping, ref.PROJECT_HOPPING_SQL, ENTRY),
    (policy.rules_triggered, ref.RULES_TRIGGERED_SQL, ENTRY),
    (policy.rule_hit_counts, ref.RULE_HIT_COUNTS_SQL, ["upload_id", "rule_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(f"{which}_dir")
    assert_same(job(spark, data_dir), duck(data_dir), sql, key, rel=1e-7, abs_tol=1e-7)

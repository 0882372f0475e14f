"""Hand-computed cases for cleaning, day limits, streaks, peers, trends and duplicates.

Every row here is made up for the test: a tiny ``timesheet_entries`` table is
written to a fresh folder and the jobs read it like any other data folder.
"""

import datetime as dt
import os

import pytest

from hourscope.plans import policy, workload

D = dt.date
SCHEMA = ("upload_id long, row_index long, department string, employee string, month string, work_date date, "
          "client string, product string, task string, notes string, hours double, reviewer_comment string")


def _write(spark, folder, rows):
    full = [(u, i, dep, emp, mon, day, cl, "p", task, "", h, "") for i, (u, dep, emp, mon, day, cl, task, h)
            in enumerate(rows)]
    spark.createDataFrame(full, SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "timesheet_entries.parquet"))
    return folder


def _row(emp, day, hours, task="work", client="c", upload=1, dep="Ops", month=""):
    return (upload, dep, emp, month, day, client, task, float(hours))


@pytest.fixture()
def day_limits(spark, workdir):
    # One employee-day per total: 10, 10.25, 12, 12.25, 16, 16.25, 24, 24.25 hours.
    totals = [10, 10.25, 12, 12.25, 16, 16.25, 24, 24.25]
    rows = [_row(f"E{i}", D(2024, 3, 4), h) for i, h in enumerate(totals)]
    return _write(spark, workdir, rows)


def test_day_limits(spark, day_limits):
    got = {r.employee: r.rules for r in policy.daily_hours_violations(spark, day_limits).collect()}
    assert "E0" not in got
    assert got["E1"] == ["R05"] and got["E2"] == ["R05"]
    assert got["E3"] == ["R04"] and got["E4"] == ["R04"]
    assert got["E5"] == ["R03"] and got["E6"] == ["R03"]
    # The 24.25 h day is one entry, so the entry rule R01 fires with the day rules.
    assert got["E7"] == ["R01", "R02", "R03"]


def test_streaks_over_weekends(spark, workdir):
    # 10 h on Thu, Fri, Mon for A; on Thu, Fri, Sat, Mon for B.
    thu, fri, sat, mon = D(2024, 3, 7), D(2024, 3, 8), D(2024, 3, 9), D(2024, 3, 11)
    rows = [_row("A", d, 10) for d in (thu, fri, mon)] + [_row("B", d, 10) for d in (thu, fri, sat, mon)]
    folder = _write(spark, workdir, rows)
    cal = {(r.employee, r.work_date): r.consecutive_overtime_days for r in workload.overtime_streak(spark, folder).collect()}
    bus = {(r.employee, r.work_date): r.consecutive_over9_workdays
           for r in workload.over9_workday_streak(spark, folder).collect()}
    assert [cal[("A", d)] for d in (thu, fri, mon)] == [1, 2, 1]
    assert [bus[("A", d)] for d in (thu, fri, mon)] == [1, 2, 3]
    assert [cal[("B", d)] for d in (thu, fri, sat, mon)] == [1, 2, 3, 1]
    assert [bus[("B", d)] for d in (thu, fri, sat, mon)] == [1, 2, 0, 1]


def test_uniform_streak_flags_days_16_and_17(spark, workdir):
    days, d = [], D(2024, 1, 1)
    while len(days) < 17:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    folder = _write(spark, workdir, [_row("U", d, 8) for d in days])
    got = sorted((r.work_date, r.exact8_workday_streak) for r in workload.exact8_workday_streak(spark, folder).collect()
                 if r.suspicious_round_hours)
    assert [s for _, s in got] == [16, 17]


def test_peers_and_z_fallback(spark, workdir):
    # Department days 4, 8, 8, 12; three one-day employees 6, 8, 10 in another department.
    rows = [_row(e, D(2024, 3, 4), h) for e, h in (("P1", 4), ("P2", 8), ("P3", 8), ("P4", 12))]
    rows += [_row(e, D(2024, 3, 5), h, dep="Solo") for e, h in (("Z1", 6), ("Z2", 8), ("Z3", 10))]
    folder = _write(spark, workdir, rows)
    peers = {r.employee: (r.peer_ratio, r.peer_rank_percentile) for r in workload.peer_comparison(spark, folder).collect()}
    assert peers["P1"] == (0.5, 25.0) and peers["P2"] == (1.0, 62.5) and peers["P4"] == (1.5, 100.0)
    z = {r.employee: r.emp_z_score_daily for r in workload.daily_zscore(spark, folder).collect()}
    assert (round(z["Z1"], 9), round(z["Z2"], 9), round(z["Z3"], 9)) == (-1.0, 0.0, 1.0)


def test_weekly_trend(spark, workdir):
    # Weeks of 40, 42, 44 hours (slope 2) and 40, 43, 46 hours (slope 3); 10 then 60 (two weeks only).
    def weeks(emp, totals):
        return [_row(emp, D(2024, 1, 1) + dt.timedelta(weeks=i), float(t)) for i, t in enumerate(totals)]
    folder = _write(spark, workdir, weeks("S2", [40, 42, 44]) + weeks("S3", [40, 43, 46]) + weeks("S0", [10, 60]))
    got = {r.employee: r.weekly_hours_trend for r in workload.weekly_trend_job(spark, folder).collect()}
    assert round(got["S2"], 9) == 2.0 and round(got["S3"], 9) == 3.0 and got["S0"] == 0.0
    fired = {r.employee for r in policy.burnout_and_escalation(spark, folder).collect()}
    assert fired == {"S3"}


def test_duplicates_and_cleaning(spark, workdir):
    rows = [
        _row("A", D(2024, 3, 4), 2.0, client="x"), _row("A", D(2024, 3, 4), 2.0, client="y"),  # copies but client
        _row("B", D(2024, 3, 4), 0.0), _row("B", D(2024, 3, 4), 0.0),                        # 0-hour copies
        _row("C", None, 1.0, month="March 2024"),                                              # month fallback
        _row("D", None, 1.0, month="??"),                                                      # no date
        _row(" ", D(2024, 3, 4), 1.0),                                                         # blank employee
        _row("E", D(2024, 3, 4), 5.0, client="TOTAL"),                                         # total line
        _row("F", D(2024, 3, 4), 5.0, client="Total Energy", task="design"),                   # kept
        _row("G", D(2024, 3, 4), -2.0),                                                        # negative hours
    ]
    folder = _write(spark, workdir, rows)
    dups = {r.row_index for r in policy.duplicate_claims(spark, folder).collect()}
    assert dups == {0, 1}
    clean = {r.employee: r for r in workload.clean_entries(spark, folder).collect()}
    assert clean["C"].work_date == D(2024, 3, 1) and clean["G"].hours == 0.0 and "F" in clean
    reasons = {r.row_index: r.reason for r in workload.total_line_quarantine(spark, folder).collect()}
    assert reasons == {5: "no_date", 6: "blank_employee", 7: "total"}

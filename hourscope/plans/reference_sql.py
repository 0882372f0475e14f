"""Reference SQL (DuckDB dialect) stating what the workload and rule jobs return.

The tests run these statements with DuckDB over the same Parquet tables,
registered as views under their table names, and compare them with the
Spark jobs.  They are written independently of the Spark code where a
different formulation exists (streaks as gaps-and-islands, rolling counts as
self-joins, ranks with ``RANK``), so that a shared misreading is less likely.
"""

from __future__ import annotations

# Unicode white space (Java's (?U)\s): ASCII blanks, vertical tab, NEL, space separators,
# line and paragraph separators.
_WS = r"[\s\x{0B}\x{85}\p{Zs}\x{2028}\x{2029}]+"


def _tidy(col: str) -> str:
    return f"trim(regexp_replace(coalesce({col}, ''), '{_WS}', ' ', 'g'))"


_MONTHS = ("['january','february','march','april','may','june','july','august',"
           "'september','october','november','december']")

CLEAN_CTE = f"""
dedup AS (
  SELECT * FROM timesheet_entries
  QUALIFY row_number() OVER (PARTITION BY upload_id, row_index) = 1
), tidied AS (
  SELECT upload_id, row_index, work_date,
         {_tidy('department')} AS department, {_tidy('employee')} AS employee,
         {_tidy('month')} AS month, {_tidy('client')} AS client, {_tidy('product')} AS product,
         {_tidy('task')} AS task, {_tidy('notes')} AS notes,
         {_tidy('reviewer_comment')} AS reviewer_comment,
         CASE WHEN hours IS NULL OR isnan(hours) OR isinf(hours) OR hours < 0 THEN 0.0
              ELSE hours END AS hours,
         hours AS hours_raw
  FROM dedup
), month_parts AS (
  SELECT *,
         CASE WHEN regexp_full_match(lower(month), '[0-9]{{4}}-[0-9]{{1,2}}')
              THEN CAST(split_part(month, '-', 1) AS INT)
              WHEN regexp_full_match(lower(month), '[a-z]+ [0-9]{{4}}')
                   AND (list_position({_MONTHS}, split_part(lower(month), ' ', 1)) > 0
                        OR list_position(list_transform({_MONTHS}, lambda x: x[1:3]), split_part(lower(month), ' ', 1)) > 0)
              THEN CAST(split_part(month, ' ', 2) AS INT)
              WHEN regexp_full_match(lower(month), '[a-z]{{3}}-[0-9]{{4}}')
                   AND list_position(list_transform({_MONTHS}, lambda x: x[1:3]), split_part(lower(month), '-', 1)) > 0
              THEN CAST(split_part(month, '-', 2) AS INT) END AS m_year,
         CASE WHEN regexp_full_match(lower(month), '[0-9]{{4}}-[0-9]{{1,2}}')
              THEN CAST(split_part(month, '-', 2) AS INT)
              WHEN regexp_full_match(lower(month), '[a-z]+ [0-9]{{4}}')
              THEN coalesce(nullif(list_position({_MONTHS}, split_part(lower(month), ' ', 1)), 0),
                            nullif(list_position(list_transform({_MONTHS}, lambda x: x[1:3]), split_part(lower(month), ' ', 1)), 0))
              WHEN regexp_full_match(lower(month), '[a-z]{{3}}-[0-9]{{4}}')
              THEN nullif(list_position(list_transform({_MONTHS}, lambda x: x[1:3]), split_part(lower(month), '-', 1)), 0)
              END AS m_month
  FROM tidied
), dated AS (
  SELECT *,
         CASE WHEN work_date IS NULL AND m_year >= 1 AND m_month BETWEEN 1 AND 12
              THEN make_date(m_year, m_month, 1) END AS month_date
  FROM month_parts
), reasoned AS (
  SELECT *,
         CASE WHEN lower(month) = 'total' OR lower(client) = 'total'
                   OR (contains(lower(client), 'total') AND contains(lower(product), 'total')
                       AND contains(lower(task), 'total') AND contains(lower(notes), 'total')) THEN 'total'
              WHEN employee = '' THEN 'blank_employee'
              WHEN work_date IS NULL AND month_date IS NULL THEN 'no_date'
         END AS drop_reason
  FROM dated
), clean AS (
  SELECT upload_id, row_index,
         CASE WHEN department = '' THEN 'Unknown' ELSE department END AS department,
         employee,
         CASE WHEN month = '' THEN strftime(coalesce(work_date, month_date), '%B %Y') ELSE month END AS month,
         coalesce(work_date, month_date) AS work_date,
         client, product, task, notes, hours, reviewer_comment
  FROM reasoned WHERE drop_reason IS NULL
), daily AS (
  SELECT upload_id, employee, work_date,
         arg_min(department, row_index) AS department,
         CAST(SUM(CAST(hours AS DECIMAL(30, 6))) AS DOUBLE) AS daily_total_hours,
         COUNT(*) AS daily_entry_count,
         COUNT(DISTINCT client) AS daily_unique_clients,
         COUNT(DISTINCT task) AS daily_unique_tasks,
         MAX(hours) AS daily_max_single_entry,
         bool_or(contains(lower(task), 'holiday')) AS is_holiday_day,
         isodow(work_date) >= 6 AS is_weekend,
         CAST(year(work_date) AS INT) AS year, CAST(weekofyear(work_date) AS INT) AS week_number,
         strftime(work_date, '%Y-%m') AS year_month
  FROM clean GROUP BY upload_id, employee, work_date
), periods AS (
  SELECT *,
         SUM(daily_total_hours) OVER (PARTITION BY upload_id, employee, year, week_number) AS weekly_total_hours,
         SUM(daily_total_hours) OVER (PARTITION BY upload_id, employee, year_month) AS monthly_total_hours
  FROM daily
)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_CTE.strip() + "\n" + body


CLEAN_ENTRIES_SQL = _with("SELECT * FROM clean")

TOTAL_LINE_QUARANTINE_SQL = _with(
    "SELECT upload_id, row_index, drop_reason AS reason, employee, client, month, hours_raw AS hours "
    "FROM reasoned WHERE drop_reason IS NOT NULL")

ENTRY_CALENDAR_FIELDS_SQL = _with("""
SELECT upload_id, row_index, work_date, CAST(isodow(work_date) - 1 AS INT) AS day_of_week,
       isodow(work_date) >= 6 AS is_weekend, CAST(weekofyear(work_date) AS INT) AS week_number,
       CAST(year(work_date) AS INT) AS year, strftime(work_date, '%Y-%m') AS year_month
FROM clean""")

WORK_TYPE_CLASSIFICATION_SQL = _with("""
SELECT upload_id, row_index, contains(lower(task), 'leave') AS is_leave,
       contains(lower(task), 'holiday') AS is_holiday,
       contains(lower(task), 'leave') OR contains(lower(task), 'holiday') OR contains(lower(client), 'internal') AS is_internal,
       CASE WHEN contains(lower(task), 'leave') OR contains(lower(task), 'holiday')
                 OR contains(lower(client), 'internal') THEN 'Internal/Overhead' ELSE 'Billable' END AS work_type
FROM clean""")

UPLOAD_PROFILE_SQL = _with("""
SELECT upload_id, COUNT(*) AS row_count, COUNT(DISTINCT employee) AS employee_count,
       MIN(work_date) AS date_range_start, MAX(work_date) AS date_range_end
FROM clean GROUP BY upload_id""")

DAILY_ROLLUP_SQL = _with("""
SELECT upload_id, employee, work_date, department, daily_total_hours, daily_entry_count,
       daily_unique_clients, daily_unique_tasks, daily_max_single_entry, is_holiday_day, is_weekend
FROM daily""")

PERIOD_TOTALS_SQL = _with("""
SELECT upload_id, employee, work_date, year, week_number, year_month, weekly_total_hours, monthly_total_hours
FROM periods""")

WEEKLY_TREND_SQL = _with("""
, weeks AS (
  SELECT upload_id, employee, year, week_number, SUM(daily_total_hours) AS y
  FROM daily GROUP BY ALL
), ordered AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY upload_id, employee ORDER BY year, week_number) - 1 AS DOUBLE) AS x
  FROM weeks
)
SELECT upload_id, employee, CAST(COUNT(*) AS INT) AS week_count,
       CASE WHEN COUNT(*) < 3 THEN 0.0 ELSE regr_slope(y, x) END AS weekly_hours_trend
FROM ordered GROUP BY upload_id, employee""")

BURNOUT_MONTHS_SQL = _with("""
SELECT upload_id, employee, year_month, bool_or(is_weekend) AS has_weekend,
       MAX(daily_total_hours) AS max_day, SUM(daily_total_hours) AS month_hours,
       bool_or(is_weekend) AND MAX(daily_total_hours) > 10 AND SUM(daily_total_hours) > 200 AS burnout_pattern
FROM daily GROUP BY upload_id, employee, year_month""")

DATE_HEADCOUNT_SQL = _with("""
SELECT upload_id, work_date, COUNT(DISTINCT employee) AS headcount,
       CAST(SUM(CAST(hours AS DECIMAL(30, 6))) AS DOUBLE) AS hours
FROM clean GROUP BY upload_id, work_date""")

DAILY_ZSCORE_SQL = _with("""
, emp AS (
  SELECT upload_id, employee, AVG(daily_total_hours) AS m, STDDEV_SAMP(daily_total_hours) AS s
  FROM daily GROUP BY ALL
), dept AS (
  SELECT upload_id, department, AVG(daily_total_hours) AS m, STDDEV_SAMP(daily_total_hours) AS s
  FROM daily GROUP BY ALL
), upl AS (
  SELECT upload_id, AVG(daily_total_hours) AS m, STDDEV_SAMP(daily_total_hours) AS s FROM daily GROUP BY ALL
)
SELECT d.upload_id, d.employee, d.work_date, e.m AS emp_mean_daily_hours, e.s AS emp_std_daily_hours,
       CASE WHEN e.s > 0 THEN (d.daily_total_hours - e.m) / e.s
            WHEN p.s > 0 THEN (d.daily_total_hours - p.m) / p.s
            WHEN u.s > 0 THEN (d.daily_total_hours - u.m) / u.s ELSE 0.0 END AS emp_z_score_daily
FROM daily d JOIN emp e USING (upload_id, employee) JOIN dept p USING (upload_id, department)
JOIN upl u USING (upload_id)""")

DEPARTMENT_ZSCORE_SQL = _with("""
, dept AS (
  SELECT upload_id, department, AVG(daily_total_hours) AS m, STDDEV_SAMP(daily_total_hours) AS s
  FROM daily GROUP BY ALL
)
SELECT d.upload_id, d.employee, d.work_date, d.department, p.m AS dept_mean_daily_hours,
       p.s AS dept_std_daily_hours,
       CASE WHEN p.s > 0 THEN (d.daily_total_hours - p.m) / p.s ELSE 0.0 END AS dept_z_score_daily
FROM daily d JOIN dept p USING (upload_id, department)""")

ENTRY_ZSCORE_SQL = _with("""
, emp AS (
  SELECT upload_id, employee, AVG(hours) AS m, nullif(STDDEV_SAMP(hours), 0) AS s FROM clean GROUP BY ALL
), dept AS (
  SELECT upload_id, department, AVG(hours) AS m, nullif(STDDEV_SAMP(hours), 0) AS s FROM clean GROUP BY ALL
)
SELECT c.upload_id, c.row_index, e.m AS emp_mean_entry_hours, e.s AS emp_std_entry_hours,
       p.m AS dept_mean_entry_hours, p.s AS dept_std_entry_hours,
       coalesce((c.hours - e.m) / e.s, (c.hours - p.m) / p.s, 0.0) AS entry_z_score
FROM clean c JOIN emp e USING (upload_id, employee) JOIN dept p USING (upload_id, department)""")

PERIOD_ZSCORES_SQL = _with("""
, rows AS (
  SELECT c.upload_id, c.row_index, c.employee, p.weekly_total_hours, p.monthly_total_hours
  FROM clean c JOIN periods p USING (upload_id, employee, work_date)
), stats AS (
  SELECT upload_id, employee, AVG(weekly_total_hours) AS wm, STDDEV_SAMP(weekly_total_hours) AS ws,
         AVG(monthly_total_hours) AS mm, STDDEV_SAMP(monthly_total_hours) AS ms
  FROM rows GROUP BY ALL
)
SELECT upload_id, row_index, weekly_total_hours, monthly_total_hours,
       CASE WHEN ws > 0 THEN (weekly_total_hours - wm) / ws ELSE 0.0 END AS weekly_z_score,
       CASE WHEN ms > 0 THEN (monthly_total_hours - mm) / ms ELSE 0.0 END AS monthly_z_score
FROM rows JOIN stats USING (upload_id, employee)""")


def _streak_sql(condition: str, index: str, column: str, extra: str = "") -> str:
    """Gaps-and-islands: consecutive rows with consecutive index share ``index - row number``;
    a failing row starts a new island for the rows after it."""
    return _with(f"""
, idx AS (
  SELECT upload_id, employee, work_date, daily_total_hours, ({condition}) AS ok, {index} AS t,
         row_number() OVER (PARTITION BY upload_id, employee ORDER BY work_date) AS rn
  FROM daily
), isl AS (
  SELECT *, t - rn AS k,
         SUM(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY upload_id, employee ORDER BY work_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks
  FROM idx
)
SELECT upload_id, employee, work_date, daily_total_hours,
       CAST(CASE WHEN ok THEN row_number() OVER (PARTITION BY upload_id, employee, k, breaks, ok ORDER BY work_date)
                 ELSE 0 END AS INT) AS {column}
FROM isl""")


_CAL_INDEX = "CAST(work_date - DATE '1970-01-01' AS BIGINT)"
_BUS_INDEX = ("(5 * floor((CAST(work_date - DATE '1970-01-01' AS BIGINT) + 3) / 7) "
              "+ least(((CAST(work_date - DATE '1970-01-01' AS BIGINT) + 3) % 7 + 7) % 7, 5))")

OVERTIME_STREAK_SQL = _streak_sql("daily_total_hours > 8", _CAL_INDEX, "consecutive_overtime_days")

OVER9_WORKDAY_STREAK_SQL = (
    "SELECT upload_id, employee, work_date, consecutive_over9_workdays FROM ("
    + _streak_sql("isodow(work_date) <= 5 AND daily_total_hours > 9", _BUS_INDEX, "consecutive_over9_workdays")
    + ")")

EXACT8_WORKDAY_STREAK_SQL = (
    "SELECT upload_id, employee, work_date, exact8_workday_streak, exact8_workday_streak > 15 AS suspicious_round_hours "
    "FROM (" + _streak_sql("isodow(work_date) <= 5 AND abs(daily_total_hours - 8) <= 0.01008", _BUS_INDEX,
                           "exact8_workday_streak") + ")")

WEEKEND_FREQUENCY_30D_SQL = _with("""
SELECT a.upload_id, a.employee, a.work_date,
       CAST(COUNT(b.work_date) AS DOUBLE) AS weekend_frequency_30d
FROM daily a LEFT JOIN daily b
  ON a.upload_id = b.upload_id AND a.employee = b.employee AND b.is_weekend
 AND b.work_date BETWEEN a.work_date - INTERVAL 29 DAY AND a.work_date
GROUP BY a.upload_id, a.employee, a.work_date""")

PEER_COMPARISON_SQL = _with("""
, med AS (
  SELECT upload_id, department, median(daily_total_hours) AS med FROM daily GROUP BY ALL
), ranked AS (
  SELECT *, (RANK() OVER w + COUNT(*) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS r,
         COUNT(*) OVER (PARTITION BY upload_id, department) AS n
  FROM daily WINDOW w AS (PARTITION BY upload_id, department ORDER BY daily_total_hours)
)
SELECT upload_id, employee, work_date, department,
       CASE WHEN med = 0 THEN 1.0 ELSE daily_total_hours / med END AS peer_ratio,
       100.0 * r / n AS peer_rank_percentile
FROM ranked JOIN med USING (upload_id, department)""")

ROUND_NUMBER_RATIO_SQL = _with("""
SELECT upload_id, employee, COUNT(*) AS entries,
       AVG(CASE WHEN hours - floor(hours) <= 0.01 THEN 1.0 ELSE 0.0 END) AS round_number_ratio
FROM clean GROUP BY upload_id, employee""")

TASK_RARITY_SQL = _with("""
SELECT upload_id, row_index,
       CASE WHEN task = '' THEN 1.0
            ELSE 1.0 - COUNT(*) OVER (PARTITION BY upload_id, employee, task)
                       / COUNT(*) OVER (PARTITION BY upload_id, employee) END AS task_rarity_score
FROM clean""")

WORKLOAD_FLAGS_SQL = _with("""
SELECT c.upload_id, c.row_index, d.daily_total_hours, c.hours - 8 AS hours_deviation_from_8,
       d.daily_total_hours > 8 AS daily_overtime_flag, d.daily_total_hours > 12 AS extreme_day_flag,
       c.hours > 24 OR d.daily_total_hours > 24 AS impossible_flag,
       isodow(c.work_date) <= 5 AND d.daily_total_hours > 9 AS is_overtime_gt9_workday,
       isodow(c.work_date) <= 5 AND abs(d.daily_total_hours - 8) <= 0.01008 AS is_exact8_workday
FROM clean c JOIN daily d USING (upload_id, employee, work_date)""")

# ---- rules -------------------------------------------------------------------------------

RULE_FLAGS_CTE = """
, emp_ratio AS (
  SELECT upload_id, employee, AVG(CASE WHEN hours - floor(hours) <= 0.01 THEN 1.0 ELSE 0.0 END) AS rr
  FROM clean GROUP BY ALL
), heads AS (
  SELECT upload_id, work_date, COUNT(DISTINCT employee) AS hc FROM clean GROUP BY ALL
), burn AS (
  SELECT upload_id, employee, year_month,
         bool_or(is_weekend) AND MAX(daily_total_hours) > 10 AND SUM(daily_total_hours) > 200 AS burnout
  FROM daily GROUP BY ALL
), weeks AS (
  SELECT upload_id, employee, year, week_number, SUM(daily_total_hours) AS y FROM daily GROUP BY ALL
), trend AS (
  SELECT upload_id, employee,
         CASE WHEN COUNT(*) < 3 THEN 0.0 ELSE regr_slope(y, x) END AS slope
  FROM (SELECT *, CAST(RANK() OVER (PARTITION BY upload_id, employee ORDER BY year, week_number) - 1 AS DOUBLE) AS x
        FROM weeks) GROUP BY ALL
), bus AS (
  SELECT upload_id, employee, work_date, daily_total_hours,
         isodow(work_date) <= 5 AND daily_total_hours > 9 AS ok9,
         isodow(work_date) <= 5 AND abs(daily_total_hours - 8) <= 0.01008 AS ok8,
         BUS_INDEX AS t,
         row_number() OVER (PARTITION BY upload_id, employee ORDER BY work_date) AS rn
  FROM daily
), bus2 AS (
  SELECT *, t - rn AS k,
         SUM(CASE WHEN ok9 THEN 0 ELSE 1 END) OVER (PARTITION BY upload_id, employee ORDER BY work_date
             ROWS UNBOUNDED PRECEDING) AS b9,
         SUM(CASE WHEN ok8 THEN 0 ELSE 1 END) OVER (PARTITION BY upload_id, employee ORDER BY work_date
             ROWS UNBOUNDED PRECEDING) AS b8
  FROM bus
), streaks AS (
  SELECT upload_id, employee, work_date,
         CASE WHEN ok9 THEN row_number() OVER (PARTITION BY upload_id, employee, k, b9, ok9 ORDER BY work_date) ELSE 0 END AS s9,
         CASE WHEN ok8 THEN row_number() OVER (PARTITION BY upload_id, employee, k, b8, ok8 ORDER BY work_date) ELSE 0 END AS s8
  FROM bus2
), flags AS (
  SELECT c.upload_id, c.row_index, c.employee, c.work_date, c.hours, c.task, p.daily_total_hours AS d,
         p.weekly_total_hours AS w, p.monthly_total_hours AS m, p.daily_unique_clients,
         p.is_weekend, b.burnout, t.slope, h.hc, r.rr, s.s8, s.s9, p.year_month,
         COUNT(*) OVER (PARTITION BY c.upload_id, c.employee, c.work_date, c.task, c.hours) AS copies
  FROM clean c
  JOIN periods p USING (upload_id, employee, work_date)
  JOIN burn b ON b.upload_id = c.upload_id AND b.employee = c.employee AND b.year_month = p.year_month
  JOIN trend t ON t.upload_id = c.upload_id AND t.employee = c.employee
  JOIN heads h ON h.upload_id = c.upload_id AND h.work_date = c.work_date
  JOIN emp_ratio r ON r.upload_id = c.upload_id AND r.employee = c.employee
  JOIN streaks s ON s.upload_id = c.upload_id AND s.employee = c.employee AND s.work_date = c.work_date
), fired AS (
  SELECT *, list_filter([
      CASE WHEN hours > 24 THEN 'R01' END, CASE WHEN d > 24 THEN 'R02' END,
      CASE WHEN d > 16 THEN 'R03' END, CASE WHEN d > 12 AND d <= 16 THEN 'R04' END,
      CASE WHEN d > 10 AND d <= 12 THEN 'R05' END, CASE WHEN w > 60 THEN 'R06' END,
      CASE WHEN w > 50 AND w <= 60 THEN 'R07' END, CASE WHEN m > 220 THEN 'R08' END,
      CASE WHEN m > 200 AND m <= 220 THEN 'R09' END, CASE WHEN is_weekend THEN 'R10' END,
      CASE WHEN contains(lower(task), 'holiday') AND d > 8 THEN 'R11' END,
      CASE WHEN s8 > 15 THEN 'R12' END, CASE WHEN hours > 0 AND task = '' THEN 'R13' END,
      CASE WHEN s9 > 5 THEN 'R14' END, CASE WHEN burnout THEN 'R15' END,
      CASE WHEN round(slope, 9) > 2 THEN 'R16' END, CASE WHEN hours > 0 AND hc <= 1 THEN 'R17' END,
      CASE WHEN rr > 0.8 THEN 'R18' END, CASE WHEN hours > 0 AND copies > 1 THEN 'R19' END,
      CASE WHEN daily_unique_clients > 5 THEN 'R20' END], lambda x: x IS NOT NULL) AS rules
  FROM flags
)
""".replace("BUS_INDEX", _BUS_INDEX)

_RANK = ("CAST(coalesce(list_max(list_transform(rules, lambda r: CASE WHEN r IN ('R01','R02','R03','R15') THEN 3 "
         "WHEN r IN ('R04','R06','R08','R11','R14','R17','R19') THEN 2 ELSE 1 END)), 0) AS INT)")
_LEVEL = f"['LOW','MODERATE','HIGH','CRITICAL'][{_RANK} + 1]"


def _family(ids: list[str], select: str) -> str:
    keep = "[" + ",".join(f"'{i}'" for i in ids) + "]"
    return _with(RULE_FLAGS_CTE + f"""
, fam AS (SELECT * REPLACE (list_filter(rules, lambda x: list_contains({keep}, x)) AS rules) FROM fired)
SELECT {select} FROM fam WHERE len(rules) > 0""")


DAILY_HOURS_VIOLATIONS_SQL = _family(
    ["R01", "R02", "R03", "R04", "R05"],
    f"upload_id, row_index, employee, work_date, hours, d AS daily_total_hours, rules, {_LEVEL} AS max_severity")
PERIOD_HOURS_VIOLATIONS_SQL = _family(
    ["R06", "R07", "R08", "R09"],
    "upload_id, row_index, employee, w AS weekly_total_hours, m AS monthly_total_hours, rules")
WEEKEND_AND_HOLIDAY_WORK_SQL = _family(
    ["R10", "R11"], "upload_id, row_index, employee, work_date, task, rules")
MISSING_TASK_ENTRIES_SQL = _family(["R13"], "upload_id, row_index, employee, work_date, hours")
UNIFORM_AND_CHRONIC_STREAKS_SQL = _family(
    ["R12", "R14"],
    "upload_id, row_index, employee, work_date, CAST(s8 AS INT) AS exact8_workday_streak, "
    "CAST(s9 AS INT) AS consecutive_over9_workdays, rules")
BURNOUT_AND_ESCALATION_SQL = _family(
    ["R15", "R16"], "upload_id, row_index, employee, year_month, slope AS weekly_hours_trend, rules")
GHOST_ENTRIES_SQL = _family(["R17"], "upload_id, row_index, employee, work_date, hours")
ROUND_NUMBER_BIAS_SQL = _family(["R18"], "upload_id, row_index, employee, rr AS round_number_ratio")
DUPLICATE_CLAIMS_SQL = _family(["R19"], "upload_id, row_index, employee, work_date, task, hours, copies")
PROJECT_HOPPING_SQL = _family(["R20"], "upload_id, row_index, employee, work_date, daily_unique_clients")

RULES_TRIGGERED_SQL = _with(RULE_FLAGS_CTE + f"""
SELECT upload_id, row_index, rules, {_LEVEL} AS rule_severity, {_RANK} AS rule_rank FROM fired""")

RULE_HIT_COUNTS_SQL = _with(RULE_FLAGS_CTE + """
, ids AS (SELECT unnest(['R01','R02','R03','R04','R05','R06','R07','R08','R09','R10',
                         'R11','R12','R13','R14','R15','R16','R17','R18','R19','R20']) AS rule_id),
grid AS (SELECT DISTINCT upload_id FROM fired),
hits AS (SELECT upload_id, unnest(rules) AS rule_id, hours, employee FROM fired)
SELECT g.upload_id, i.rule_id, COUNT(h.rule_id) AS entries,
       coalesce(CAST(SUM(CAST(h.hours AS DECIMAL(30, 6))) AS DOUBLE), 0.0) AS hours,
       COUNT(DISTINCT h.employee) AS employees
FROM grid g CROSS JOIN ids i
LEFT JOIN hits h ON h.upload_id = g.upload_id AND h.rule_id = i.rule_id
GROUP BY g.upload_id, i.rule_id""")

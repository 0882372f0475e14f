"""The twenty policy rules as column predicates over the entry feature table.

A day, week, month or employee condition marks every entry of that group,
because the group value is carried on each entry.  A null condition is false.
Thresholds are parameters with the policy defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourscope.functions.catalogue import RULE_IDS, RULE_SEVERITY, SEVERITIES, severity_label


@dataclass(frozen=True)
class RuleLimits:
    impossible: float = 24.0
    extreme_day: float = 16.0
    very_long_day: float = 12.0
    overtime_day: float = 10.0
    extreme_week: float = 60.0
    high_week: float = 50.0
    extreme_month: float = 220.0
    high_month: float = 200.0
    holiday_day: float = 8.0
    uniform_streak: int = 15
    chronic_streak: int = 5
    escalation_slope: float = 2.0
    ghost_headcount: int = 1
    round_share: float = 0.80
    hopping_clients: int = 5


def rule_predicates(limits: RuleLimits = RuleLimits()) -> dict[str, Column]:
    h = F.col("hours")
    d = F.col("daily_total_hours")
    w = F.col("weekly_total_hours")
    m = F.col("monthly_total_hours")
    weekend = F.weekday(F.col("work_date")) >= 5
    holiday = F.lower(F.col("task")).contains("holiday")
    return {
        "R01": h > limits.impossible,
        "R02": d > limits.impossible,
        "R03": d > limits.extreme_day,
        "R04": (d > limits.very_long_day) & (d <= limits.extreme_day),
        "R05": (d > limits.overtime_day) & (d <= limits.very_long_day),
        "R06": w > limits.extreme_week,
        "R07": (w > limits.high_week) & (w <= limits.extreme_week),
        "R08": m > limits.extreme_month,
        "R09": (m > limits.high_month) & (m <= limits.extreme_month),
        "R10": weekend,
        "R11": holiday & (d > limits.holiday_day),
        "R12": F.col("exact8_workday_streak") > limits.uniform_streak,
        "R13": (h > 0) & (F.col("task") == ""),
        "R14": F.col("consecutive_over9_workdays") > limits.chronic_streak,
        "R15": F.col("burnout_pattern"),
        "R16": F.round(F.col("weekly_hours_trend"), 9) > limits.escalation_slope,
        "R17": (h > 0) & (F.col("date_headcount") <= limits.ghost_headcount),
        "R18": F.col("round_number_ratio") > limits.round_share,
        "R19": (h > 0) & (F.col("copies") > 1),
        "R20": F.col("daily_unique_clients") > limits.hopping_clients,
    }


def fired_rules(ids: list[str] | None = None, limits: RuleLimits = RuleLimits()) -> Column:
    """Array of fired rule ids in ascending order."""
    preds = rule_predicates(limits)
    ids = ids or RULE_IDS
    return F.filter(F.array(*[F.when(F.coalesce(preds[r], F.lit(False)), F.lit(r)) for r in sorted(ids)]),
                    lambda x: x.isNotNull())


def rule_rank(rules: Column) -> Column:
    """Highest severity rank among fired rules, 0 (LOW) when none."""
    sev = F.create_map(*[x for r in RULE_IDS for x in (F.lit(r), F.lit(SEVERITIES.index(RULE_SEVERITY[r])))])
    return F.coalesce(F.array_max(F.transform(rules, lambda r: F.try_element_at(sev, r))), F.lit(0)).cast("int")


def with_rules(features: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Adds ``rules`` (all fired ids), ``rule_rank`` and ``rule_severity``."""
    out = features.withColumn("rules", fired_rules(limits=limits))
    out = out.withColumn("rule_rank", rule_rank(F.col("rules")))
    return out.withColumn("rule_severity", severity_label(F.col("rule_rank")))


def violations(features: DataFrame, ids: list[str], limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Entries firing at least one of ``ids``, with those ids ascending."""
    out = features.withColumn("rules", fired_rules(ids, limits))
    return out.filter(F.size("rules") > 0)

"""Fixed vocabularies of the audit: severities, rules, labels and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels in ascending order; the rank is the list position.
SEVERITIES = ["LOW", "MODERATE", "HIGH", "CRITICAL"]

# Policy rule ids with their short names and severities.
RULES = [
    ("R01", "impossible_entry", "CRITICAL"),
    ("R02", "impossible_day", "CRITICAL"),
    ("R03", "extreme_day", "CRITICAL"),
    ("R04", "very_long_day", "HIGH"),
    ("R05", "overtime_day", "MODERATE"),
    ("R06", "extreme_week", "HIGH"),
    ("R07", "high_week", "MODERATE"),
    ("R08", "extreme_month", "HIGH"),
    ("R09", "high_month", "MODERATE"),
    ("R10", "weekend_work", "MODERATE"),
    ("R11", "holiday_overtime", "HIGH"),
    ("R12", "suspicious_uniformity", "MODERATE"),
    ("R13", "missing_task", "MODERATE"),
    ("R14", "chronic_overtime", "HIGH"),
    ("R15", "burnout_pattern", "CRITICAL"),
    ("R16", "escalating_hours", "MODERATE"),
    ("R17", "ghost_entry", "HIGH"),
    ("R18", "round_number_bias", "MODERATE"),
    ("R19", "duplicate_entry", "HIGH"),
    ("R20", "project_hopping", "MODERATE"),
]
RULE_IDS = [r[0] for r in RULES]
RULE_SEVERITY = {r[0]: r[2] for r in RULES}

# Reviewer comment texts (tidied, lower-cased) that become training labels.
APPROVED_COMMENTS = ["ok"]
FLAGGED_COMMENTS = ["hours look large", "check", "exess hours", "kinda ok"]

# Ensemble weights with and without a reviewer model, in the order
# forest, neighbour density (LOF), density noise (DBSCAN), z-score, reviewer.
WEIGHTS_WITH_REVIEWER = {"isolation_forest": 0.20, "lof": 0.15, "dbscan": 0.10,
                         "zscore": 0.25, "reviewer": 0.30}
WEIGHTS_WITHOUT_REVIEWER = {"isolation_forest": 0.275, "lof": 0.225, "dbscan": 0.175,
                            "zscore": 0.325, "reviewer": 0.0}

# Confidence wording by number of agreeing detectors (0 to 5).
CONFIDENCE_WORDS = ["None", "Low", "Low", "Moderate", "High", "Very High"]

# Composite score bands of the summary histogram, with inclusive upper edges.
SCORE_BANDS = [(1, "[0, 45]", 0.0, 45.0), (2, "(45, 65]", 45.0, 65.0),
               (3, "(65, 85]", 65.0, 85.0), (4, "(85, 100]", 85.0, 100.0)]


def severity_rank(c) -> Column:
    """0 to 3 for LOW to CRITICAL, null for any other text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(
        F.create_map(*[x for i, s in enumerate(SEVERITIES) for x in (F.lit(s), F.lit(i))]), col)


def severity_label(rank) -> Column:
    col = F.col(rank) if isinstance(rank, str) else rank
    return F.get(F.array(*[F.lit(s) for s in SEVERITIES]), col)


def score_rank(score) -> Column:
    """Severity band of a composite score; boundaries take the higher band."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= 85, 3).when(s >= 65, 2).when(s >= 45, 1).otherwise(0)).cast("int")


def rule_severity_map() -> Column:
    return F.create_map(*[x for rid, _, sev in RULES for x in (F.lit(rid), F.lit(SEVERITIES.index(sev)))])


def max_rule_rank(rules) -> Column:
    """Highest severity rank among an array of rule ids (0 when none); unknown ids ignored."""
    arr = F.col(rules) if isinstance(rules, str) else rules
    ranks = F.transform(arr, lambda r: F.coalesce(F.try_element_at(rule_severity_map(), r), F.lit(0)))
    return F.coalesce(F.array_max(ranks), F.lit(0)).cast("int")

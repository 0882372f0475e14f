"""Column expressions for tidying text, hours and dates.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy(c) -> Column:
    """Null to '', every run of white space (Unicode aware) to one space, trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"(?U)\s+", " "))


def is_blank(c) -> Column:
    return tidy(c) == F.lit("")


def coerce_hours(c) -> Column:
    """Null, NaN, infinite and negative hours become 0; the row is kept."""
    h = col_of(c).cast("double")
    bad = (h.isNull() | F.isnan(h) | (h == F.lit(float("inf"))) | (h == F.lit(float("-inf")))
           | (h < F.lit(0.0)))
    return F.when(bad, F.lit(0.0)).otherwise(h)


def month_start(c) -> Column:
    """First day of the month named by text such as 'March 2024', 'Mar 2024',
    'Mar-2024' or '2024-3' (case ignored), else null.  ``c`` must be tidied."""
    text = F.lower(col_of(c))
    named = r"^([a-z]+)([ -])([0-9]{4})$"
    iso = r"^([0-9]{4})-([0-9]{1,2})$"
    full = F.create_map(*[x for i, n in enumerate(MONTH_NAMES) for x in (F.lit(n), F.lit(i + 1))])
    abbr = F.create_map(*[x for i, n in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(n), F.lit(i + 1))])
    name = F.regexp_extract(text, named, 1)
    sep = F.regexp_extract(text, named, 2)
    by_name = F.coalesce(F.when(sep == " ", F.try_element_at(full, name)), F.try_element_at(abbr, name))
    is_iso = text.rlike(iso)
    year = F.when(is_iso, F.regexp_extract(text, iso, 1)).otherwise(F.regexp_extract(text, named, 3))
    month = F.when(is_iso, F.regexp_extract(text, iso, 2).cast("int")).otherwise(by_name)
    y = F.when(year != "", year.cast("int"))
    ok = y.isNotNull() & (y >= 1) & month.isNotNull() & month.between(1, 12)
    return F.when(ok, F.make_date(y, month, F.lit(1)))


def contains_ci(c, needle: str) -> Column:
    return F.lower(col_of(c)).contains(needle.lower())


def exact_hours_sum(c) -> Column:
    """Sum hours without binary rounding drift.

    Two-decimal values such as 0.1 are not exact doubles, so a double sum can
    tip a total over a strict threshold.  Summing as decimal keeps the result
    exact; values too large for the decimal fall back to a double sum.
    """
    h = col_of(c)
    dec = F.sum(F.try_cast(h, "decimal(30,6)") if hasattr(F, "try_cast") else h.try_cast("decimal(30,6)"))
    huge = F.max(F.abs(h)) >= F.lit(1e20)
    return F.when(huge, F.sum(h)).otherwise(dec.cast("double"))


def fixed(c, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, half-even, no grouping commas."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", col_of(c).cast("double"), F.lit(pattern))


def round_half_even(c, digits: int) -> Column:
    return F.bround(col_of(c).cast("double"), digits)

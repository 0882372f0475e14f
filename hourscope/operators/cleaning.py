"""Cleaning of template-feed lines into audit-ready entries.

Order of the steps matters: tidy text and hours, then drop total lines, then
lines with a blank employee, then lines with neither a date nor a readable
month.  Dropped lines are kept with their reason in a side table.

Lines delivered twice repeat whole under the same ``(upload_id, row_index)``,
so they are removed with one aggregate on that key.  Lines are dealt out in
blocks of neighbours, which look alike and take less room in the shuffle.  It is
spread evenly even when one upload or one employee holds a large share of the
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourscope.functions.text import coerce_hours, month_start, tidy
from hourscope.session import cut_lineage
from hourscope.sources.store import write_partitioned

TEXT_FIELDS = ["department", "employee", "month", "client", "product", "task", "notes",
               "reviewer_comment"]

#: Neighbouring lines of an upload that are shuffled together.
BLOCK_LINES = 1024

ENTRY_COLUMNS = ["upload_id", "row_index", "department", "employee", "month", "work_date",
                 "client", "product", "task", "notes", "hours", "reviewer_comment"]


def tidy_lines(raw: DataFrame) -> DataFrame:
    """Tidy every text field, coerce hours and drop copies of lines.

    Adds ``hours_raw`` (the stored value), ``month_date`` (the month text read
    as its first day) and ``drop_reason`` (null for kept lines).
    """
    # Files read from sheets may also mark a total line in their date column.
    date_total = F.col("date_total") if "date_total" in raw.columns else F.lit(False)
    tidied = raw.select(
        "upload_id", "row_index", "work_date", date_total.alias("date_total"),
        *[tidy(c).alias(c) for c in TEXT_FIELDS],
        coerce_hours("hours").alias("hours"),
        F.col("hours").alias("hours_raw"),
    )
    lower = {c: F.lower(F.col(c)) for c in ("month", "client", "product", "task", "notes")}
    is_total = (F.col("date_total") | (lower["month"] == "total") | (lower["client"] == "total")
                | (lower["client"].contains("total") & lower["product"].contains("total")
                   & lower["task"].contains("total") & lower["notes"].contains("total")))
    tidied = tidied.withColumn("month_date", F.when(F.col("work_date").isNull(), month_start("month")))
    reason = (F.when(is_total, F.lit("total"))
              .when(F.col("employee") == "", F.lit("blank_employee"))
              .when(F.col("work_date").isNull() & F.col("month_date").isNull(), F.lit("no_date")))
    # Copies go last, so that only the columns that a job reads are shuffled.
    blocks = tidied.withColumn("drop_reason", reason).withColumn("_block", F.floor(F.col("row_index") / BLOCK_LINES))
    return (blocks.repartition("upload_id", "_block").dropDuplicates(["upload_id", "_block", "row_index"])
            .drop("_block"))


def clean_from_tidied(tidied: DataFrame) -> DataFrame:
    kept = tidied.filter(F.col("drop_reason").isNull())
    work_date = F.coalesce(F.col("work_date"), F.col("month_date"))
    return kept.select(
        "upload_id", "row_index",
        F.when(F.col("department") == "", F.lit("Unknown")).otherwise(F.col("department")).alias("department"),
        "employee",
        F.when(F.col("month") == "", F.date_format(work_date, "MMMM yyyy")).otherwise(F.col("month")).alias("month"),
        work_date.alias("work_date"),
        "client", "product", "task", "notes", "hours", "reviewer_comment",
    )


def clean_entries(raw: DataFrame) -> DataFrame:
    """Audit-ready entries, one row per kept ``(upload_id, row_index)``."""
    return clean_from_tidied(tidy_lines(raw))


def quarantine(raw: DataFrame) -> DataFrame:
    """Dropped lines with the first test each failed."""
    return quarantined(tidy_lines(raw))


def quarantined(tidied: DataFrame) -> DataFrame:
    return (tidied.filter(F.col("drop_reason").isNotNull())
            .select("upload_id", "row_index", F.col("drop_reason").alias("reason"),
                    "employee", "client", "month", F.col("hours_raw").alias("hours")))


def write_clean_entries(raw: DataFrame, entries_path: str, quarantine_path: str) -> None:
    """Write clean entries partitioned by upload, and the dropped lines beside them.

    Only the uploads present in this run are replaced, so reprocessing an
    upload is idempotent.  Both tables come from one pass over the lines.
    """
    tidied = cut_lineage(tidy_lines(raw))
    write_partitioned(clean_from_tidied(tidied).select(*ENTRY_COLUMNS), entries_path)
    write_partitioned(quarantined(tidied), quarantine_path)

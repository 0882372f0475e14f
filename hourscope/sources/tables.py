"""Readers for the audit's input tables.

Every table is a Parquet folder or file named after the table inside a data
folder.  Readers return lazy DataFrames so that column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourscope.session import compile_small_methods

TIMESHEET_ENTRIES = "timesheet_entries"
SHEET_ROWS = "sheet_rows"
UPLOAD_EVENTS = "upload_events"
UNLABELLED_ROWS = "unlabelled_rows"
STORED_FINDINGS = "stored_findings"
STORED_SUMMARIES = "stored_summaries"


def table_path(data_dir: str, name: str) -> str:
    for candidate in (os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)):
        if os.path.exists(candidate) or "://" in data_dir:
            return candidate
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    compile_small_methods(spark)
    return spark.read.parquet(table_path(data_dir, name))


def timesheet_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TIMESHEET_ENTRIES)


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHEET_ROWS)


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UNLABELLED_ROWS)


def upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_EVENTS)


def stored_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_FINDINGS)


def stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_SUMMARIES)

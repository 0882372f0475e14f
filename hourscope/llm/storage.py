"""Intermediate tables on the cluster's shared storage.

A stage that is read more than once is written as Parquet below the folder
that ``spark.checkpoint.dir`` names.  Every executor can read it, so losing an
executor costs no more than its running tasks, and its size on disk lets Spark
choose between broadcasting and shuffling it.  The folders are removed when
the Spark application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourscope.session import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

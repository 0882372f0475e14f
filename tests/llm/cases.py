"""Small tables for the tests of the text operators; all texts are made up."""

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("n_lines", T.StringType())])


def documents(spark, texts, ids=None):
    """Documents with ids from 0 and a further column whose name an operator also uses."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "own") for i, t in zip(ids, texts)], DOCUMENTS)

"""Restartable streaming audit and the saved reviewer model."""

import os

from pyspark.sql import functions as F

from hourscope.plans import detection


def test_saved_reviewer_model_is_reused(spark, odd_dir, workdir):
    one = detection.reviewer_model_reuse(spark, odd_dir, workdir)
    two = detection.reviewer_model_reuse(spark, odd_dir, workdir)
    a = {(r.upload_id, r.row_index): r.reviewer_proba for r in one.collect()}
    b = {(r.upload_id, r.row_index): r.reviewer_proba for r in two.collect()}
    assert a == b
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert one.select(F.countDistinct("model_upload_id")).first()[0] <= 1

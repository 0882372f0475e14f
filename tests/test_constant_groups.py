"""Groups whose values are all equal have no deviation, however their sums are rounded."""

from pyspark.sql import functions as F

from hourscope.operators.detectors import standard_scale
from hourscope.operators.zscores import with_entry_zscore


def test_constant_hours_have_no_deviation(spark):
    rows = spark.range(3000).select(F.lit(1).alias("upload_id"), F.concat(F.lit("e"), F.col("id") % 7).alias("employee"),
                                    F.lit("d").alias("department"), F.lit(7.6).alias("hours")).repartition(13)
    found = with_entry_zscore(rows).agg(F.count("emp_std_entry_hours"), F.count("dept_std_entry_hours"), F.max(F.abs("entry_z_score"))).first()
    assert tuple(found) == (0, 0, 0.0)
    assert standard_scale(rows, ["hours"]).agg(F.max(F.abs("hours_scaled"))).first()[0] < 1e-9

"""Stored stages and shuffles hold no more than later steps read."""

import os
import re
import time

from pyspark.sql import functions as F

from hourscope.operators import cleaning
from hourscope.operators.daily import daily_rollup
from hourscope.operators.entry_stats import CLAIM, claim_counts, with_claim_counts
from hourscope.plans import detection
from hourscope.plans.features import entry_features
from hourscope.session import cut_lineage, settled


def lines(spark):
    """Made-up timesheet lines; the first is delivered twice."""
    row = "'Design' department, 'Ann' employee, 'March 2024' month, DATE'2024-03-04' work_date, 'Acme' client, 'Web' product, 'Draft' task"
    return spark.sql(f"SELECT 1L upload_id, id % 3 row_index, {row}, 'a long note' notes, 8.0D hours, 'ok' reviewer_comment FROM range(4)")


def test_stored_stage_is_compressed(spark):
    rows = 50_000
    stage = cut_lineage(spark.range(rows).select("id", F.lit("the same words in every row").alias("text")))
    size = sum(os.path.getsize(re.sub("^file:/+", "/", path)) for path in stage.inputFiles())
    assert stage.count() == rows and 0 < size < rows * 20


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_stored_stage_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    stage = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # removed in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and stage.count() == 7


def test_settled_result_outlives_the_stages_before_it(spark):
    made = []

    def build():
        made.append(cut_lineage(spark.range(5)))
        inner = settled(lambda: made[0].withColumn("twice", F.col("id") * 2))
        made.append(inner)
        return inner.where("id > 2")

    outside = cut_lineage(spark.range(3))
    result = settled(build)
    folders = [os.path.dirname(re.sub("^file:/+", "/", stage.inputFiles()[0])) for stage in (*made, result, outside)]
    assert [os.path.exists(folder) for folder in folders] == [False, False, True, True]
    assert sorted(map(tuple, result.collect())) == [(3, 6), (4, 8)] and outside.count() == 3


def test_features_keep_only_the_stages_that_they_read(spark):
    shared = spark.conf.get("spark.checkpoint.dir")
    stages = lambda: {name for _, folders, _ in os.walk(shared) for name in folders if name.startswith("stage-")}
    before = stages()
    features = entry_features(cleaning.clean_entries(lines(spark)))
    read = {os.path.basename(os.path.dirname(path)) for path in features.inputFiles()}
    assert stages() - before == read and len(read) == 2 and features.count() == 3


def test_unread_notes_are_not_shuffled(spark):
    hours = cleaning.clean_entries(lines(spark)).select("upload_id", "row_index", "hours")
    plan = hours._jdf.queryExecution().optimizedPlan().toString()
    assert "first(notes" not in plan and "first(reviewer_comment" not in plan
    assert sorted(map(tuple, hours.collect())) == [(1, 0, 8.0), (1, 1, 8.0), (1, 2, 8.0)]


def plan_of(df):
    """The physical plan as text; what runs last comes first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_lines_are_dropped_after_one_shuffle_of_blocks(spark):
    plan = plan_of(cleaning.clean_entries(cut_lineage(lines(spark))))
    assert plan.count("Exchange") == 1 and plan.index("partial_first") < plan.index("Exchange")


def test_days_are_added_up_after_the_shuffle(spark):
    plan = plan_of(daily_rollup(cut_lineage(cleaning.clean_entries(lines(spark)))))
    assert plan.count("Exchange") == 1 and plan.index("partial_collect_set") < plan.index("Exchange")


def test_claims_are_counted_beside_their_entries_in_one_shuffle(spark):
    entries = cut_lineage(cleaning.clean_entries(lines(spark)).withColumn("hours", F.when(F.col("row_index") == 2, 4.0).otherwise(F.col("hours"))))
    counted = with_claim_counts(entries)
    assert plan_of(counted).count("Exchange") == 1
    assert sorted((r.row_index, r.copies, r.task_entries) for r in counted.collect()) == [(0, 2, 3), (1, 2, 3), (2, 1, 3)]
    joined = entries.join(claim_counts(entries), CLAIM).select("row_index", "copies", "task_entries")
    assert sorted(map(tuple, joined.collect())) == [(0, 2, 3), (1, 2, 3), (2, 1, 3)]


def test_scaling_and_encoding_read_stored_entries(spark, workdir):
    lines(spark).write.parquet(f"{workdir}/timesheet_entries.parquet")
    for job in (detection.standard_scale, detection.target_encode):
        out = job(spark, workdir)
        assert out.count() == 3 and not any("timesheet_entries" in path for path in out.inputFiles())


def test_clean_and_dropped_lines_are_written(spark, workdir):
    raw = lines(spark).withColumn("employee", F.when(F.col("row_index") != 2, F.col("employee")))
    cleaning.write_clean_entries(raw, f"{workdir}/entries", f"{workdir}/dropped")
    assert spark.read.parquet(f"{workdir}/entries").count() == 2
    assert [r.reason for r in spark.read.parquet(f"{workdir}/dropped").collect()] == ["blank_employee"]

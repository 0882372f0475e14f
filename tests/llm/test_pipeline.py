"""The whole pipeline on a small table that is made up for the test."""

import os
import random

import corpus_pipeline


def test_all_stages_drop_what_they_should_and_keep_the_rest(spark, workdir):
    choose = random.Random(11)
    words = ["".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=choose.randrange(2, 9))) for _ in range(800)] + ["the", "and", "of", "to"] * 60
    sentence = lambda: " ".join(choose.choices(words, k=12)).capitalize() + "."
    texts = {i: "\n".join(sentence() for _ in range(8)) for i in range(40)}
    license_line = "All rights to this text are reserved by its many owners."
    for i in range(10, 16):
        texts[i] += "\n" + license_line
    passage = " ".join(choose.choices(words, k=30))
    texts.update({50: texts[0], 51: texts[0], 52: texts[1] + " more", 60: texts[2] + "\n" + passage + "\n" + sentence(), 70: None, 71: ""})
    spark.createDataFrame([(i, t, "en", "web", 1) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars int") \
        .repartition(3).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(workdir, "labels.parquet"))
    rows = corpus_pipeline.run(spark, workdir).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & {0, 50, 51}) == 1 and len(kept & {1, 52}) == 1
    assert 60 not in kept and set(range(2, 40)) <= kept
    filled = {}
    for r in rows:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048

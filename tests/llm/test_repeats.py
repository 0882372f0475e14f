import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cases import documents
from hourscope.llm import repeats, words
from hourscope.llm.repeats import drop_repeated_passages


def plain(texts, run):
    """Every run of every text counted."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k:k + run]) for w in split for k in range(len(w) - run + 1))
    out = {}
    for i, w in enumerate(split):
        gone = {j for k in range(len(w) - run + 1) if seen[tuple(w[k:k + run])] > 1 for j in range(k, k + run)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("run", [35, 5])
def test_passages_equal_a_count_of_all_runs(spark, run, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", 50)
    rng = random.Random(run)
    some = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    passages = [some(n) for n in (run - 1, run, run + 1, 3 * run)]
    texts = [None, "", " \t\n", "a " * (run + 20), "b " * run, "B " * run, "É x y " * run, "one two"]
    for _ in range(300):
        texts.append("\n".join([some(rng.randrange(60)), rng.choice([*passages, "", ""]), some(rng.randrange(20)), rng.choice(["", "", passages[2]]), some(3)]))
    texts += [texts[40], texts[40], texts[41] + " end"]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(documents(spark, texts).repartition(7), run).collect()}
    assert got == plain(texts, run)


def test_a_common_phrase_in_new_surroundings_is_split_into_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", 500)
    rng = random.Random(1)
    some = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    phrases = [some(8) for _ in range(10)]
    texts = [" ".join(f"{some(30)} {phrase}" for phrase in phrases) for _ in range(400)]
    named = documents(spark, texts).selectExpr("doc_id AS id", "text")
    groups = [r.n for r in repeats.grouped_suffixes(named, 35).groupBy("prefix").agg(F.sum(F.length("known")).alias("n")).collect()]
    assert sum(groups) > 5000 and max(groups) < 1000


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = drop_repeated_passages(documents(spark, [text, text, text], [None, 1, None])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("1", 0), ("None", 0), ("None", 0)]
    rows = drop_repeated_passages(documents(spark, [text, text], [1, 1])).collect()
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == [(50, 50, "")] * 2
    assert drop_repeated_passages(documents(spark, [])).count() == 0


def test_word_hashes_depend_on_the_words_alone(monkeypatch):
    texts = ["a bb  ccc", None, "", "\tbb", "ccc a", "x" * 300 + " é", "É A", " "]
    whole, first = words.word_hashes(pa.array(texts))
    monkeypatch.setattr(words, "PIECE_BYTES", 3)
    pieces, again = words.word_hashes(pa.array(["junk", *texts]).slice(1))
    assert (whole == pieces).all() and (first == again).all()
    names = [w for t in texts for w in (t or "").split()]
    assert len(names) == len(whole) == first[-1] and len(set(names)) == len(set(whole.tolist()))
    folded, _ = words.word_hashes(pa.array(["A É bB", "a é BB"]), fold_case=True)
    assert (folded[[0, 2]] == folded[[3, 5]]).all() and folded[1] != folded[4]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 8, 35])
def test_gram_hashes_are_equal_for_equal_runs_only(size):
    values = np.random.default_rng(0).integers(1, 4, 2000).astype(np.uint64) * np.uint64(0x1234567)
    hashes = words.gram_hashes(values, size)
    runs = [tuple(values[k:k + size]) for k in range(len(values) - size + 1)]
    assert len(hashes) == len(runs) and len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))

import random
import re

from cases import documents
from hourscope.llm.decontaminate import contamination, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, run=10):
    """Every run of every item looked for at every position."""
    out = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            n = min(run, len(v))
            parts = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in parts:
                    hit.update(range(k, k + n))
                    found.add(str(name))
        out[i] = (len(w), len(hit), sorted(found))
    return out


def test_hits_equal_a_search_at_every_position(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["alpha", "Beta", "gamma", "délta", "5"]) for _ in range(n))
    items = [(i, some(rng.choice([12, 15, 30]))) for i in range(12)] + [(20, "Only four words, here"), (21, None), (22, ""), (23, "ÉÉ"), (24, some(10)), (24, some(10))]
    texts = [None, "", "one two", "x only FOUR words here. y", "ÉÉ éé", "only four words"]
    for _ in range(60):
        text = some(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            v = rng.choice(items[:12])[1].split()
            at = rng.randrange(len(v))
            text += " ; ".join([" zz", " - ".join(v[at:at + rng.randrange(8, 14)]), some(3)])
        texts.append(text)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents(spark, texts), bench).collect()}
    assert got == plain(texts, items)
    kept = drop_contaminated(documents(spark, texts), bench)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r[1]} and kept.columns == ["doc_id", "text", "n_lines"]


def test_hit_documents_without_an_id_are_dropped(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(documents(spark, [f"so {passage} on", "clean", None, f"and {passage}", "fine"], [None, None, None, 1, 2]), bench)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (None, None), (2, "fine")}


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(documents(spark, ["a b"]), bench).collect()] == [(0, 2, 0, [])]
    assert contamination(documents(spark, []), bench).count() == 0

import random
import re

import numpy as np
import pytest

from cases import documents
from hourscope.llm import jaccard
from hourscope.llm.components import components
from hourscope.llm.jaccard import Links, SignatureTree, keep_one_of_each_group, similar_groups


def plain(texts, shingle, percent):
    """Every pair of sets compared."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set())
    links = Links(len(texts))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links.link(i, j)
    return {i: (len(s), links.root(i)) for i, s in enumerate(sets)}


def made_up_texts(rng, count):
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = some(60), [None, "", " ", "one", "ONE", "one two three", "One two  three", "a b c d", "É b c d", "é b c d"]
    bases = [some(rng.randrange(5, 300)) + rng.choice([[], passage]) for _ in range(12)]
    while len(texts) < count:
        words = list(rng.choice(bases) if rng.random() < 0.7 else some(rng.randrange(1, 200)) + rng.choice([[], passage]))
        for _ in range(rng.choice([0, 0, 1, 2, 5, 9])):
            words[rng.randrange(len(words))] = rng.choice(["new", "w1", "w2"])
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("shingle, percent, page", [(4, 85, 10_000_000), (5, 80, 3000)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, shingle, percent, page):
    monkeypatch.setattr(jaccard, "PAGE_SHINGLES", page)
    texts = made_up_texts(random.Random(shingle), 600)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts), shingle, percent).collect()}
    assert got == plain(texts, shingle, percent)


def test_odd_rows(spark):
    rows = similar_groups(documents(spark, ["a b"] * 4, [None, 7, 7, 5])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == [("5", 5), ("7", 5), ("7", 5), ("None", None)]
    kept = keep_one_of_each_group(documents(spark, ["a b"] * 4 + [None], [None, 7, 7, 5, 8]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["5", "8", "None"] and kept.columns == ["doc_id", "text", "n_lines"]
    assert similar_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_signature_tree_links_what_all_pairs_link(seed):
    rng = np.random.default_rng(seed)
    bases = [np.unique(rng.integers(0, 2**40, rng.integers(5, 400), dtype=np.uint64)) for _ in range(6)]
    sets = []
    for _ in range(300):
        base = bases[rng.integers(6)]
        sets.append(np.unique(np.concatenate([base[rng.random(len(base)) > rng.choice([0, 0.03, 0.1])], rng.integers(0, 2**40, rng.integers(1, 9), dtype=np.uint64)])))
    tree, pairs = Links(300), Links(300)
    SignatureTree(sets, 85, tree).join()
    for i in range(300):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                pairs.link(i, j)
    assert [tree.root(i) for i in range(300)] == [pairs.root(i) for i in range(300)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 300: 300, 301: 300}

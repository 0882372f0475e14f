import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourscope.llm import phrases
from hourscope.llm.phrases import PhraseTrie, collocations


def plainly(rows, least, covered, top):
    """All phrases by counting every run of words, with integers of any size."""
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= covered * a for q, b in candidates.items()):
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    choose = random.Random(5)
    words = ["Ab", "ab", "c", "été", "漢", "d-e", "Zz", "x\x1cy", "\xa0"]
    gaps = [" ", "  ", "\t", ". ", ",", "\n", "\x0b", "; "]
    texts = ["".join(choose.choice(words) + choose.choices(gaps, [9, 1, 1, 1, 1, 1, 1, 1])[0] for _ in range(choose.randrange(60)))
             for _ in range(300)]
    rows = [(choose.choice(["en", "fr", None]), text) for text in texts]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("en", "one long text " * 20_000), ("de", "rare words only")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    for least, covered, top in ((3, 50, 40), (2, 30, 2000)):
        got = sorted(map(tuple, collocations(table, least, covered, top).collect()))
        assert got == plainly(rows, least, covered, top)
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("words", [2, 50, 3000])
def test_a_full_trie_spills_whole_subtrees_and_loses_no_count(monkeypatch, words):
    monkeypatch.setattr(phrases, "LEAF_PHRASES", 20)
    values = np.random.default_rng(words)
    trie, want, got = PhraseTrie(), Counter(), Counter()
    for _ in range(30):
        parts = values.integers(1, words + 1, (3, 200))
        paths, counts = np.unique(parts[0] << 42 | parts[1] << 21 | parts[2], return_counts=True)
        want.update(dict(zip(paths.tolist(), counts.tolist())))
        trie.add(paths, counts)
        assert trie.size == sum(map(len, trie.leaves)) and max(map(len, trie.leaves)) <= 20
        for keep in [300] * (trie.size > 600):
            for run, totals in trie.spill(keep):
                assert (np.diff(run) > 0).all()
                for path, count in zip(run.tolist(), totals.tolist()):
                    got[path] += count
            assert trie.size <= keep
    for run, totals in trie.spill(0):
        for path, count in zip(run.tolist(), totals.tolist()):
            got[path] += count
    assert got == want and trie.size == 0

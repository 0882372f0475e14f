import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cases import documents
from hourscope.llm.windows import choose_cuts, pack_in_order

TEXTS = [None, "", "One sentence. Another one!\nA line", "Same text. " * 40, "Same text. " * 40, "=" * 3000,
         "no stop at all " * 400, "漢字。かな！ " * 60, "a<|endoftext|>b", "1.5 and 2.5? yes"]


def padded(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def test_windows_hold_every_token_once_and_in_order(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    ids = [*range(len(TEXTS) - 1), None]
    rows = pack_in_order(documents(spark, TEXTS, ids).coalesce(1), tokenizer_file, capacity=256, with_ids=True).collect()
    windows, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        windows[r.sequence_id].append(r)
        by_doc[r.doc_id].append(r)
    order = []
    for number in sorted(windows):
        end = 0
        for r in sorted(windows[number], key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
            order.append(r.doc_id)
        assert end <= 256
    assert [d for i, d in enumerate(order) if not i or order[i - 1] != d] == ids
    for i, text in zip(ids, TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [t for r in pieces for t in r.ids] == want and {r.doc_tokens for r in pieces} == {len(want)}
    assert pack_in_order(documents(spark, []), tokenizer_file).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_cuts_cost_as_little_as_any(seed):
    random = np.random.default_rng(seed)
    capacity = int(random.choice([16, 21, 32]))
    places = np.concatenate([[0], np.cumsum(random.integers(1, 12, 60))])
    costs = random.choice([0, 3, 9], len(places))
    best = [0] + [None] * (len(places) - 1)
    for j in range(1, len(places)):
        best[j] = costs[j] + min(best[i] + padded(places[j] - places[i], capacity)
                                 for i in range(j) if places[j] - places[i] <= capacity)
    cuts = choose_cuts(places, costs, capacity)
    price = dict(zip(places.tolist(), costs.tolist()))
    assert sum(padded(b - a, capacity) + price[b] for a, b in zip(cuts.tolist(), cuts.tolist()[1:])) == best[-1]
    assert cuts[0] == 0 and cuts[-1] == places[-1]

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cases import documents
from hourscope.llm.alignment import align_tokens, overlaps, split_path
from hourscope.llm.tokens import byte_symbols

TEXTS = [None, "", " ", "one two", "one two", "don't  stop\n\n now", "été à la plage ½ ² ٣", "漢字 ՘ text", "a<|endoftext|>b </s> <0x41>",
         "=" * 3000, "word tokenization " * 3000, "🙂🙂 ok", "a ▁ b", "tabs\t\tand\r\nlines", "x\x00y"]


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spans(ids, size):
    ends = np.cumsum([size(i) for i in ids])
    return list(zip([0, *ends], ends))


def plainly(texts, a_file, b_file):
    """All results by comparing every token with every other."""
    library, pieces = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    library.encode_special_tokens = True
    to_byte = {c: b for b, c in enumerate(byte_symbols())}
    a_bytes = lambda i: bytes(to_byte[c] for c in library.id_to_token(i))
    b_bytes = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if text and not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + text).encode():
            a = b = []
        in_a, in_b = spans(a, lambda i: len(a_bytes(i))), spans(b, lambda i: len(b_bytes(i)))
        starts = defaultdict(list)
        links = []
        j = 0
        for i, (s, e) in enumerate(in_a):
            while j < len(b) and in_b[j][1] <= s:
                j += 1
            k = j
            while k < len(b) and in_b[k][0] < e:
                links.append((a[i], b[k]))
                k += 1
        common = sorted({e for _, e in in_a} & {e for _, e in in_b})
        groups = [(s, e) for s, e in zip([0, *common], common)]
        listed = ";".join(",".join(str(i) for i, (s, e) in zip(a, in_a) if g <= s and e <= h) + "|" +
                          ",".join(str(i) for i, (s, e) in zip(b, in_b) if g <= s and e <= h) for g, h in groups) if len(a) < 4000 else None
        docs.append((len(a), len(b), len(groups), links, listed))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[l] == best[l[1]] for l in links), sum(counts[l] for l in links), listed)
            for n_a, n_b, n_groups, links, listed in docs]


def test_overlaps_and_groups_equal_a_plain_comparison(spark, tokenizer_file, piece_file):
    ids = [*range(len(TEXTS) - 1), None]
    got = {r.doc_id: r for r in align_tokens(documents(spark, TEXTS, ids), tokenizer_file, piece_file).collect()}
    assert len(got) == len(TEXTS)
    for i, want in zip(ids, plainly(TEXTS, tokenizer_file, piece_file)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == want[:6]
        if want[6] is not None:
            assert r.groups == (hashlib.sha256(want[6].encode()).hexdigest() if want[6] else "")
    assert align_tokens(documents(spark, []), tokenizer_file, piece_file).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 1000])
def test_pieces_of_the_merge_are_even_and_lose_no_pair(steps):
    random = np.random.default_rng(steps)
    a, b = (np.append(np.sort(random.choice(np.arange(1, 200), 60, replace=False)), 200) for _ in range(2))
    i, j = split_path(a, b, steps)
    assert (np.diff(i) >= 0).all() and (np.diff(j) >= 0).all() and (np.diff(i + j) <= steps + 1).all()
    want = {(x, y) for x, (s, e) in enumerate(zip([0, *a], a)) for y, (t, f) in enumerate(zip([0, *b], b)) if s < f and t < e}
    from_a, from_b, common = overlaps(a, b, steps)
    assert sorted(zip(from_a.tolist(), from_b.tolist())) == sorted(want)
    assert common.tolist() == sorted(set(a.tolist()) & set(b.tolist()))

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cases import documents
from hourscope.llm.packing import fill_sequences, pack_documents
from hourscope.llm.tokens import MergeCounter, count_tokens

TEXTS = [None, "", " ", "one two", "one two", "don't  stop\n\n now", "été à la plage ½ ² ٣", "漢字 ՘ text", "a<|endoftext|>b",
         "=" * 3000, "word " * 5000, "🙂🙂 ok", " x y", "tabs\t\tand\r\nlines"]


def test_counts_equal_the_tokenizer(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    got = {r.doc_id: r for r in count_tokens(documents(spark, TEXTS), tokenizer_file).collect()}
    for i, text in enumerate(TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((text or "").encode()), want > 1024)
    assert count_tokens(documents(spark, []), tokenizer_file).count() == 0


def test_a_very_long_word_is_merged_in_reasonable_time(tokenizer_file):
    word = "ab" * 50_000
    assert MergeCounter(tokenizer_file).count(word) == len(Tokenizer.from_file(tokenizer_file).encode(word, add_special_tokens=False).ids)


def test_packing_keeps_every_token_and_leaves_no_gap(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    ids = [*range(len(TEXTS) - 1), None]
    rows = pack_documents(documents(spark, TEXTS, ids), tokenizer_file, capacity=512, with_ids=True).collect()
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    for i, text in zip(ids, TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        whole = [t for r in pieces for t in r.ids]
        assert whole == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 512 for r in pieces[1:])
    assert pack_documents(documents(spark, []), tokenizer_file).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_sequences_are_nearly_as_few_as_possible(seed):
    random = np.random.default_rng(seed)
    lengths = np.minimum(2048, random.lognormal(6, 1, 5000).astype(np.int64) + 1)
    sequence, offset = fill_sequences(lengths, 2048)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 2048 and (offset + lengths <= 2048).all()
    assert len(filled) <= math.ceil(lengths.sum() / 2048 * 1.002) + 1


def test_two_documents_replace_a_smaller_one():
    sequence, _ = fill_sequences(np.array([6, 3, 2, 2]), 10)
    assert sorted(np.bincount(sequence, [6, 3, 2, 2]).tolist()) == [3, 10]

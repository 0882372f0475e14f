"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers see the same bytes, so their tokens are two ways of cutting one
line, and each is known by the offsets at which its tokens end.  Merging the
two sorted lists of ends gives every pair of tokens that overlap; where both
end at once, a group of tokens closes that covers the same bytes on both sides.

The merge is split by its path: a binary search along evenly spaced diagonals
finds how far each list has been read after a given number of steps, so the
pieces hold equal work however long a text is.  A group that spans pieces stays
open until its common end appears.

How often two ids overlap is counted over the whole corpus.  Texts wait in
chunks, each with its distinct pairs; only these pairs are shuffled, once per
chunk, and their corpus-wide counts return to the chunk that asked.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.packing import Encoder
from hourscope.llm.storage import stored
from hourscope.llm.words import slices
from hourscope.session import ship_package

#: Bytes of text in a chunk, unless one text is longer.
CHUNK_BYTES = 1 << 22
#: Steps of the merge in one piece.
PIECE_STEPS = 1 << 17

_pairs: dict[tuple[str, str], TokenizerPair] = {}


class TokenizerPair(Encoder):
    """Ids of texts under a byte-level vocabulary (A) and a piece model (B), with the bytes of every id."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__(a_file)
        self.library.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=b_file)
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(t[3:-1], 16)]) if self.pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        self.a_lengths = np.array([len(self.fast.decode_single_token_bytes(i)) for i in range(self.fast.n_vocab)])
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        ids = range(max(len(self.a_lengths), len(self.b_lengths)))
        #: Every id as text, followed by one of the three separators of a group listing.
        self.listed = [f"{i}{separator}" for i in ids for separator in ",|;"]

    def plain_ids(self, text: str) -> np.ndarray:
        """A's ids, with special strings read as plain text."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
        except BaseException as error:  # the native library reports very long runs as a panic
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids on both sides; none if there is no text or one side does not give back its bytes."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole = " " + text
        b = self.pieces.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole.encode():
            return none, none
        a = self.plain_ids(whole)
        if self.fast.decode_bytes(a.tolist()) != whole.encode():
            return none, none
        return a.astype(np.int64), np.array(b, np.int64)


def split_path(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of two sorted lists a merge has read after every ``steps`` steps, from none to all.

    Equal elements are read together, so a piece may be one step longer.
    """
    diagonal = np.arange(steps, len(a) + len(b), steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        at = middle[searching]
        ahead = a[at] <= b[diagonal[searching] - at - 1]
        low[searching] = np.where(ahead, at + 1, low[searching])
        high[searching] = np.where(ahead, high[searching], at)
    other = diagonal - low
    inside = (low > 0) & (other < len(b))
    other[inside] += a[low[inside] - 1] == b[other[inside]]
    return np.concatenate([[0], low, [len(a)]]), np.concatenate([[0], other, [len(b)]])


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of all pairs of overlapping tokens, given the ends of both sides, and the common ends."""
    from_a, from_b, common = [], [], []
    i, j = split_path(a, b, steps)
    for a0, a1, b0, b1 in zip(i, i[1:], j, j[1:]):
        ends_a, ends_b = a[a0:a1], b[b0:b1]
        partner = np.searchsorted(ends_a, ends_b)
        shared = np.zeros(len(ends_b), bool)
        known = partner < len(ends_a)
        shared[known] = ends_a[partner[known]] == ends_b[known]
        from_a += [np.arange(a0, a1), a0 + partner[~shared]]
        from_b += [b0 + np.searchsorted(ends_b, ends_a), b0 + np.flatnonzero(~shared)]
        common.append(ends_b[shared])
    return np.concatenate(from_a), np.concatenate(from_b), np.concatenate(common)


def listing(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All ids in the order in which groups list them, each as its place in ``pair.listed``."""
    last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    out = np.empty(len(a) + len(b), np.int64)
    before_b = np.concatenate([[0], last_b + 1])
    codes_a, codes_b = a * 3, b * 3
    codes_a[last_a] += 1
    codes_b[last_b] += 2
    out[np.arange(len(a)) + before_b[group_a]] = codes_a
    out[np.arange(len(b)) + last_a[group_b] + 1] = codes_b
    return out


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and overlaps of two tokenizers' tokens for every text, weighed by corpus-wide counts.

    ``a_file`` is the JSON file of a byte-level vocabulary and ``b_file`` a
    piece model, by default byte_bpe_50k.json and piece_bpe_32k.model in the
    folder TOKENIZER_DIR.  Both read the text after one space.  Returns one
    row per input row: the id, n_a and n_b (tokens), n_groups, n_links
    (overlapping pairs), n_best (links whose pair of ids is the most frequent
    of its B id), count_sum (the pairs' counts over all links) and groups, the
    SHA-256 of their listing ``a1,a2|b1;a3|b2,b3``.  A null or empty text, and
    one whose bytes a tokenizer does not keep, has no tokens: zeros and an
    empty digest.  Null ids and repeated rows are kept; very long texts are
    merged in pieces; an empty table gives no rows; other columns are left out.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = a_file or os.path.join(folder, "byte_bpe_50k.json"), b_file or os.path.join(folder, "piece_bpe_32k.model")
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    counted = ["n_a", "n_b", "n_groups", "n_links"]

    def one_row(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))

    def chunk(pair: TokenizerPair, batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        ids = [pair.encode(text.as_py()) for text in batch.column(1)]
        a, b = (np.concatenate(side) for side in zip(*ids))
        first_a, first_b = (np.concatenate([[0], np.cumsum([len(x) for x in side])]) for side in zip(*ids))
        ends_a, ends_b = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
        link_a, link_b, common = overlaps(ends_a, ends_b)
        listed = listing(pair, a, b, ends_a, ends_b, common).tolist()
        both = (first_a + first_b).tolist()
        digests = [hashlib.sha256("".join(map(pair.listed.__getitem__, listed[s:e]))[:-1].encode()).hexdigest() if e > s else ""
                   for s, e in zip(both, both[1:])]
        text_ends = np.concatenate([[0], ends_a])[first_a]
        groups = np.diff(np.searchsorted(common, text_ends, "right"))
        doc = np.searchsorted(first_a, link_a, "right") - 1
        links = np.bincount(doc, minlength=batch.num_rows)
        # One entry per text and pair of ids; the ids fill 16 and 17 bits at most in vocabularies of this kind.
        bits_a, bits_b = len(pair.a_lengths).bit_length(), len(pair.b_lengths).bit_length()
        entries, times = np.unique(doc << (bits_a + bits_b) | a[link_a] << bits_b | b[link_b], return_counts=True)
        pairs, place = np.unique(entries & ((1 << (bits_a + bits_b)) - 1), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, times)
        body = np.stack([entries >> (bits_a + bits_b), place, times]).astype("<i4").tobytes()
        columns = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                   *map(one_row, [np.diff(first_a), np.diff(first_b), groups, links]), one_row(np.array(digests, object)),
                   one_row((pairs >> bits_b) << 32 | pairs & ((1 << bits_b) - 1)), one_row(total),
                   pa.array([pa.compress(body, "zstd", asbytes=True)], pa.binary()), pa.array([len(body)])]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "ids", *counted, "groups", "pairs", "links", "entries", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if files not in _pairs:
            _pairs[files] = TokenizerPair(*files)
        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in slices(batches, "text", CHUNK_BYTES):
            yield chunk(_pairs[files], batch, next(numbers))

    def weigh(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        flat = {name: chunk.column(name).combine_chunks().flatten() for name in ["ids", *counted, "groups"]}
        count, best = (np.zeros(answers.num_rows, np.int64) for _ in range(2))
        at = answers.column("at").to_numpy()
        count[at], best[at] = answers.column("count").to_numpy(), answers.column("best").to_numpy()
        body = pa.decompress(chunk.column("entries")[0].as_py(), chunk.column("size")[0].as_py(), "zstd", asbytes=True)
        doc, place, times = np.frombuffer(body, "<i4").reshape(3, -1)
        ends = np.searchsorted(doc, np.arange(len(flat["ids"]) + 1))
        sums = [np.concatenate([[0], np.cumsum(times * weight[place])]) for weight in (best, count)]
        return pa.table([flat["ids"], *(flat[c] for c in counted), *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums), flat["groups"]],
                        ["id", *counted, "n_best", "count_sum", "groups"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lists = ", ".join(f"{name} array<bigint>" for name in counted)
    chunks = stored(source.mapInArrow(read, f"chunk bigint, ids array<{kind}>, {lists}, groups array<string>, "
                                            "pairs array<bigint>, links array<bigint>, entries binary, size bigint"), "token-chunks")
    asked = chunks.select(F.col("chunk").alias("asker"), F.posexplode(F.arrays_zip("pairs", "links")).alias("at", "seen")).select(
        "asker", "at", F.col("seen.pairs").alias("pair"), F.col("seen.links").alias("links"))
    totals = stored(asked.groupBy("pair").agg(F.sum("links").alias("count")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = totals.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("highest"))
    known = totals.withColumn("b_id", b_id).join(highest, "b_id").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    answers = asked.select("asker", "at", "pair").join(known, "pair").select("asker", F.col("at").cast("long"), "count", "best")
    result = chunks.drop("pairs", "links").groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(
        weigh, f"id {kind}, " + ", ".join(f"{name} bigint" for name in [*counted, "n_best", "count_sum"]) + ", groups string")
    return result.withColumnRenamed("id", id_col)

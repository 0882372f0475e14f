"""Packing of tokenised documents into training sequences of fixed capacity.

Sequences are filled greedily with the largest document that fits.  Then the
smallest document of the sequence is weighed against all pairs of unpacked
documents: where two of them fill the gap and its place more tightly, they
replace it.  Only lengths matter, so documents wait in one stack per length,
and sets of lengths are the bits of an integer; every choice is a few integer
operations, however many documents there are.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.tokens import WORD_PATTERN, byte_symbols
from hourscope.session import ship_package

#: Documents packed together in one task.  A group wastes less than one sequence, so 100,000 lose nothing that counts.
GROUP_DOCUMENTS = 100_000

_encoders: dict[str, object] = {}


class Encoder:
    """Token ids of whole texts under a byte-level vocabulary file, special strings included.

    The rank-based library gives the same ids as the one that the file is
    written for, several times faster; texts it cannot handle go to the latter.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_file(tokenizer_file)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except BaseException as error:  # the native library reports very long runs as a panic
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


class LengthPool:
    """Unpacked documents by length: counts, and the set of lengths as bits, forwards and backwards."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.bits = sum(1 << s for s in range(1, capacity + 1) if self.counts[s])
        self.mirror = sum(1 << (capacity - s) for s in range(1, capacity + 1) if self.counts[s])

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.capacity - length)

    def give_back(self, length: int) -> None:
        if not self.counts[length]:
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.capacity - length)
        self.counts[length] += 1

    def largest(self, room: int) -> int:
        """Largest length of at most ``room``, or 0."""
        return max(0, (self.bits & ((2 << room) - 1)).bit_length() - 1)

    def tightest_pair(self, room: int, above: int) -> tuple[int, int] | None:
        """Two documents whose lengths sum to the most within ``room``, if that is more than ``above``."""
        for total in range(room, above, -1):
            both = self.bits & (self.mirror >> (self.capacity - total)) & ((1 << total) - 1)
            if total % 2 == 0 and self.counts[total // 2] == 1:
                both &= ~(1 << (total // 2))
            if both:
                a = both.bit_length() - 1
                return a, total - a
        return None


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, given lengths from 1 to ``capacity``."""
    pool = LengthPool(lengths, capacity)
    layout: list[list[int]] = []
    while pool.bits:
        gap, chosen = capacity, []
        while gap and (length := pool.largest(gap)):
            pool.take(length)
            chosen.append(length)
            gap -= length
        if gap and pool.bits and (pair := pool.tightest_pair(gap + chosen[-1], chosen[-1])):
            pool.give_back(chosen.pop())
            for length in pair:
                pool.take(length)
            chosen += pair
        layout.append(chosen)
    sizes = np.array([len(x) for x in layout], np.int64)
    flat = np.array([s for x in layout for s in x], np.int64)
    sequence = np.repeat(np.arange(len(layout)), sizes)
    ends = np.cumsum(flat)
    heads = np.cumsum(sizes) - sizes
    offset = ends - flat - np.repeat((ends - flat)[heads], sizes) if len(flat) else flat
    by_length, places = np.argsort(lengths, kind="stable"), np.argsort(flat, kind="stable")
    out = np.empty((2, len(lengths)), np.int64)
    out[0, by_length], out[1, by_length] = sequence[places], offset[places]
    return out[0], out[1]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut; all their pieces but the
    first fill a sequence.  Returns one row per piece: the id, piece (from 0),
    start (the document's tokens before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset in it, and
    with ``with_ids`` the token ids.  A null or empty text is one end token;
    null ids and repeated rows are packed like others; an empty table gives no
    rows; other columns are left out.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    ship_package(spark)
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    kind = docs.schema[id_col].dataType.simpleString()
    piece_fields = ["piece", "start", "length", "ids_crc32"]
    ids_field = ", ids array<int>" if with_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        encoder = _encoders[path]
        for batch in batches:
            rows, pieces, kept = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append((number, a, b - a, zlib.crc32(ids[a:b].data)))
                    if with_ids:
                        kept.append(ids[a:b].astype(np.int32))
            table = np.array(pieces, np.int64).reshape(-1, 4)
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(table[:, i]) for i in range(4))]
            names = ["id", *piece_fields]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)

    def place(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset = fill_sequences(lengths, capacity)
        base = int(group.column("pack_group")[0].as_py()) << 32
        return (group.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence + base))
                .append_column("offset", pa.array(offset)))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = source.mapInArrow(cut, f"id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint{ids_field}")
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("pack_group").applyInArrow(
        place, f"id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint{ids_field}, sequence_id bigint, offset bigint")
    return packed.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)

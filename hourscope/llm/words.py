"""Words of many texts at once, as arrays of 64-bit hashes.

The functions work on the byte buffers of Arrow string columns with NumPy, so
that no Python object is made for a word.  Words are runs of bytes other than
ASCII white space (space and the five control characters from tab to carriage
return); all bytes of non-ASCII characters belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; bounds the temporary arrays.
PIECE_BYTES = 1 << 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[~_IS_WORD] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _powers(count: int) -> np.ndarray:
    out = np.full(count, MULTIPLIER, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of every text in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0]: at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most, or one row."""
    for batch in batches:
        _, at = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end after white space or at the end."""
    start = 0
    while start < len(data):
        end = min(len(data), start + PIECE_BYTES)
        while end < len(data) and _IS_WORD[data[end - 1]]:
            gap = np.flatnonzero(~_IS_WORD[data[end: end + 65536]])
            end = end + int(gap[0]) + 1 if len(gap) else min(len(data), end + 65536)
        yield start, end
        start = end


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every text the index of its first word (one more at the end)."""
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and for every text the index of its first word (one more at the end).

    ``fold_case`` treats A to Z as a to z.
    """
    data, at = text_bytes(column)
    starts, ends, first = word_spans(data, at)
    return hash_spans(data, starts, ends, _FOLDED_VALUES if fold_case else _BYTE_VALUES), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash of the bytes of every word."""
    powers = _powers(int((ends - starts).max()) if len(starts) else 1)
    out = np.empty(len(starts), np.uint64)
    for low, high in _pieces(data):
        a, b = np.searchsorted(starts, (low, high))
        if a == b:
            continue
        begin, length = starts[a:b] - low, ends[a:b] - starts[a:b]
        firsts = np.cumsum(length) - length
        inword = np.arange(int(length.sum()), dtype=np.int32) - np.repeat(firsts, length).astype(np.int32)
        flat = data[low:high][np.repeat(begin, length) + inword]
        out[a:b] = np.add.reduceat(values[flat] * powers[inword], firsts)
    return mix(out)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word; the last ``size - 1`` starts have none.

    The hash of a run is made from those of its halves, so long runs cost few passes.
    """
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, run, length, factor = None, 0, words, 1, MULTIPLIER
    shift = np.uint64(1)
    left = size
    while left:
        if left & 1:
            part = run[done: done + count] * shift
            total = part if total is None else total + part
            done += length
            shift = np.uint64((int(shift) * int(factor)) & (2**64 - 1))
        left >>= 1
        if left:
            run = run[:-length] + run[length:] * factor
            length *= 2
            factor = np.uint64((int(factor) ** 2) & (2**64 - 1))
    return mix(total ^ np.uint64(size))


def inside_text(first: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` run starts lie in one text with all their ``size`` words."""
    whole = np.ones(count, bool)
    for back in range(1, size):
        cut = first[1:-1] - back
        whole[cut[(cut >= 0) & (cut < count)]] = False
    return whole

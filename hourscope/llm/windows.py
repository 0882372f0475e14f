"""Packing of documents into training windows in their given order.

The documents of a task form one stream of tokens, which is cut into windows.
A dynamic program looks for the cuts that cost least: padding, plus a penalty
for every cut inside a document.  Cuts fall at the ends of documents or
sentences; only long stretches that have neither may be cut inside.
A window is padded to full length unless its length is a power of two, for
which a shape of its own exists.

The padding of a window grows with the distance between its two cuts, so the
best start for every end is the least of a sliding range, which a monotone
queue gives in constant time; starts at a distance of a power of two are
weighed besides.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.packing import Encoder
from hourscope.session import ship_package

#: Tokens whose windows are chosen together.  A stream is planned block by block, so that memory stays bounded.
BLOCK_TOKENS = 1 << 21
#: Price of a cut, in tokens of padding: at a sentence's end, and within a stretch that has no other place.
SENTENCE_CUT = 6
INNER_CUT = 64
#: A stretch is such if it takes more than this part of a window; it may be cut wherever this many tokens have passed.
LONG_STRETCH = 16
INNER_STEP = 32

_streams: dict[str, SentenceEncoder] = {}


class SentenceEncoder(Encoder):
    """Token ids of texts, and the places where a sentence ends."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        tokens = [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]
        self.breaks_line = np.array([b"\n" in t for t in tokens])
        stops = tuple(s.encode() for s in ".!?。！？")
        self.stops = np.array([t.rstrip(b"\"')]}").endswith(stops) for t in tokens])
        self.spaced = np.array([t[:1].isspace() for t in tokens])

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Positions between two tokens at which a sentence or line ends."""
        last, following = ids[:-1], ids[1:]
        return np.flatnonzero((self.breaks_line[last] & ~self.breaks_line[following])
                              | (self.stops[last] & self.spaced[following] & ~self.breaks_line[following])) + 1


def with_inner_places(places: np.ndarray, costs: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Add places wherever two neighbours are so far apart that windows would often stay part empty."""
    wide = np.flatnonzero(np.diff(places) > max(1, capacity // LONG_STRETCH))
    if not len(wide):
        return places, costs
    step = max(1, min(INNER_STEP, capacity // LONG_STRETCH))
    extra = np.concatenate([np.arange(places[i] + step, places[i + 1], step) for i in wide])
    order = np.argsort(np.concatenate([places, extra]), kind="stable")
    return (np.concatenate([places, extra])[order],
            np.concatenate([costs, np.full(len(extra), INNER_CUT, costs.dtype)])[order])


def choose_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cheapest cuts from the first of ``places`` to the last; ``costs`` prices a cut at each place.

    Neighbouring places may be no more than ``capacity`` apart.
    """
    sizes = [1 << b for b in range(capacity.bit_length()) if 1 << b < capacity]
    found = [np.searchsorted(places, places - size) for size in sizes]
    hits = [np.flatnonzero(places[at] == places - size) for at, size in zip(found, sizes)]
    ends = np.concatenate(hits)
    order = np.argsort(ends, kind="stable")
    ends = ends[order].tolist() + [len(places)]
    starts = np.concatenate([at[hit] for at, hit in zip(found, hits)])[order].tolist()
    best, back = [0] * len(places), [0] * len(places)
    # Starts still in reach, by rising cost; each is held with the padded cost of a window that begins there.
    first = int(places[0])
    queue = deque([(first, first, 0)])
    hit = 0
    for j, (place, cost) in enumerate(zip(places[1:].tolist(), costs[1:].tolist()), 1):
        reach = place - capacity
        while queue[0][1] < reach:
            queue.popleft()
        total, _, start = queue[0]
        total -= reach
        while ends[hit] == j:
            if best[starts[hit]] < total:
                start = starts[hit]
                total = best[start]
            hit += 1
        best[j], back[j] = total + cost, start
        total += cost + place
        while queue and queue[-1][0] > total:
            queue.pop()
        queue.append((total, place, j))
    cuts, j = [len(places) - 1], len(places) - 1
    while j:
        j = back[j]
        cuts.append(j)
    return places[cuts[::-1]]


def pack_in_order(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1,
                  id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut the stream of all documents, each followed by ``end_id``, into windows of at most ``capacity`` tokens.

    Documents keep the order in which the table's partitions hold them, and
    nothing is shuffled.  Returns one row per piece of a document: the id,
    start (the document's tokens before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens (with the end token),
    sequence_id and offset in it, and with ``with_ids`` the token ids.  A null
    or empty text is one end token; null ids and repeated rows are packed like
    others; a text of any length is cut as often as needed; an empty table
    gives no rows; other columns are left out.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ship_package(docs.sparkSession)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()

    def plan(encoder: SentenceEncoder, doc_ids: list, texts: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        """Windows of one block; returns their pieces and the next free sequence number."""
        sizes = np.array([len(t) for t in texts])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        stream = np.concatenate(texts)
        inner = encoder.sentence_ends(stream)
        # The end token stays with its text.
        inner = np.setdiff1d(inner, np.concatenate([bounds, bounds[1:] - 1]), assume_unique=False)
        places = np.concatenate([bounds, inner])
        costs = np.concatenate([np.zeros(len(bounds), np.int64), np.full(len(inner), SENTENCE_CUT)])
        order = np.argsort(places, kind="stable")
        cuts = choose_cuts(*with_inner_places(places[order], costs[order], capacity), capacity)
        edges = np.union1d(cuts, bounds)
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(bounds, begin, "right") - 1
        window = np.searchsorted(cuts, begin, "right") - 1
        digests = [zlib.crc32(stream[a:b].data) for a, b in zip(begin.tolist(), end.tolist())]
        columns = [begin - bounds[doc], end - begin, np.array(digests, np.int64), sizes[doc], window + sequence, begin - cuts[window]]
        arrays = [pa.array(doc_ids, doc_ids[0].type).take(pa.array(doc)), *map(pa.array, columns)]
        if with_ids:
            arrays.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(stream.astype(np.int32))))
        return pa.RecordBatch.from_arrays(arrays, ["id", *names] + ["ids"] * with_ids), sequence + len(cuts) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _streams:
            _streams[path] = SentenceEncoder(path)
        encoder = _streams[path]
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    pieces, sequence = plan(encoder, doc_ids, texts, sequence)
                    yield pieces
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield plan(encoder, doc_ids, texts, sequence)[0]

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = ", ".join(f"{name} bigint" for name in names) + ", ids array<int>" * with_ids
    return source.mapInArrow(run, f"id {kind}, {fields}").withColumnRenamed("id", id_col)

"""Removal of long passages that occur more than once, within a document or across all of them.

The suffixes of all texts, taken at every word, would form one suffix tree;
passages that repeat are its inner nodes at a depth of at least ``run`` words.
The tree is never built whole.  Suffixes are split by a prefix that they share
into groups that fit in memory, and each group's subtree is cut at the depth
that matters, where its leaves are compared by the hash of their path.

* The prefix of a suffix is the smallest word-group hash within its first
  ``run`` words.  It lies at a varying depth, and neighbouring suffixes mostly
  share it, so they travel as one row.
* Prefixes that occur once in all texts cannot lead to a repeat.  They are
  counted first, and only suffixes under other prefixes are sent on.
* Where too many suffixes share a prefix, as under a common phrase in ever new
  surroundings, their group is split further by the hash of their path.  Equal
  paths still meet.
* Repeats among the documents of one task are settled there.  Of a passage
  that a third of all documents hold, each task sends on one copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.storage import stored
from hourscope.llm.words import gram_hashes, inside_text, slices, word_hashes
from hourscope.session import ship_package

#: Words hashed together for a prefix.
GRAM = 8
#: Suffixes whose paths are compared at once; a prefix with more is split.
GROUP_SUFFIXES = 1 << 21


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    count, length, out = len(values) - width + 1, 1, values
    while length * 2 <= width:
        out = pick(out[:-length], out[length:])
        length *= 2
    return pick(out[:count], out[width - length: width - length + count])


class Suffixes:
    """The suffixes of some texts that are at least ``run`` words long: prefix and path of each."""

    def __init__(self, texts: pa.Array, run: int):
        self.words, self.first = word_hashes(texts)
        self.gram, self.run = min(GRAM, run), run
        self.count = max(0, len(self.words) - run + 1)
        if self.count:
            self.grams = gram_hashes(self.words, self.gram)
            self.whole = inside_text(self.first, run, self.count)
            self.prefix = np.where(self.whole, sliding(self.grams, run - self.gram + 1, np.minimum), 0).astype(np.uint64)

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def prefix_places(self) -> np.ndarray:
        """The word positions at which the prefixes stand."""
        if not self.count:
            return np.zeros(0, np.int64)
        none = np.zeros(self.run - self.gram, np.uint64)
        reach = sliding(np.concatenate([none, self.prefix, none]), self.run - self.gram + 1, np.maximum)
        return np.flatnonzero((reach == self.grams) & (reach > 0))


def list_prefixes(run: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = Suffixes(part.column(1), run)
            at = found.prefix_places()
            if len(at):
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(found.document(at))), pa.array(found.grams[at].view(np.int64))], ["id", "prefix"])
    return build


def blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary column of the values between neighbouring cuts."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def split_groups(prefix: np.ndarray, path: np.ndarray, crowded: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The group of every suffix: its prefix, and under one of the sorted ``crowded`` prefixes also a part of its path."""
    if not len(crowded):
        return prefix
    at = np.minimum(np.searchsorted(crowded, prefix), len(crowded) - 1)
    part = np.where(crowded[at] == prefix, path % parts[at], 0).astype(np.uint64)
    return prefix + part * np.uint64(0x9E3779B97F4A7C15)


def send_suffixes(run: int, crowded):
    """Rows of neighbouring suffixes of one group: where they start, their paths, and which are known to repeat."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = Suffixes(part.column(1), run)
            if not found.count:
                continue
            repeated = np.unique(part.column(2).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            at = np.flatnonzero(found.whole & np.isin(found.prefix, repeated))
            if not len(at):
                continue
            path, document = gram_hashes(found.words, run)[at], found.document(at)
            prefix = split_groups(found.prefix[at], path, *crowded.value)
            _, one, inverse, counts = np.unique(path, return_index=True, return_inverse=True, return_counts=True)
            known = counts[inverse] > 1
            needed = ~known
            needed[one] = True  # one copy stands for all of this task
            cuts = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(prefix) != 0) | (np.diff(document) != 0), [True]]))
            heads = cuts[:-1]
            sent = np.add.reduceat(needed, heads) > 0
            lengths = np.diff(cuts)
            kept = np.repeat(sent, lengths)
            spread = np.arange(len(heads), dtype=np.int64) * 7919 + int(at[0])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(sent, prefix[heads].view(np.int64), spread)), part.column(0).take(pa.array(document[heads])),
                pa.array(at[heads] - found.first[document[heads]]), blobs(path[kept], np.concatenate([[0], np.cumsum(np.where(sent, lengths, 0))])),
                blobs(known, cuts)], ["prefix", "id", "start", "paths", "known"])
    return build


def compare_paths(run: int):
    """The word ranges that repeat, from rows sorted by prefix."""
    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        column = lambda name: table.column(name).combine_chunks() if isinstance(table.column(name), pa.ChunkedArray) else table.column(name)
        known = np.frombuffer(b"".join(column("known").to_pylist()), bool)
        lengths = pa.compute.binary_length(column("known")).to_numpy().astype(np.int64)
        sent = pa.compute.binary_length(column("paths")).to_numpy() > 0
        paths = np.frombuffer(b"".join(column("paths").to_pylist()), np.uint64)
        _, inverse, counts = np.unique(paths, return_inverse=True, return_counts=True)
        repeats = known.copy()
        repeats[np.repeat(sent, lengths)] |= counts[inverse] > 1
        row = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(column("start").to_numpy(), lengths)
        row, at = row[repeats], at[repeats]
        edge = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(at) != 1), [True]]) if len(row) else np.zeros(1, bool)
        cuts = np.flatnonzero(edge)
        begin, end = (at[cuts[:-1]], at[cuts[1:] - 1] + run) if len(row) else (at, at)
        return pa.RecordBatch.from_arrays([column("id").take(pa.array(row[cuts[:-1]] if len(row) else row)), pa.array((begin << 32) | end)], ["id", "span"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            prefix = batch.column(0).to_numpy()
            if held >= GROUP_SUFFIXES:  # what waits can be settled up to the last change of prefix
                cut = int(np.argmax(prefix != waiting[-1].column(0)[-1].as_py())) if (prefix != waiting[-1].column(0)[-1].as_py()).any() else None
                if cut is not None:
                    yield settle([*waiting, batch.slice(0, cut)])
                    batch, waiting, held = batch.slice(cut), [], 0
            waiting.append(batch)
            held += pa.compute.sum(pa.compute.binary_length(batch.column(4))).as_py() or 0
        if waiting and sum(b.num_rows for b in waiting):
            yield settle(waiting)
    return build


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the word ranges out of every text."""
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            kept, end = [], 0
            for span in sorted(spans.as_py() or ()):
                kept += words[end: span >> 32]
                end = max(end, span & 0xFFFFFFFF)
            kept = kept + words[end:] if end else words
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         ["id", "n_words", "n_removed", "text"])


def grouped_suffixes(named: DataFrame, run: int) -> DataFrame:
    """The suffixes of the texts (id, text) that may repeat, in groups of about GROUP_SUFFIXES at most."""
    kind = named.schema["id"].dataType.simpleString()
    prefixes = stored(named.mapInArrow(list_prefixes(run), f"id {kind}, prefix bigint"), "prefixes")
    repeated = stored(prefixes.groupBy("prefix").count().where("count > 1"), "repeated-prefixes")
    most = F.col("count") * (run - min(GRAM, run) + 1)  # so many suffixes can have a prefix at one place
    large = repeated.where(most > GROUP_SUFFIXES).select("prefix", F.ceil(most / GROUP_SUFFIXES).alias("parts")).toArrow()
    prefix, parts = (large.column(name).to_numpy().astype(np.int64).view(np.uint64) for name in ("prefix", "parts"))
    order = np.argsort(prefix)
    crowded = named.sparkSession.sparkContext.broadcast((prefix[order], parts[order]))
    by_doc = prefixes.join(repeated.select("prefix"), "prefix").groupBy("id").agg(F.collect_set("prefix").alias("prefixes"))
    return (named.join(by_doc.hint("shuffle_hash"), "id").select("id", "text", "prefixes")
            .mapInArrow(send_suffixes(run, crowded), f"prefix bigint, id {kind}, start bigint, paths binary, known binary"))


def drop_repeated_passages(docs: DataFrame, run: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of ``run`` words that starts anywhere else too, in the same or another document.

    Words are split at ASCII white space and compared unchanged; runs are
    judged on the given texts, so no copy is spared.  Returns one row per row:
    the id, n_words, n_removed and the text of the kept words, joined by one
    space.  Null texts have no words.  Rows with a null id keep their words and
    count for no other row; a row that repeats an id must repeat its text, and
    both are copies of each other; other columns are left out.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named, kind = rows.where("id IS NOT NULL"), rows.schema["id"].dataType.simpleString()
    spans = (grouped_suffixes(named, run).repartition("prefix").sortWithinPartitions("prefix").mapInArrow(compare_paths(run), f"id {kind}, span bigint")
             .groupBy("id").agg(F.collect_set("span").alias("spans")))
    whole = named.join(spans.hint("shuffle_hash"), "id", "left").select("id", "text", "spans")
    nameless = rows.where("id IS NULL").select("id", "text", F.lit(None).cast("array<bigint>").alias("spans"))
    return (whole.unionByName(nameless).mapInArrow(cut_spans, f"id {kind}, n_words bigint, n_removed bigint, text string")
            .withColumnsRenamed({"id": id_col, "text": text_col}))

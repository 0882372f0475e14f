"""Phrases of two and three words that belong together, per language.

A phrase scores high if it occurs nearly as often as the parts it can be cut
into.  All occurrences of all texts are counted, in steps:

1. Words are counted, then pairs, then triples.  A phrase is never more
   frequent than its parts, so each step passes over phrases with a part that
   was rare in the step before.  Frequent parts are marked in a bitmap of
   fixed size; one marked by chance costs work, not correctness.
2. Every task keeps its phrases in a trie over word ids whose leaves are hash
   tables: a leaf that grows too large bursts into two, first between words,
   then between second and third words.  When the trie is full, its largest
   subtrees leave as sorted runs, and Spark merges the runs of all tasks by
   phrase.
3. Frequent phrases meet the counts of their parts in joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from hourscope.llm.storage import stored
from hourscope.llm.words import hash_spans, mix, slices, text_bytes
from hourscope.session import ship_package

#: Phrases in a leaf before it bursts, and in a task's whole trie before its largest subtrees leave.
LEAF_PHRASES = 1 << 15
TRIE_PHRASES = 1 << 19
#: Bits of a bitmap that marks frequent words or pairs (16 MB).
FILTER_BITS = 1 << 27
#: Bytes of text that a task splits into words at once.
SLICE_BYTES = 1 << 22
#: A path holds up to three word numbers of this many bits.
WORD_BITS = 21
WORD_MASK = (1 << WORD_BITS) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_PART_OF_WORD = ~_ENDS_PIECE
_PART_OF_WORD[[9, 32]] = False


class PhraseTrie:
    """Counts of phrases, given as paths of word numbers.  A leaf owns all paths from its start to the next leaf's."""

    def __init__(self) -> None:
        self.starts, self.leaves, self.size = [0], [{}], 0

    def add(self, paths: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct paths in rising order."""
        edges = [0, *np.searchsorted(paths, self.starts[1:]).tolist(), len(paths)]
        paths, counts = paths.tolist(), counts.tolist()
        crowded = []
        for number, (leaf, low, high) in enumerate(zip(self.leaves, edges, edges[1:])):
            self.size -= len(leaf)
            known = leaf.get
            for path, count in zip(paths[low:high], counts[low:high]):
                leaf[path] = known(path, 0) + count
            self.size += len(leaf)
            if len(leaf) > LEAF_PHRASES:
                crowded.append(number)
        for number in reversed(crowded):
            self.burst(number)

    def burst(self, number: int) -> None:
        """Split a leaf near its middle, between two first words if it has several, else one level deeper."""
        leaf, start = self.leaves[number], self.starts[number]
        middle = int(np.partition(np.fromiter(leaf, np.int64, len(leaf)), len(leaf) // 2)[len(leaf) // 2])
        cut = next(c for level in (2, 1, 0) if (c := middle >> level * WORD_BITS << level * WORD_BITS) > start)
        parts = {p: n for p, n in leaf.items() if p < cut}, {p: n for p, n in leaf.items() if p >= cut}
        self.starts[number: number + 1] = [start, cut]
        self.leaves[number: number + 1] = parts
        for at in (number + 1, number):
            if len(self.leaves[at]) > LEAF_PHRASES:
                self.burst(at)

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest leaves until at most ``keep`` phrases stay; yields their paths in order, and counts."""
        for number in sorted(range(len(self.leaves)), key=lambda i: -len(self.leaves[i])):
            leaf = self.leaves[number]
            if self.size <= keep or not leaf:
                break
            paths, counts = np.fromiter(leaf, np.int64, len(leaf)), np.fromiter(leaf.values(), np.int64, len(leaf))
            order = np.argsort(paths)
            self.size -= len(leaf)
            self.leaves[number] = {}
            yield paths[order], counts[order]


def split_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts; start, end, id and piece number of every word.  Ids differ between languages."""
    data, at = text_bytes(batch.column(batch.schema.get_field_index("text")))
    data = _LOWER[data]
    inside = _PART_OF_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(at, starts, "right") - 1
    language = batch.column(batch.schema.get_field_index("lang")).dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in language.dictionary.to_pylist()] or [0], np.uint64)
    ids = mix(hash_spans(data, starts, ends) ^ seeds[language.indices.to_numpy()][text]) if len(starts) else np.zeros(0, np.uint64)
    piece = np.cumsum(_ENDS_PIECE[data])[starts] + text
    return data, starts, ends, ids.view(np.int64), piece


def word_counts(texts: DataFrame) -> DataFrame:
    """``(id, lang, word, n)`` for every word of every language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, starts, ends, ids, _ = split_words(batch)
            found, first, counts = np.unique(ids, return_index=True, return_counts=True)
            body, at = data.tobytes(), text_bytes(batch.column(1))[1]
            words = pa.array([body[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string())
            lang = batch.column(0).take(pa.array(np.searchsorted(at, starts[first], "right") - 1))
            yield pa.RecordBatch.from_arrays([pa.array(found), lang, words, pa.array(counts)], ["id", "lang", "word", "n"])

    return texts.mapInArrow(run, "id bigint, lang string, word string, n bigint").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def frequent_bits(numbers: DataFrame) -> bytes:
    """A bitmap with the bit of every ``id`` set; its size does not depend on their number."""
    bit = F.pmod("id", F.lit(FILTER_BITS)) + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.tobytes()


def is_marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def phrase_counts(texts: DataFrame, least: int, words: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``(w1, w2, a)`` for every pair of frequent words with ``least`` occurrences or more.

    With the frequent ``pairs`` given, the same for triples, ``(w1, w2, w3, a)``.
    """
    context = texts.sparkSession.sparkContext
    marked = context.broadcast(frequent_bits(words))
    # Word ids are evenly spread, so bits of two make an even number for the pair.
    marked_pairs = pairs is not None and context.broadcast(frequent_bits(pairs.select(F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 20)).alias("id"))))
    names = ["w1", "w2", "w3"] if pairs is not None else ["w1", "w2"]

    def runs(trie: PhraseTrie, numbered: list[int], keep: int) -> Iterator[pa.RecordBatch]:
        ids = np.array([0, *numbered], np.int64)
        for paths, counts in trie.spill(keep):
            columns = [ids[paths >> level * WORD_BITS & WORD_MASK] for level in (2, 1, 0)][:len(names)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(counts)], [*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(marked.value, np.uint8)
        pair_bits = marked_pairs and np.frombuffer(marked_pairs.value, np.uint8)
        trie, numbers = PhraseTrie(), {}
        for batch in slices(batches, "text", SLICE_BYTES):
            _, _, _, ids, piece = split_words(batch)
            frequent = is_marked(bits, ids)
            linked = frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:])
            if marked_pairs:
                linked &= is_marked(pair_bits, ids[:-1] ^ (ids[1:].view(np.uint64) >> np.uint64(20)).view(np.int64))
                linked = linked[:-1] & linked[1:]
            starts = np.flatnonzero(linked)
            distinct, which = np.unique(np.stack([ids[starts + i] for i in range(len(names))]), return_inverse=True)
            if len(numbers) + len(distinct) > WORD_MASK:
                yield from runs(trie, list(numbers), 0)
                trie, numbers = PhraseTrie(), {}
            number = np.array([numbers.setdefault(i, len(numbers) + 1) for i in distinct.tolist()], np.int64)
            paths = sum(number[part] << level * WORD_BITS for part, level in zip(which, (2, 1, 0)))
            trie.add(*np.unique(paths, return_counts=True))
            if trie.size > TRIE_PHRASES:
                yield from runs(trie, list(numbers), TRIE_PHRASES // 2)
        yield from runs(trie, list(numbers), 0)

    merged = texts.mapInArrow(run, ", ".join(f"{name} bigint" for name in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("a"))
    return merged.where(F.col("a") >= least)


def cut_score(whole: str, left: str, right: str) -> Column:
    """Millionths of ``whole² / (left * right)``, rounded down; computed on decimals, since products pass 64 bits."""
    return F.expr(f"(1000000 * CAST({whole} AS DECIMAL(15, 0)) * CAST({whole} AS DECIMAL(15, 0)))"
                  f" div (CAST({left} AS DECIMAL(15, 0)) * CAST({right} AS DECIMAL(15, 0)))")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language, by how firmly their words belong together.

    Texts are lower-cased (A to Z), cut at ``.,;:!?`` and line ends, and split
    at spaces and tabs.  Phrases of two or three words with ``least``
    occurrences are candidates; the score of one is that of its weakest cut
    (see ``cut_score``; the first cut, if equal).  A pair is dropped if a
    candidate of three words holds it and has at least ``covered_percent`` of
    its occurrences.  Returns lang, rank, phrase, a (occurrences), l and r (of
    the parts), n (words of the language) and score; ties go to the more
    frequent phrase, then by the phrase's bytes.  Null texts have no words, a
    null language is ``und``, repeated rows count again, texts of any length
    are read whole; an empty table gives no rows; other columns play no part.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    all_words = stored(word_counts(texts), "word-counts")
    words = all_words.where(F.col("n") >= least)
    first = words.select(F.col("id").alias("w1"), "lang", F.col("word").alias("word1"), F.col("n").alias("l"))
    second = words.select(F.col("id").alias("w2"), F.col("word").alias("word2"), F.col("n").alias("r"))
    pairs = stored(phrase_counts(texts, least, words).join(first, "w1").join(second, "w2"), "word-pairs")
    head = pairs.select("w1", "w2", "lang", F.concat_ws(" ", "word1", "word2").alias("start"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), "word2", F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = stored(phrase_counts(texts, least, words, pairs).join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]), "word-triples")
    scored = triples.select("lang", F.concat_ws(" ", "start", "word2").alias("phrase"), "a", "l1", "r1", "l2", "r2",
                            cut_score("a", "l1", "r1").alias("s1"), cut_score("a", "l2", "r2").alias("s2"))
    weaker = lambda one, two: F.when(F.col("s2") < F.col("s1"), F.col(two)).otherwise(F.col(one))
    threes = scored.select("lang", "phrase", "a", weaker("l1", "l2").alias("l"), weaker("r1", "r2").alias("r"), weaker("s1", "s2").alias("score"))

    held = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    free = pairs.join(held, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    twos = free.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "l", "r", cut_score("a", "l", "r").alias("score"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = twos.unionByName(threes).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""A quality and toxicity classifier that learns from several imperfect labellers.

Heuristic labellers look at a sample of texts: how many words end in symbols,
are in capitals, stand between table bars or repeat the word before, and which
are insults.  Annotators' labels, where there are any, are one more labeller.
Labellers overlap and disagree.  Expectation-maximisation estimates how often
each is right, and from that how likely each text of the sample is to be bad.
A linear scorer over hashed words learns these probabilities and rates all
texts, also where no labeller would notice anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.storage import stored
from hourscope.llm.words import hash_spans, slices, text_bytes, word_spans
from hourscope.session import ship_package

#: Words that tell an English text, and insults that mark one as toxic.
ENGLISH = ["and", "of", "the", "to"]
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
#: Texts that the classifier learns from, at most.
SAMPLE_DOCUMENTS = 8_000
#: Bytes of text described at once; the arrays made for them take some fifty times as much.
SLICE_BYTES = 1 << 20
BUCKETS = 1 << 18
PREFIX_BYTES = 4
#: Standard deviations by which the bad texts' share of a word must differ before a scorer uses it.
CLEAR = 6

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def share(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of every text's words that are marked."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))


@dataclass
class Features:
    """Hashed words and word beginnings of some texts, with the shares that the labellers judge."""

    buckets: np.ndarray
    rows: np.ndarray
    shape: np.ndarray
    insults: np.ndarray
    is_english: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        data, at = text_bytes(texts)
        starts, ends, first = word_spans(data, at)
        hashes, last = hash_spans(data, starts, ends), data[ends - 1]
        symbol = (last < 128) & (_PLAIN[last] == 32) & ~np.isin(last, list(b".,;:?)\"'|")) & (ends - starts > 2)
        symbol &= data[np.maximum(starts, ends - 2)] == last
        letters = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])
        capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
        capital = (capitals[ends] - capitals[starts] > 1) & (letters[ends] == letters[starts])
        bar = (data[starts] == 124) & (ends - starts == 1)
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
        again[first[:-1][first[:-1] < len(again)]] = False
        shape = np.column_stack([share(m, first) for m in (symbol, capital, bar, again)])

        plain = _PLAIN[data]
        starts, ends, first = word_spans(plain, at)
        words = hash_spans(plain, starts, ends)
        beginnings = hash_spans(plain, starts, np.minimum(ends, starts + PREFIX_BYTES)) ^ np.uint64(0x5555)
        rows = np.repeat(np.arange(len(texts)), np.diff(first))
        insult = np.isin(words, word_list_hashes(INSULTS))
        buckets = (np.concatenate([words, beginnings]) & np.uint64(BUCKETS - 1)).astype(np.int64)
        return cls(buckets, np.tile(rows, 2), shape, np.bincount(rows, insult, len(texts)),
                   share(np.isin(words, word_list_hashes(ENGLISH)), first) > 0.02)

    def present(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and bucket of every wanted bucket that a text has, once each."""
        kept = wanted[self.buckets]
        pairs = np.sort(self.rows[kept] * BUCKETS + self.buckets[kept])
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs // BUCKETS, pairs % BUCKETS

    def votes(self, quality: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Votes against every text: 1 bad, 0 good, -1 none; for quality and for toxicity."""
        limits = np.array([0.2, 0.3, 0.1, 0.2])
        return (np.column_stack([self.shape > limits, np.where(quality < 0, -1, 1 - quality)]).astype(int),
                np.column_stack([np.where(self.insults > 0, 1, np.where(self.is_english, 0, -1)), np.where(self.insults > 2, 1, -1), toxic]).astype(int))


def word_list_hashes(words: list[str]) -> np.ndarray:
    data, at = text_bytes(pa.array(words))
    return hash_spans(data, at[:-1], at[1:])


def posterior(votes: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each text is bad, given the votes of labellers of unknown accuracy."""
    cast, against = votes >= 0, votes == 1
    bad = np.where(against.any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        base = np.clip(bad.mean(), 1e-3, 0.5)
        caught = (bad @ against + 0.5) / (bad @ cast + 1)  # how often a labeller votes against bad texts
        blamed = ((1 - bad) @ against + 0.01) / ((1 - bad) @ cast + 1)  # and against good ones
        odds = np.log(base / (1 - base)) + against @ np.log(caught / blamed) + (cast & ~against) @ np.log((1 - caught) / (1 - blamed))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done = np.abs(new - bad).max() < 1e-6
        bad = new
        if done:
            break
    return bad


@dataclass
class Scorer:
    """Linear scores of the hashed words that a text has, and of its shape."""

    words: np.ndarray
    shape: np.ndarray
    bias: float

    def logits(self, x: Features) -> np.ndarray:
        rows, buckets = x.present(self.words != 0)
        return np.bincount(rows, self.words[buckets], len(x.shape)) + x.shape @ self.shape + self.bias

    @classmethod
    def fit(cls, x: Features, target: np.ndarray, copies: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 1e-4) -> Scorer:
        """Logistic regression on probabilities, over the words that bad texts have clearly more or less often than others.

        ``copies`` tells how often each text occurs; for the choice of words all its copies count as one text.
        """
        rows, buckets = x.present(np.ones(BUCKETS, bool))
        once = 1 / copies
        base = np.clip(np.average(target, weights=once), 1e-6, 1 - 1e-6)
        holders = np.bincount(buckets, once[rows], BUCKETS).round(6)
        excess = np.bincount(buckets, (once * target)[rows], BUCKETS) - holders * base
        telling = (holders >= 5) & (np.abs(excess) > CLEAR * np.sqrt(holders * base * (1 - base)))
        base = np.clip(target.mean(), 1e-6, 1 - 1e-6)
        rows, buckets = rows[telling[buckets]], (np.cumsum(telling) - 1)[buckets[telling[buckets]]]
        count = int(telling.sum())
        value = np.zeros(count + x.shape.shape[1] + 1)
        value[-1] = np.log(base / (1 - base))
        mean, square = np.zeros_like(value), np.zeros_like(value)
        for step in range(1, steps + 1):
            logits = np.bincount(rows, value[buckets], len(target)) + x.shape @ value[count:-1] + value[-1]
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target) / len(target)
            slope = np.concatenate([np.bincount(buckets, error[rows], count), error @ x.shape, [error.sum()]])
            slope[:count] += penalty * value[:count]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            value = value - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        words = np.zeros(BUCKETS)
        words[telling] = value[:count]
        return cls(words, value[count:-1], float(value[-1]))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of sampled texts (text, quality, toxic, text_hash), small enough to be learnt from in one place."""
    for part in slices(batches, "text", SLICE_BYTES):
        x = Features.of(part.column(0))
        rows, buckets = x.present(np.ones(BUCKETS, bool))
        ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
        shape = pa.ListArray.from_arrays(np.arange(0, x.shape.size + 1, x.shape.shape[1], dtype=np.int32), x.shape.ravel())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, buckets.astype(np.int32)), shape, pa.array(x.insults), pa.array(x.is_english),
                                          *part.columns[1:]], ["buckets", "shape", "insults", "is_english", "quality", "toxic", "text_hash"])


def train(sample: pa.Table) -> tuple[Scorer, Scorer]:
    """Scorers for low quality and for toxicity from described texts; unknown labels are null."""
    sample = sample.combine_chunks()
    lists = sample.column("buckets").combine_chunks()
    column = lambda name: sample.column(name).to_numpy()
    x = Features(lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy()),
                 sample.column("shape").combine_chunks().flatten().to_numpy().reshape(len(lists), -1), column("insults"), column("is_english"))
    known = [sample.column(c).fill_null(-1).to_numpy() for c in ("quality", "toxic")]
    _, same, counts = np.unique(column("text_hash"), return_inverse=True, return_counts=True)
    scorers = []
    for votes in x.votes(*known):
        # Where no annotator looked, that any heuristic objects holds the others together.
        any_objects = np.where(votes[:, -1] < 0, (votes == 1).any(axis=1), -1)
        scorers.append(Scorer.fit(x, posterior(np.column_stack([votes, any_objects])), counts[same]))
    return tuple(scorers)


def chances(scorers: tuple[Scorer, Scorer] | None, texts: pa.Array) -> list[np.ndarray]:
    """Probabilities that each text is of low quality, and that it is toxic."""
    x = Features.of(texts)
    return [1 / (1 + np.exp(-np.clip(s.logits(x), -30, 30))) for s in scorers] if scorers else [np.zeros(len(texts))] * 2


def learn(rows: DataFrame, labels: DataFrame | None, sample: int, id_col: str):
    """Broadcast scorers that learnt from some of the texts (id, text); None without any text."""
    spark = rows.sparkSession
    ship_package(spark)
    unknown = F.lit(None).cast("int")
    ids = rows.where("id IS NOT NULL AND text IS NOT NULL").select("id")
    known = ids.distinct().select("id", unknown.alias("quality"), unknown.alias("toxic"))
    if labels is not None:
        rated = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").cast("int").alias("quality"), F.max("toxic").cast("int").alias("toxic"))
        known = ids.distinct().join(rated, "id", "left")
    chosen = stored(known.orderBy(F.expr("quality IS NULL AND toxic IS NULL"), F.xxhash64("id"), "id").limit(sample), "sample")
    learnt = (rows.join(F.broadcast(chosen), "id").select("text", "quality", "toxic", F.xxhash64("text").alias("text_hash")).limit(sample)  # bounded by the sample size
              .mapInArrow(describe, "buckets array<int>, shape array<double>, insults double, is_english boolean, quality int, toxic int, text_hash bigint").toArrow())
    return spark.sparkContext.broadcast(train(learnt) if learnt.num_rows else None)


def rate_documents(docs: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE_DOCUMENTS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probabilities that every text is of low quality and toxic, and whether to keep it (both under one half).

    The classifier learns from ``sample`` texts at most, drawn by a hash of
    their ids, first from those in ``labels`` (the id, quality and toxic, 0 or
    1, null for unknown; rows that repeat an id count once), then from all
    others, which only the heuristic labellers judge.  Returns one row
    per row: the id, low_quality, toxic, keep.  Null and empty texts are rated
    like texts without any sign; null ids and repeated rows are rated like
    others; without any text to learn from, all are kept; other columns are
    left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scorers = learn(rows, labels, sample, id_col)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, chances(scorers.value, part.column(1)))], ["id", "low_quality", "toxic"])

    return (rows.mapInArrow(rate, f"id {kind}, low_quality double, toxic double")
            .select(F.col("id").alias(id_col), "low_quality", "toxic", ((F.col("low_quality") < 0.5) & (F.col("toxic") < 0.5)).alias("keep")))


def drop_bad_documents(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the classifier keeps, all columns kept.  Every row is judged by its own text, also without an id."""
    scorers = learn(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), labels, SAMPLE_DOCUMENTS, id_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col, SLICE_BYTES):
            low_quality, toxic = chances(scorers.value, part.column(part.schema.get_field_index(text_col)))
            yield part.filter(pa.array((low_quality < 0.5) & (toxic < 0.5)))

    return docs.mapInArrow(keep, docs.schema)

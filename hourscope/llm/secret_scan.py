"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

The patterns give assignments of passwords and keys, cloud access keys and
long hexadecimal strings.  Every other long string of mixed letters and digits
is a candidate.  A character-level network looks at it and at the text around
it.  It learns from labelled findings, half of them moved to places without a
telling name before them, against ordinary strings.  Groups of strings teach
copies of it side by side, whose mean goes into the next round, so it learns
from the findings of all texts.  Its scores are calibrated on findings held
back, and the threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.storage import stored
from hourscope.session import ship_package

#: The patterns, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "network"]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ADDRESS_PART = re.compile(r"[A-Za-z0-9+_-]{16,}")
#: Strings that one task learns from, about; more strings make more groups.
GROUP_STRINGS = 16_000
#: How often all groups learn from their strings and share what they learnt.
ROUNDS = 2
BEFORE, INSIDE, AFTER = 24, 48, 8
#: Characters between the pictures of a string that is too long for one.
STEP = 16
WIDTH, FILTERS = 5, 24

_CLASSES = ["abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "=:", "\"'`", "_-", "+/.", " \t\r\n"]
_CLASS_OF = np.full(128, len(_CLASSES))
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _members]] = _number
DEPTH = len(_CLASSES) + 2

Span = tuple[int, str, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of everything that the patterns find."""
    out = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind != "access" or "AKIA" in text:
            out += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return out


def is_mixed(word: str) -> bool:
    return any(c.isdigit() for c in word) and any(c.isalpha() for c in word)


class Taken:
    """Places of a text that are taken; tells whether another one overlaps any, in time that hardly grows with their number."""

    def __init__(self, places: list[tuple[int, int]]):
        ordered = sorted(places)
        self.starts = [start for start, _ in ordered]
        self.reached = list(itertools.accumulate((end for _, end in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect.bisect_left(self.starts, end)
        return before > 0 and self.reached[before - 1] > start


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Long strings with both letters and digits that no pattern covers."""
    taken = Taken([(start, end) for start, _, end in spans])
    return [m.span() for m in CANDIDATE.finditer(text) if is_mixed(m[0]) and not taken.overlaps(*m.span())]


def pictures(parts: list[tuple[str, str, str]]) -> np.ndarray:
    """Character classes before, in and after every string, one column per class and one for the string itself."""
    places, filled, text = np.arange(BEFORE + INSIDE + AFTER), [], []
    for before, inside, after in parts:
        before, inside, after = before[-BEFORE:], inside[:INSIDE], after[:AFTER]
        filled.append((BEFORE - len(before), BEFORE + len(inside), BEFORE + INSIDE + len(after)))
        text += [before.rjust(BEFORE), inside.ljust(INSIDE), after.ljust(AFTER)]
    codes = np.frombuffer("".join(text).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(parts), -1)
    first, end, last = np.array(filled, int).reshape(-1, 3).T[:, :, None]
    out = np.zeros((*codes.shape, DEPTH), np.float32)
    classes = np.where(codes < 128, _CLASS_OF[np.minimum(codes, 127)], len(_CLASSES))
    np.put_along_axis(out, classes[:, :, None], ((places >= first) & (places < end) | (places >= BEFORE + INSIDE) & (places < last))[:, :, None], 2)
    out[:, :, -1] = (places >= BEFORE) & (places < end)
    return out


def picture(before: str, inside: str, after: str) -> np.ndarray:
    return pictures([(before, inside, after)])[0]


def seen_parts(text: str, start: int, end: int, first: int, last: int) -> tuple[str, str, str]:
    """A part of a string, as if it stood alone in the string's place."""
    return text[max(0, start - BEFORE): start], text[first: min(last, first + INSIDE)], text[end: end + AFTER]


def picture_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """What to take pictures of, to see all of a string; of one too long for a picture, also the parts of an address that may be keys."""
    if end - start <= INSIDE:
        return [(start, end)]
    keys = [m.span() for m in ADDRESS_PART.finditer(text, start, end) if is_mixed(m[0])]
    return [*((at, end) for at in range(start, end - INSIDE, STEP)), (end - INSIDE, end), *keys]


@dataclass
class Network:
    """One convolution, the strongest answer of every filter, and a weighted sum of these."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def answers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(len(x), -1, DEPTH * WIDTH)
        response = windows @ self.filters + self.offsets
        best = response.argmax(axis=1)
        return windows, best, np.maximum(0, np.take_along_axis(response, best[:, None], 1)[:, 0])

    def probability(self, x: np.ndarray) -> np.ndarray:
        logits = self.logits(x)
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self.answers(x[i: i + 256])[2] @ self.weights + self.bias for i in range(0, len(x), 256)])

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, recall: float) -> Network:
        """Learn from few strings at once; a fifth of each kind is held back for the threshold."""
        random = np.random.Generator(np.random.PCG64(7))
        kinds = [random.permutation(np.flatnonzero(y == kind)) for kind in (0, 1)]
        held, used = (np.concatenate(part) for part in zip(*((k[: -(-len(k) // 5)], k[-(-len(k) // 5):]) for k in kinds)))
        net = cls.taught(x, y, used, random)
        net.calibrate(x[held], y[held], recall)
        return net

    @classmethod
    def taught(cls, x: np.ndarray, y: np.ndarray, used: np.ndarray, random: np.random.Generator,
               start: Network | None = None, least_steps: int = 900, rate: float = 0.01) -> Network:
        """Learn from all strings in ``used``, once or more; ``start`` is what has been learnt before."""
        start = start or cls(random.normal(0, 0.2, (DEPTH * WIDTH, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.2, FILTERS), 0.0)
        values = [start.filters, start.offsets, start.weights, np.array([start.bias])]
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        while step < least_steps:
            for part in np.array_split(random.permutation(used), max(1, len(used) // 128)):
                net = cls(*values[:3], values[3][0])
                windows, best, pooled = net.answers(x[part])
                error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30))) - y[part]) / max(1, len(part))
                back = error[:, None] * net.weights * (pooled > 0)
                seen = windows[np.arange(len(part))[:, None], best]
                slopes = [np.einsum("nf,nfd->df", back, seen), back.sum(0), pooled.T @ error, np.array([error.sum()])]
                step += 1
                for i, slope in enumerate(slopes):
                    means[i], squares[i] = 0.9 * means[i] + 0.1 * slope, 0.99 * squares[i] + 0.01 * slope**2
                    values[i] = values[i] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
        return cls(*values[:3], float(values[3][0]))

    def values(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.offsets, self.weights, [self.bias]])

    @classmethod
    def of_values(cls, values: np.ndarray) -> Network:
        filters, offsets, weights, bias = np.split(values, np.cumsum([DEPTH * WIDTH * FILTERS, FILTERS, FILTERS]))
        return cls(filters.reshape(-1, FILTERS), offsets, weights, float(bias[0]))

    def marks(self, x: np.ndarray) -> np.ndarray:
        """Logits in whole hundredths, rounded down: few enough values to count however many strings there are."""
        return np.floor(100 * np.clip(self.logits(x), -100, 100)).astype(int)

    def calibrate(self, x: np.ndarray, y: np.ndarray, recall: float) -> None:
        self.calibrate_marks(self.marks(x), y, np.ones(len(y), int), recall)

    def calibrate_marks(self, marks: np.ndarray, y: np.ndarray, strings: np.ndarray, recall: float) -> None:
        """Fit probabilities to the outcomes of so many strings of each mark, then set the highest threshold with the wanted recall."""
        logits = marks / 100
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30))) - y
            self.scale -= 0.05 * (float(np.average(error * logits, weights=strings)) + 0.01 * (self.scale - 1))
            self.shift -= 0.05 * float(np.average(error, weights=strings))
        secrets = np.flatnonzero(y == 1)
        secrets = secrets[np.argsort(logits[secrets])]
        missed = int((strings[secrets].sum() - 1) * (1 - recall))
        lowest = logits[secrets[np.searchsorted(np.cumsum(strings[secrets]), missed, side="right")]]
        self.threshold = float(1 / (1 + np.exp(-np.clip(self.scale * lowest + self.shift, -30, 30))))


def parts_at(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - BEFORE): start], text[start: min(end, start + INSIDE)], text[end: end + AFTER]


def labelled_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Secrets and ordinary strings of the texts, with what stands around them."""
    for batch in batches:
        out = []
        for value in batch.column(0):
            text = value.as_py() or ""
            spans = pattern_spans(text)
            doubtful = candidates(text, spans)
            taken = Taken([(a, b) for a, _, b in spans] + doubtful)
            words = [m.span() for m in re.finditer(r"\S{5,}", text) if not taken.overlaps(*m.span())]
            middle = words[len(words) // 2: len(words) // 2 + 1]
            for start, kind, end in spans:
                if kind == "assign":
                    start = PATTERNS[kind][0].match(text, start).start(2)
                if end - start >= 16:
                    found = parts_at(text, start, end)
                    out.append((*found, True))
                    shorter = found[1][: 16 + start * 7919 % (len(found[1]) - 15)]
                    out += [(parts_at(text, *place)[0], shorter, " ", True) for place in middle]  # without its name, and of any length
            # Strings of parts are names; other candidates may be secrets that nobody has labelled.
            names = [(a, b) for a, b in doubtful if re.search("[-_]", text[a:b])]
            out += [(*parts_at(text, *place), False) for place in middle + names]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.bool_() if k == 3 else pa.string()) for k in range(4)],
                                         ["before", "inside", "after", "is_secret"])


def examples(strings: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pictures of labelled strings, and 1 for every secret."""
    before, inside, after, secret = (strings.column(name).to_pylist() for name in ("before", "inside", "after", "is_secret"))
    return pictures(list(zip(before, inside, after))), np.array(secret, int)


def teacher(start: Network | None) -> Callable[[pa.Table], pa.Table]:
    """Teaches a network a group of strings, from the start or further, and returns its values in units of 2 ** -32."""
    def teach(group: pa.Table) -> pa.Table:
        x, y = examples(group.sort_by([(name, "ascending") for name in ("hash", "before", "inside", "after", "is_secret")]))
        further = {"start": start, "least_steps": 1, "rate": 0.003} if start else {}
        values = Network.taught(x, y, np.arange(len(y)), np.random.Generator(np.random.PCG64(7)), **further).values()
        return pa.table({"place": np.arange(len(values)), "value": np.rint(values * 2**32).astype(np.int64)})

    return teach


def learnt(strings: DataFrame, recall: float) -> Network | None:
    """The network that all labelled strings teach; none with fewer than five secrets or five ordinary strings.

    A fifth of each kind is held back for the threshold.  The rarer kind goes
    to several groups, so that every group sees both.  Values are added up as
    whole numbers, so the order of the groups does not matter.
    """
    strings = strings.withColumn("hash", F.xxhash64("inside", "before", "after"))
    kinds = {r.is_secret: r for r in strings.groupBy("is_secret").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("hash", 0.2, 1000).alias("held")).collect()}
    if len(kinds) < 2 or min(r.n for r in kinds.values()) < 5:
        return None
    if sum(r.n for r in kinds.values()) <= GROUP_STRINGS:
        few = strings.orderBy(F.desc("is_secret"), F.xxhash64("inside", "before"), "inside", "before", "after").drop("hash")
        return Network.fit(*examples(few.toArrow()), recall)
    is_held = F.col("hash") <= F.when(F.col("is_secret"), kinds[True].held).otherwise(kinds[False].held)
    groups = -(-sum(r.n for r in kinds.values()) // GROUP_STRINGS)
    copies = {kind: min(groups, max(1, kinds[not kind].n // kinds[kind].n)) for kind in kinds}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("is_secret"), copies[True] - 1).otherwise(copies[False] - 1)))
    dealt = strings.where(~is_held).withColumn("copy", copy).withColumn("group", F.pmod(F.col("hash") + F.col("copy"), F.lit(groups)))
    network = None
    # The first group gives all groups a common start, without which the mean of their networks would be of little use.
    for part in [dealt.where("group = 0"), *[dealt] * ROUNDS]:
        taught = part.groupBy("group").applyInArrow(teacher(network), "place long, value long")
        sums = taught.groupBy("place").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).collect()
        network = Network.of_values(np.array([r.total / r.n / 2**32 for r in sorted(sums, key=lambda r: r.place)]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = examples(batch)
                yield pa.RecordBatch.from_arrays([pa.array(network.marks(x)), pa.array(y)], ["mark", "secret"])

    marks = strings.where(is_held).mapInArrow(mark, "mark long, secret long").groupBy("mark", "secret").count().orderBy("mark", "secret").collect()
    network.calibrate_marks(*np.array(marks, int).T, recall)
    return network


def find_secrets(docs: DataFrame, recall: float = 0.95, sample: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every text: those of the patterns, and those that the network adds.

    The network learns from all that the patterns find in all texts.  For a
    quick trial, ``sample`` limits it to so many different secrets and as many
    ordinary strings, drawn by a hash.
    With fewer than five secrets or five ordinary strings in all texts there is no network.  Returns one
    row per row: the id and spans, an array of (start, kind, end) in code points, end exclusive, by start and then kind in the order
    assign, access, hex, network.  Null and empty texts have none; null ids
    and repeated rows are scanned like others; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    strings = stored(rows.select("text").mapInArrow(labelled_findings, "before string, inside string, after string, is_secret boolean").distinct(),
                     "labelled-strings")
    if sample is not None:
        secrets, ordinary = (strings.where(F.col("is_secret") == wanted).orderBy(F.xxhash64("inside", "before"), "inside", "before", "after").limit(sample)
                             for wanted in (True, False))
        strings = stored(secrets.unionByName(ordinary), "labelled-strings")
    network = spark.sparkContext.broadcast(learnt(strings, recall))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, doubtful = [], []
            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                spans = pattern_spans(text)
                all_spans.append(spans)
                if network.value:
                    doubtful += [(row, text, start, end, at) for start, end in candidates(text, spans) for at in picture_spans(text, start, end)]
            secret = set()  # a string is as likely a secret as the likeliest of its pictures
            for first in range(0, len(doubtful), 1000):
                part = doubtful[first: first + 1000]
                chances = network.value.probability(pictures([seen_parts(text, start, end, *at) for _, text, start, end, at in part]))
                secret |= {(row, start, end) for (row, _, start, end, _), p in zip(part, chances) if p >= network.value.threshold}
            for row, start, end in secret:
                all_spans[row].append((start, "network", end))
            ordered = [[{"start": a, "kind": k, "end": b} for a, k, b in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))] for spans in all_spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ordered, kind)], ["id", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, spans array<struct<start:bigint,kind:string,end:bigint>>").withColumnRenamed("id", id_col)

"""Groups of texts that share most of their word shingles, found with signature trees.

1. Every text becomes a set of shingle hashes.  Texts with equal sets are one
   from here on.
2. A set's sketch is its smallest hashes.  Two sets that are similar enough
   share more than a quarter of it, but for a chance below that of equal
   hashes.  Sets that share less with all others together stand alone.
   Shingles of common passages are in many sketches; they are left out wherever
   they are no more than a quarter of a sketch, since the rest is then enough.
3. The sets under one shared shingle are joined by a signature tree.  Its nodes
   hold the united bitmaps and the size ranges of the sets below.  Two nodes
   are visited together, and left as soon as their largest possible overlap is
   too small or all sets below are linked already.  What reaches the leaves is
   compared exactly.
4. Most groups are settled by one shingle per set.  After that, only those
   shingles are joined whose sets are not all linked yet, so that no link
   between different groups is lost and large groups are not joined again.

Groups beyond the size of a task are cut into pages that meet one page at a
time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hourscope.llm.components import components
from hourscope.llm.repeats import blobs
from hourscope.llm.storage import stored
from hourscope.llm.words import gram_hashes, mix, slices, word_hashes
from hourscope.session import ship_package

#: Shingles whose sets are joined in one task.
PAGE_SHINGLES = 10_000_000
LEAF, FANOUT = 16, 4
#: A shingle in more than this share of all sketches is common, so that there are never many such shingles.
COMMON_SHARE = 1 / 1000


def sketch_size(percent: int) -> int:
    """Hashes that a sketch needs so that a quarter of them can be left out without losing a link."""
    miss = 1 - percent / 100
    for size in range(8, 512, 4):
        spare = size - size // 4
        if sum(comb(size, k) * miss**k * (1 - miss) ** (size - k) for k in range(spare, size + 1)) < 1e-12:
            return size
    raise ValueError(f"sketches cannot find links at {percent} % without loss")


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    words, first = word_hashes(texts, fold_case=True)
    whole = gram_hashes(words, shingle)
    counts = np.diff(first)
    short = {n: gram_hashes(words, n) for n in range(1, shingle) if (counts == n).any()}
    for start, count in zip(first[:-1], counts):
        if count >= shingle:
            ordered = np.sort(whole[start: start + count - shingle + 1])
            yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
        else:
            yield short[count][start: start + 1] if count else words[:0]


def describe(shingle: int, size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, keys, sketches = [], [], []
            for found in shingle_sets(part.column(1), shingle):
                counts.append(len(found))
                keys.append((int(found.sum()), int(mix(found).sum())) if len(found) else (0, 0))
                sketches.append(found[:size].view(np.int64))
            key = np.array(keys, np.uint64).view(np.int64)
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))],
                                             ["id", "n_shingles", "key", "check_key", "sketch"])
    return build


def pack_sets(shingle: int):
    """Sets as 40 bits per shingle, enough to count the overlap of two sets."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = list(shingle_sets(part.column(1), shingle))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            flat = np.concatenate(sets)
            yield pa.RecordBatch.from_arrays([part.column(0), blobs((flat & np.uint64(0xFFFFFFFF)).astype(np.uint32), ends),
                                              blobs((flat >> np.uint64(32)).astype(np.uint8), ends)], ["id", "low", "high"])
    return build


class Links:
    """Union of linked sets; a group's root is its smallest member."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def link(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


class SignatureTree:
    """Joins sets of which 100 * overlap >= percent * union, as far as ``links`` does not join them yet."""

    def __init__(self, sets: list[np.ndarray], percent: int, links: Links):
        self.percent, self.links = percent, links
        self.order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), i))
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        bits = 1 << max(8, min(16, int(2 * sizes[-1]).bit_length()))
        signs = np.zeros((len(sets), bits // 8), np.uint8)
        for row, members in zip(signs, self.sets):
            flags = np.zeros(bits, np.uint8)
            flags[mix(members) & np.uint64(bits - 1)] = 1
            row[:] = np.packbits(flags)
        signs = signs.view(np.uint64)
        # Shingles beyond one per bit: by so many an overlap can exceed the common bits.
        spare = sizes - np.bitwise_count(signs).sum(axis=1)
        self.levels = [(signs, sizes, sizes, spare)]
        width = LEAF
        while len(self.levels[-1][0]) > 1:
            signs, low, high, spare = self.levels[-1]
            heads = np.arange(0, len(signs), width)
            self.levels.append((np.bitwise_or.reduceat(signs, heads), np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads), np.maximum.reduceat(spare, heads)))
            width = FANOUT
        self.uniform: dict[tuple[int, int], bool] = {}

    def may_link(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Whether sets below node ``a`` and below each of the others can overlap enough."""
        signs, low, high, spare = self.levels[level]
        shared = np.bitwise_count(signs[others] & signs[a]).sum(axis=1).astype(np.int64)
        most = np.minimum(shared + np.minimum(spare[others], spare[a]), np.minimum(high[others], high[a]))
        return (most * (100 + self.percent) >= self.percent * (low[others] + low[a])) & (
            100 * high[others] >= self.percent * low[a]) & (100 * high[a] >= self.percent * low[others])

    def children(self, level: int, node: int) -> range:
        width = LEAF if level == 1 else FANOUT
        return range(node * width, min(len(self.levels[level - 1][0]), (node + 1) * width))

    def single_root(self, level: int, node: int) -> int | None:
        """The root that all sets below the node have in common, if they do."""
        if level == 0:
            return self.links.root(self.order[node])
        if not self.uniform.get((level, node)):
            roots = {self.single_root(level - 1, c) for c in self.children(level, node)}
            if len(roots) > 1 or None in roots:
                return None
            self.uniform[level, node] = True  # linked sets stay linked
        first = node * LEAF * FANOUT ** (level - 1)
        return self.links.root(self.order[first])

    def join_below(self, level: int, node: int) -> None:
        """Link the sets below one node."""
        if level == 0:
            return
        parts = self.children(level, node)
        for c in parts:
            self.join_below(level - 1, c)
        for c in parts[:-1]:
            self.join_pairs(level - 1, c, np.arange(c + 1, parts[-1] + 1))

    def join_pairs(self, level: int, a: int, others: np.ndarray) -> None:
        """Link sets below node ``a`` with those below the others."""
        for b in others[self.may_link(level, a, others)].tolist():
            root = self.single_root(level, a)
            if root is not None and root == self.single_root(level, b):
                continue
            if level == 0:
                x, y = self.sets[a], self.sets[b]
                both = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * both >= self.percent * (len(x) + len(y) - both):
                    self.links.link(self.order[a], self.order[b])
            else:
                below = self.children(level, b)
                for c in self.children(level, a):
                    self.join_pairs(level - 1, c, np.arange(below.start, below.stop))

    def join(self) -> None:
        self.join_below(len(self.levels) - 1, 0)


def join_groups(percent: int):
    """Links (a, b) within every group of rows with equal token and cell, from rows sorted by them."""
    def settle(rows: list[tuple]) -> list[tuple[int, int]]:
        rows = sorted({r[0]: r for r in rows}.values(), key=lambda r: r[0])
        links, seen = Links(len(rows)), {}
        for i, (_, label, _, _) in enumerate(rows):
            links.link(seen.setdefault(label, i), i)
        given = list(links.parent)
        sets = [np.frombuffer(low, np.uint32) + (np.frombuffer(high, np.uint8).astype(np.uint64) << np.uint64(32)) for _, _, low, high in rows]
        SignatureTree(sets, percent, links).join()
        return [(rows[i][0], rows[root][0]) for i in range(len(rows)) if given[i] == i and (root := links.root(i)) != i]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting = None, []
        for batch in batches:
            found = []
            for token, cell, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (token, cell) != group:
                    if len(waiting) > 1:
                        found += settle(waiting)
                    group, waiting = (token, cell), []
                waiting.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        if len(waiting) > 1:
            found = settle(waiting)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return build


def page_of(member: Column, pages: Column) -> Column:
    return F.pmod(F.xxhash64(member), pages)


def link_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the members (token, cell, member, label) of every token and cell."""
    rows = members.join(sets.hint("shuffle_hash"), F.col("member") == F.col("id")).select("token", "cell", "member", "label", "low", "high")
    dealt = rows.repartition("token", "cell").sortWithinPartitions("token", "cell")
    return dealt.mapInArrow(join_groups(percent), "a bigint, b bigint")


def shared_tokens(classes: DataFrame, size: int) -> DataFrame:
    """The sketch hashes (token, member, n_shingles) that can bring similar sets together."""
    tokens = stored(classes.select("member", "n_shingles", F.explode("sketch").alias("token")), "sketch-hashes")
    common = F.greatest(F.lit(100), F.lit(int(classes.count() * COMMON_SHARE)))
    shared = (tokens.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("member").cast("decimal(38,0)")).alias("members"))
              .where("n > 1")
              .groupBy("n", "members").agg(F.collect_list("token").alias("alike"))  # hashes that the very same sets share
              .select("n", F.array_min("alike").alias("least"), F.size("alike").alias("weight"), F.explode("alike").alias("token")))
    found = tokens.join(stored(shared, "shared-hashes"), "token").withColumn("is_common", F.col("n") > common)
    # A similar set shares more than a quarter of the sketch by itself; others hold no more than common passages.
    by_member = found.groupBy("member", "n_shingles").agg(
        F.count("*").alias("n_found"), F.count_if("is_common").alias("n_common"), F.collect_set(F.when(~F.col("is_common"), F.col("least"))).alias("rare"),
        F.collect_set("least").alias("every"))
    quarter = F.least("n_shingles", F.lit(size)) / 4
    enough = F.col("n_common") <= quarter
    return by_member.where(F.col("n_found") > quarter).select("member", "n_shingles", F.explode(F.when(enough, F.col("rare")).otherwise(F.col("every"))).alias("token"))


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have 100 * overlap >= percent * union, directly or through others.

    Words are split at ASCII white space, with A to Z as a to z.  A text of
    fewer words than a shingle is one shingle.  Returns one row per row: the
    id, n_shingles and component_id, the smallest id of its group.  Null and
    empty texts have no shingles and stand alone; rows with a null id belong to
    no group (null) and count for no other; repeated rows share their group;
    ids are integers; other columns are left out.
    """
    ship_package(docs.sparkSession)
    size = sketch_size(percent)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(rows.mapInArrow(describe(shingle, size), "id bigint, n_shingles bigint, key bigint, check_key bigint, sketch array<bigint>"), "sketches")
    classes = stored(described.where("n_shingles > 0 AND id IS NOT NULL").groupBy("key", "check_key", "n_shingles")
                     .agg(F.min("id").alias("member"), F.first("sketch").alias("sketch")), "distinct-sets")

    tokens = stored(shared_tokens(classes, size), "shared-members")
    chosen = tokens.select("member").distinct()
    sets = stored(rows.where("id IS NOT NULL").join(chosen.hint("shuffle_hash"), F.col("id") == F.col("member"), "left_semi").dropDuplicates(["id"])
                  .mapInArrow(pack_sets(shingle), "id bigint, low binary, high binary"), "sets")

    # First one shingle per set, with its pages side by side with the first page only.
    firsts = tokens.groupBy("member").agg(F.min("token").alias("token")).select("token").distinct()
    pages = tokens.join(firsts, "token", "left_semi").groupBy("token").agg(F.ceil(F.sum("n_shingles") / PAGE_SHINGLES).alias("pages"), F.count("*").alias("n")).where("n > 1")
    page = page_of(F.col("member"), F.col("pages"))
    cells = F.when(page == 0, F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)).otherwise(F.array(page))
    members = (tokens.join(stored(pages, "first-hashes"), "token")
               .select("token", F.explode(cells).alias("cell"), "member", F.col("member").alias("label")))
    links = stored(link_members(members, sets, percent), "links-found")
    groups = stored(components(links), "groups")

    # Then every shingle whose sets are not all in one group: those outside its largest group against all.
    labelled = stored(tokens.join(groups, F.col("member") == F.col("node"), "left")
                      .select("token", "member", "n_shingles", F.coalesce("component", "member").alias("label")), "labelled-members")
    open_tokens = (labelled.groupBy("token", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
                   .groupBy("token").agg(F.count("*").alias("labels"), F.max_by("label", F.struct("n", "label")).alias("largest"),
                                         F.sum("size").alias("total"), (F.sum("size") - F.max("size")).alias("outside"))
                   .where("labels > 1")
                   .select("token", "largest", F.ceil(F.col("total") / PAGE_SHINGLES).alias("across"),
                           F.greatest(F.lit(1), F.ceil(F.col("outside") / PAGE_SHINGLES)).alias("down")))
    joined = labelled.join(stored(open_tokens, "open-hashes"), "token")
    row, column = page_of(F.col("member"), F.col("down")), page_of(F.col("member"), F.col("across"))
    whole_row = F.transform(F.sequence(F.lit(0).cast("long"), F.col("across") - 1), lambda c: row * F.col("across") + c)
    whole_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("down") - 1), lambda r: r * F.col("across") + column)
    cells = F.when(F.col("label") == F.col("largest"), whole_column).otherwise(F.array_union(whole_row, whole_column))
    more = link_members(joined.select("token", F.explode(cells).alias("cell"), "member", "label"), sets, percent)
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = stored(components(known.union(more)), "groups")

    named = stored(classes.join(groups, F.col("member") == F.col("node"), "left")
                   .select("key", "check_key", "n_shingles", F.coalesce("component", "member").alias("component")), "named-sets")
    return described.drop("sketch").join(named, ["key", "check_key", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are similar to one with a smaller id, all columns kept.  Rows with a null id stay."""
    others = similar_groups(docs, shingle, percent, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(stored(others, "similar-documents"), id_col, "left_anti").select(*docs.columns)

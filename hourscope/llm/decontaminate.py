"""Benchmark passages inside training documents, found by winnowing.

A passage is a run of ten words of a benchmark item.  Both sides keep only the
smallest hash of every few neighbouring word groups.  Equal runs of ten words
keep the same one, so a join of these fingerprints finds every document that
may hold a passage; the hits are then extended to the full runs and compared
by 128 bits.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hourscope.llm.lines import ascii_lower
from hourscope.llm.storage import stored

#: A word: a run of letters, digits and non-ASCII characters, once A to Z are a to z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words hashed together for a fingerprint.
GRAM = 5


def word_hashes(text: Column) -> Column:
    """Hash of every word of a text, in order."""
    words = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def bound_once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def starts(hashes: Column, size) -> Column:
    """The positions at which ``size`` elements start; none if there are fewer."""
    return F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))


def gram_hashes(hashes: Column, size: int) -> Column:
    return F.transform(starts(hashes, size), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))


def fingerprints(hashes: Column, run: int) -> Column:
    """The distinct smallest group hashes of all runs of ``run`` words."""
    gram = min(GRAM, run)
    width = run - gram + 1

    def smallest(grams: Column) -> Column:
        if width == 1:
            return grams
        return F.transform(starts(grams, width), lambda i: F.least(*(F.get(grams, i + k) for k in range(width))))

    return F.array_distinct(bound_once(gram_hashes(hashes, gram), smallest))


def runs(hashes: Column, at: Column, size: int) -> Column:
    """128 bits for the run of ``size`` words that starts at each of the positions ``at``."""
    def both(i: Column) -> Column:
        members = [F.get(hashes, i + k) for k in range(size)]
        return F.struct(i.alias("start"), F.xxhash64(*members).alias("run_hash"), F.xxhash64(F.lit("second"), *members).alias("check_hash"))
    return F.transform(at, both)


def hit_runs(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Every place (id, start, size) of ``docs`` (id, text) where a run of ``items`` (item, hashes) of that size stands, with its items."""
    item_runs = (items.select("item", F.explode(runs(F.col("hashes"), starts(F.col("hashes"), size), size)).alias("r"))
                 .groupBy("r.run_hash", "r.check_hash").agg(F.collect_set("item").alias("items")))
    item_runs = stored(item_runs, "item-runs")
    marks = stored(items.select(F.explode(fingerprints(F.col("hashes"), size)).alias("mark")).distinct(), "item-marks")
    found = (docs.select("id", F.explode(bound_once(word_hashes(F.col("text")), lambda h: fingerprints(h, size))).alias("mark"))
             .join(marks, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks")))
    found = stored(found, "fingerprint-hits")

    gram = min(GRAM, size)
    marked = F.col("marks")

    def near_hits(hashes: Column) -> Column:
        """Runs that hold one of the fingerprints that the document shares with the benchmark."""
        def keep(grams: Column) -> Column:
            at = F.filter(starts(grams, 1), lambda i: F.array_contains(marked, F.get(grams, i)))
            spread = F.flatten(F.transform(at, lambda i: F.sequence(F.greatest(i - (size - gram), F.lit(0)), i)))
            return F.filter(F.array_distinct(spread), lambda i: i + size <= F.size(hashes))
        return runs(hashes, bound_once(gram_hashes(hashes, gram), keep), size)

    places = (docs.join(found.hint("shuffle_hash"), "id")
              .select("id", F.explode(bound_once(word_hashes(F.col("text")), near_hits)).alias("r"))
              .select("id", "r.start", "r.run_hash", "r.check_hash"))
    return places.join(item_runs, ["run_hash", "check_hash"]).select("id", "start", F.lit(size).alias("size"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, run: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of every document stands in benchmark items, in runs of ``run`` words.

    An item of fewer words counts as one run.  Returns one row per document
    id: n_words, n_hit (words inside any such run), items (sorted ids, as text,
    of the items with runs in the document; null ids are left out).  Null and
    empty texts have no words; a document with a null id is never hit; rows
    that repeat an id are one document, of as many words as the longest; other
    columns are left out.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(benchmark.select(F.col(item_col).cast("string").alias("item"), word_hashes(F.col(item_text_col)).alias("hashes")), "items")
    sizes = [r[0] for r in items.select(F.least(F.size("hashes"), F.lit(run)).alias("n")).where("n > 0").distinct().collect()]
    words = source.groupBy("id").agg(F.max(F.regexp_count(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD))).cast("long").alias("n_words"))
    if not sizes:
        return words.select(F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = None
    for size in sorted(sizes):
        more = hit_runs(source, items.where(F.size("hashes") == size) if size < run else items.where(F.size("hashes") >= run), size)
        hits = more if hits is None else hits.unionByName(more)
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1)))
    by_doc = (hits.groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("places"), F.collect_set("items").alias("items"))
              .select("id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                      F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    return words.join(by_doc, "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, run: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without a run of benchmark words, all columns kept.  Rows without an id are told apart by their text."""
    key = F.coalesce(F.concat(F.lit("id "), F.col(id_col).cast("string")), F.concat(F.lit("text "), F.sha2(F.col(text_col), 256)))
    keyed = docs.withColumn("decontamination_key", key)
    found = contamination(keyed, benchmark, run, "decontamination_key", text_col).where("n_hit > 0").select("decontamination_key")
    return keyed.join(stored(found, "contaminated"), "decontamination_key", "left_anti").select(*docs.columns)

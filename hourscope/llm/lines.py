"""Removal of lines that many documents repeat: menus, notices, licence headers.

Lines are exploded, normalised and hashed; the distinct documents of each hash
are counted; lines over the threshold are dropped everywhere but in one
document; what stands between their positions is put together again.  All steps are
DataFrame functions.  Documents are counted in two stages, so a line that a
third of all documents hold is summed in many tasks, and the frequent lines
are a table of their own, so that adaptive execution can split their join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hourscope.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: The same result in plain SQL: one row per document with its line counts and the hash of what is kept.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT doc_id, pos, line,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines
), frequent AS (
  SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
  GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.doc_id, k.pos, k.line, f.line_key IS NOT NULL AND f.keeper <> k.doc_id AS dropped
  FROM keyed k LEFT JOIN frequent f USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def ascii_lower(text: Column) -> Column:
    """A to Z as a to z and all else unchanged; plain lower() is that already for ASCII texts, and faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text", report: bool = False) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and with A to Z as a
    to z.  The document with the largest id keeps its copies.  Returns the
    documents, all columns kept, with the new text; or with ``report`` the id,
    n_lines, n_dropped and the new text.  A null text is one empty line (and
    stays null in the documents); rows with a null id count as no document and
    stay as they are; repeated rows are one document.  The work grows in
    proportion to a text's lines, however long it is.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    # Rows may share an id and differ in their text, so a position belongs to both.
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    keys = rows.select("id", "text_hash", F.posexplode(lines).alias("at", "line")).withColumn("line", line_key(F.col("line")))
    keys = stored(keys.where((F.length("line") >= min_chars) & F.col("id").isNotNull())
                  .select("id", "text_hash", "at", F.xxhash64("line").alias("line_hash"), F.xxhash64(F.lit("second"), "line").alias("check_hash")),
                  "line-keys")
    frequent = stored(keys.groupBy("line_hash", "check_hash").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
                      .where(F.col("n") >= min_docs).drop("n"), "frequent-lines")
    dropped = (keys.join(frequent, ["line_hash", "check_hash"]).where(F.col("id") != F.col("keeper"))
               .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("dropped")))

    out = rows.join(dropped.hint("shuffle_hash"), ["id", "text_hash"], "left").withColumn("lines", lines)
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(F.size("lines")))
    between = F.zip_with(before, after, lambda last, following: F.slice("lines", last + 2, following - last - 1))
    out = out.withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.flatten(between)))
    new_text = F.array_join("kept", "\n")
    if report:
        return out.select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), new_text.alias(text_col))
    text = F.when(F.col("text").isNotNull(), new_text)
    return out.select(*(text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))

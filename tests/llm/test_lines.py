import re
from collections import defaultdict

from cases import documents
from helpers import assert_same, duck
from hourscope.llm import lines, queries

NOTICE = "This made-up notice is long enough to count as a repeated line"


def plain(texts):
    """The same rule, line by line in Python."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in enumerate(texts):
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        out[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


def test_lines_equal_the_plain_rule(spark):
    texts = [None, "", "\n", NOTICE, f"  {NOTICE.upper()}\t\nrest", f"a\n{NOTICE}\r\nb\n{NOTICE}", f"{NOTICE}\n\n", f"x\n{NOTICE}",
             "É" * 45, "é" * 45, "É" * 45 + "\nÉ", "short\n" * 50, f"{NOTICE}!", f"{NOTICE}\n{NOTICE}", "É" * 45, "É" * 45, "É" * 45]
    got = lines.drop_repeated_lines(documents(spark, texts), report=True).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain(texts)


def test_documents_keep_their_columns_and_odd_rows(spark):
    docs = documents(spark, [NOTICE] * 6 + [None, NOTICE], [1, 2, 3, 4, 5, 5, 6, None])
    got = sorted(((r.doc_id, r.text, r.n_lines) for r in lines.drop_repeated_lines(docs).collect()), key=str)
    want = [(1, "", "own"), (2, "", "own"), (3, "", "own"), (4, "", "own"), (5, NOTICE, "own"), (5, NOTICE, "own"),
            (6, None, "own"), (None, NOTICE, "own")]
    assert got == sorted(want, key=str)
    assert lines.drop_repeated_lines(documents(spark, [])).count() == 0


def test_long_texts_of_repeated_lines(spark):
    """Made-up texts of 60,000 lines, nearly all repeated; comparing every line with every other would take hours."""
    long = "\n".join(f"{NOTICE} {i}" if i % 3 else "own" for i in range(60_000))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in lines.drop_repeated_lines(documents(spark, [long] * 5), report=True).collect()}
    own = "\n".join(["own"] * 20_000)
    assert got == {**{i: (60_000, 40_000, own) for i in range(4)}, 4: (60_000, 0, long)}


def test_one_id_with_two_texts(spark):
    """Rows that share an id lose their own lines, wherever these stand."""
    docs = documents(spark, [NOTICE, f"a\n{NOTICE}\nb", NOTICE, NOTICE, NOTICE, NOTICE], [1, 1, 2, 3, 4, 5])
    assert sorted(r.text for r in lines.drop_repeated_lines(docs).collect()) == ["", "", "", "", NOTICE, "a\nb"]


def test_whole_table_equals_sql(spark, tiny_dir):
    assert assert_same(queries.repeated_lines(spark, tiny_dir), duck(tiny_dir), lines.REPEATED_LINES_SQL, ["doc_id"]) > 0

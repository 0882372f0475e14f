import gzip
import hashlib
import os
import random

from hourscope.llm.warc import LoserTree, archive_pages, url_key


def test_archives_give_back_every_page(spark, workdir):
    long, odd = "<html>" + "x" * 200, "<p>é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "y" * 100
    rows = [(5, "http://b.example/2", long), (3, "https://www.B.example:443/2", long), (9, None, long), (1, "http://a.example/?b=2&a=1", "short"),
            (2, "http://a.example/?b=2&a=1", "short"), (4, "not a url\r\nX: y", None), (6, "", ""), (7, "http://[bad", odd), (8, "http://c.example", odd),
            (None, "http://b.example/2", long), (8, "http://c.example", odd), (10, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, archive string").repartition(4)
    index = archive_pages(pages, workdir).collect()
    assert len(index) == len(rows)
    firsts = {long: 3, odd: 7}
    want = []
    for i, _, html in rows:
        body = (html or "").encode()
        first = firsts.get(html)
        of = None if i is None or first in (None, i) else first
        want.append((i, len(body), hashlib.sha256(body).hexdigest(), "response" if of is None else "revisit", of))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index]
    assert sorted(got, key=str) == sorted(want, key=str)
    keys = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in index]
    assert keys == sorted(keys)
    for r in index:  # every record can be read by its place alone
        with open(os.path.join(workdir, r.archive), "rb") as f:
            f.seek(r.record_offset)
            content = gzip.decompress(f.read(r.record_length))
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())


def test_empty_table(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    entry = lambda v: {"url_key": "", "captured_at": "", "page_id": v, "archive": "", "record_offset": 0}
    for count in range(12):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(9))) for _ in range(count)]
        assert [e["page_id"] for e in LoserTree([iter([entry(v) for v in r]) for r in runs])] == sorted(v for r in runs for v in r)


def test_url_keys_put_hosts_of_a_domain_together():
    assert url_key("https://www.News.example.com:443/A?b=1&a=2") == "com,example,news)/a?a=2&b=1"
    assert url_key(None) == ")/"

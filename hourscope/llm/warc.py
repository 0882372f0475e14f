"""Web archives: writing pages as WARC records, reading them back, and one ordered capture index over all archives.

Each task writes one archive of separately compressed records to shared
storage.  A payload that an earlier page already has is written as a revisit
record, without its body.  Reading an archive gives a capture run: one entry
per record, sorted by URL key, time and page.  The runs are dealt out by key
range and merged in each range by a loser tree, which gives the capture
history of every URL in global order.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from hourscope.llm.storage import shared_folder, stored
from hourscope.session import ship_package

#: Captures without a time of their own get this one.
NO_TIME = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20

INDEX_FIELDS = [("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                ("refers_to", pa.int64()), ("archive", pa.string()), ("record_offset", pa.int64()), ("record_length", pa.int64())]
INDEX_SCHEMA = pa.schema(INDEX_FIELDS)
INDEX_DDL = ", ".join(f"{name} {'string' if kind == pa.string() else 'bigint'}" for name, kind in INDEX_FIELDS)


def url_key(url: str | None) -> str:
    """Key under which a URL's captures sort together with those of its host and domain: com,example)/path?query."""
    text = (url or "").strip()
    try:
        parts = urlsplit(text if "://" in text else f"//{text}")
        host, port = (parts.hostname or "").lower(), parts.port
    except ValueError:
        return text.lower()
    host = re.sub(r"^www\d*\.", "", host)
    usual = {"http": 80, "https": 443}.get(parts.scheme.lower())
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return (",".join(reversed(host.split("."))) + (f":{port}" if port and port != usual else "") + ")"
            + (parts.path or "/").lower() + (f"?{query.lower()}" if query else ""))


def one_line(value: str) -> str:
    """A header value; white space in it cannot end the header."""
    return re.sub(r"[\x00-\x20\x7f]+", "%20", value)


def record_bytes(page_id: int | None, url: str | None, captured_at: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record around an HTTP response; a revisit holds the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured_at or NO_TIME}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {one_line(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and content of every record of an archive, one in memory at a time."""
    at, rest = 0, b""
    while True:
        rest = rest or stream.read(READ_BYTES)
        if not rest:
            return
        inflate, out, read = zlib.decompressobj(31), [], 0
        while not inflate.eof:
            if not rest:
                rest = stream.read(READ_BYTES)
                if not rest:
                    raise ValueError(f"the archive ends inside the record at {at}")
            out.append(inflate.decompress(rest))
            read += len(rest)
            rest = b""
        rest = inflate.unused_data
        read -= len(rest)
        yield at, read, b"".join(out)
        at += read


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, body


def read_record(content: bytes) -> dict:
    """The index entry of one record; the digest and length of a response are those of the payload that was read."""
    warc, body = headers(content)
    http, payload = headers(body[: int(warc["content-length"])])
    number = lambda name: int(text) if (text := warc.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    kind = warc["warc-type"]
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    size = int(http["content-length"])
    if kind == "response":
        found = hashlib.sha256(payload).hexdigest()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"record {warc['warc-record-id']} holds another payload than it says")
    url = warc.get("warc-target-uri")
    return {"url_key": url_key(url), "captured_at": warc["warc-date"], "page_id": number("warc-record-id"), "url": url, "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": number("warc-refers-to")}


def capture_order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], entry["page_id"] is not None, entry["page_id"] or 0, entry["archive"], entry["record_offset"]


class LoserTree:
    """Merges sorted runs.  Every inner node keeps the loser of its match, so the next entry costs one match per level."""

    def __init__(self, runs: list[Iterator[dict]]):
        self.runs = runs
        self.size = max(1, len(runs))
        self.heads = [self.pull(i) for i in range(len(runs))] or [None]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.beats(a, b) else (b, a)
        self.winner = winners[1] if self.size > 1 else 0

    def pull(self, run: int) -> tuple[tuple, dict] | None:
        entry = next(self.runs[run], None)
        return None if entry is None else (capture_order(entry), entry)

    def beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x[0], a) < (y[0], b)

    def __iter__(self) -> Iterator[dict]:
        while self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run][1]
            self.heads[run] = self.pull(run)
            node = (run + self.size) // 2
            while node:
                if self.beats(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def sorted_runs(entries: Iterator[dict]) -> list[Iterator[dict]]:
    """Cut entries where their order breaks; entries of one archive arrive in order, so they mostly form one run each."""
    runs: list[list[dict]] = []
    last = None
    for entry in entries:
        order = capture_order(entry)
        if last is None or order < last:
            runs.append([])
        runs[-1].append(entry)
        last = order
    return [iter(run) for run in runs]


def as_batches(entries: Iterator[dict], size: int = 5000) -> Iterator[pa.RecordBatch]:
    rows = []
    for entry in entries:
        rows.append(entry)
        if len(rows) == size:
            yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", time_col: str | None = None) -> DataFrame:
    """Write one record per page below ``folder``; returns the names of the archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest id holds the payload and the others refer to it.  Null
    payloads are empty; a page with a null id always holds its payload.
    """
    ship_package(pages.sparkSession)
    captured = F.date_format(F.to_utc_timestamp(F.col(time_col).cast("timestamp"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(None).cast("string")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), captured.alias("captured_at"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    digests = stored(rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
                     .select("page_id", F.sha2("payload", 256).alias("digest")), "payload-digests")
    firsts = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                    .where("last > refers_to").drop("last"), "repeated-payloads")
    revisits = digests.join(firsts, "digest").where("page_id != refers_to").select("page_id", F.xxhash64("digest").alias("of"), "refers_to").distinct()
    rows = (rows.withColumn("of", F.xxhash64(F.sha2("payload", 256)))
            .join(revisits.hint("shuffle_hash"), ["page_id", "of"], "left").select("page_id", "url", "captured_at", "payload", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, out, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0  # a repeated task writes anew and only its own name counts
        for batch in batches:
            for page_id, url, captured_at, payload, refers_to in zip(*(column for column in batch.columns)):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                deflate = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.write(deflate.compress(record_bytes(page_id.as_py(), url.as_py(), captured_at.as_py(), payload.as_py(), refers_to.as_py())) + deflate.flush())
                at += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [at]})

    return stored(rows.mapInArrow(write, "archive string, records bigint"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The capture run of every archive: its records' index entries, sorted."""
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    run = [read_record(content) | {"archive": name, "record_offset": at, "record_length": size} for at, size, content in members(stream)]
                run.sort(key=capture_order)
                yield from as_batches(iter(run))

    tasks = max(1, archives.count())
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(read, INDEX_DDL)


def merge_runs(runs: DataFrame) -> DataFrame:
    """One index over all archives, in global order of URL key, time and page; one hot URL is split by time and page."""
    ship_package(runs.sparkSession)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_batches(iter(LoserTree(sorted_runs(row for batch in batches for row in batch.to_pylist()))))

    return runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "record_offset").mapInArrow(merge, INDEX_DDL)


def archive_pages(pages: DataFrame, folder: str | None = None, **options) -> DataFrame:
    """Write pages to WARC archives, read the archives back and return their merged capture index.

    The index has one row per page, repeated and odd rows included; other
    columns of ``pages`` are left out.  ``folder`` is a folder on storage that
    all executors share; without it the archives last as long as the
    application.
    """
    folder = folder or shared_folder(pages.sparkSession, "web-archives")
    return merge_runs(stored(read_archives(write_archives(pages, folder, **options), folder), "capture-runs"))

"""Web archive files written and read by Spark tasks, and a capture index in global order."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage
from terramosaic.session import work_path

MIN_REVISIT_BYTES = 100
ARCHIVE_RECORDS = 10_000
MERGE_ROWS = 200_000
CRAWL_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
CAPTURES = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
            "url_key string, captured string, archive string, record_offset long")


def write_archives(pages: DataFrame, path: str, crawl_start: datetime = CRAWL_START,
                   archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives under ``path``.

    An archive holds at most ``archive_records`` records, so that one task can read it back whole.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a response and the
    others are revisits that name it, without a body.  Null html is an empty payload.  Rows that repeat the
    smallest id stay responses, as do rows without an id.  Pages carry no time, so page n counts as captured n
    seconds after ``crawl_start``.  Control characters in a URL are left out.  Spark's text writer ends each
    record with the two line ends that the format asks for.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", body.alias("_body"), F.octet_length(body).alias("_bytes"),
                        F.sha2(body, 256).alias("_digest"))
    first = Stage(rows.where(F.col("_bytes") >= MIN_REVISIT_BYTES).groupBy("_digest")
                  .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "first-payloads")
    again = F.coalesce(F.col("_first") < F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("_bytes"),
                    F.lit(RECORD_END))
    block = F.when(F.col("_again"), F.col("_http")).otherwise(F.concat("_http", "_body"))

    def name(page):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    seconds = F.lit(int(crawl_start.timestamp())) + F.coalesce(F.col("page_id"), F.lit(0))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("_again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("_digest")),
        F.when(F.col("_again"), F.concat(F.lit("WARC-Refers-To: "), name(F.col("_first")))),
        F.when(F.col("_again"), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(F.col("_block"))))
    (rows.join(first.rows, "_digest", "left").withColumns({"_again": again, "_http": http})
     .withColumn("_block", block).select(F.concat(headers, F.lit(RECORD_END), F.col("_block")).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", archive_records).text(path))
    first.drop()


def records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers with lower-case names, block) of each record of an opened archive."""
    while True:
        offset = archive.tell()
        if not archive.readline():
            return
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        if len(block) != int(headers["content-length"]) or archive.read(4) != RECORD_END.encode():
            raise ValueError(f"record at {offset} is cut off")
        yield offset, headers, block


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, in lower case.

    Scheme, leading ``www.``, default port and fragment don't count.  What can't be parsed is its own key.
    """
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _capture(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    """One index entry.  A response's payload is measured; a revisit has its original's HTTP and WARC headers."""
    http, _, payload = block.partition(RECORD_END.encode())
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    size = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
    if headers["warc-type"] == "response" and (size, digest) != (len(payload), sha256(payload).hexdigest()):
        raise ValueError(f"payload at {offset} of {archive} differs from its digest")
    page, first = (headers.get(h, "").removeprefix("<urn:page:").removesuffix(">") for h in ("warc-record-id", "warc-refers-to"))
    return (int(page) if page else None, size, digest, headers["warc-type"], int(first) if first else None,
            url_key(headers.get("warc-target-uri", "")), headers["warc-date"], archive, offset)


def _order(capture: tuple) -> tuple:
    """URL key, time, then page id (none first)."""
    return capture[5], capture[6], -1 if capture[0] is None else capture[0], capture[7], capture[8]


def merge_order(keys: list, starts: list[int]) -> np.ndarray:
    """Positions of ``keys`` in sorted order, where a sorted run begins at each of ``starts``.

    A loser tree holds the run that lost at each node, so the next smallest key takes one comparison per level.
    """
    runs = len(starts)
    at, ends = list(starts), [*starts[1:], len(keys)]
    losers: list[int | None] = [None] * max(1, runs)

    def play(run: int) -> None:
        node = (run + runs) // 2
        while node:
            other = losers[node]
            if other is None:  # the first to arrive waits for its opponent
                losers[node] = run
                return
            if at[other] < ends[other] and (at[run] == ends[run] or (keys[at[other]], other) < (keys[at[run]], run)):
                losers[node], run = run, other
            node //= 2
        losers[0] = run

    for run in range(runs):
        play(run)
    out = np.empty(len(keys), np.int64)
    for i in range(len(keys)):
        winner = losers[0]
        out[i] = at[winner]
        at[winner] += 1
        play(winner)
    return out


def capture_runs(spark, path: str) -> DataFrame:
    """Read the archives under ``path`` back: one sorted run of index entries for each archive."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for archive, content in zip(part.column(0), part.column(1)):
                name = archive.as_py().rpartition("/")[2]
                with gzip.open(io.BytesIO(content.as_buffer())) as opened:
                    run = sorted((_capture(name, *r) for r in records(opened)), key=_order)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*run), _TYPES)], _NAMES) if run else _EMPTY

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(batches, CAPTURES)


_NAMES = [c.split()[0] for c in CAPTURES.split(", ")]
_TYPES = [pa.int64() if c.endswith("long") else pa.string() for c in CAPTURES.split(", ")]
_EMPTY = pa.RecordBatch.from_arrays([pa.array([], t) for t in _TYPES], _NAMES)


def merged_index(runs: DataFrame, merge_rows: int = MERGE_ROWS) -> DataFrame:
    """The captures of all runs in global order of URL key, time and page id.

    Keys are dealt out by range, so the partitions follow each other and a URL with very many captures is
    spread by time, equal captures by their place in the archives.  There are as many ranges as keep each near
    ``merge_rows`` captures, which is what a task holds.  It gets a slice of every run and merges the slices; a
    place where the order falls begins a new slice.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts, _EMPTY.schema)
        columns = [table[n].to_pylist() for n in _NAMES]
        if not columns[0]:
            return
        keys = [_order(row) for row in zip(*columns)]
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
        yield from table.take(pa.array(merge_order(keys, starts))).to_batches(10_000)

    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // merge_rows))
    return (runs.repartitionByRange(ranges, "url_key", "captured", "page_id", "archive", "record_offset")
            .mapInArrow(batches, CAPTURES))


def archive_pages(pages: DataFrame, archive_records: int = ARCHIVE_RECORDS, merge_rows: int = MERGE_ROWS) -> DataFrame:
    """Archive ``pages`` in the shared checkpoint folder, read the archives back and return the capture index."""
    spark = pages.sparkSession
    path = work_path(spark, "archives")
    write_archives(pages, path, archive_records=archive_records)
    return merged_index(Stage(capture_runs(spark, path), "capture-runs").rows, merge_rows)

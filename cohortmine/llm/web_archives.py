"""Web pages as WARC archives, and an index of their captures in global order.

Spark's text writer writes the archives: a WARC record ends with two line breaks, which
is the writer's separator, so archives appear through the same commit protocol as any
table and survive lost executors.  A page whose payload equals that of an earlier page
is stored as a revisit without the payload.

Each archive is a capture run, sorted by URL key and time.  To index the archives, the
runs are cut into key ranges, and one task per range merges its runs with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.rows import broadcast_if_small
from cohortmine.session import materialize, scratch_dir
from cohortmine.sources.tables import load_table

# Payloads below this size are always stored, as a reference would save nothing.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 16 << 20
RANGE_ROWS = 200_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_BREAK = "\r\n"
_END = _BREAK * 2
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: Column) -> Column:
    """The sort key of a URL: host parts from the top domain down, then path and query, in lower case."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]*)", 1)
    rest = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _capture_date(pages: DataFrame) -> Column:
    """``captured_at`` in UTC whatever the session's time zone; a time without a zone counts as UTC."""
    if "captured_at" not in pages.columns:
        return F.lit(UNKNOWN_DATE)
    utc = F.col("captured_at")
    if pages.schema["captured_at"].dataType.typeName() != "timestamp_ntz":
        since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(utc).cast("decimal(18,6)"))
        utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch
    text = F.substring(utc.cast("string"), 1, 19)
    return F.coalesce(F.concat(F.translate(text, " ", "T"), F.lit("Z")), F.lit(UNKNOWN_DATE))


def capture_records(pages: DataFrame) -> DataFrame:
    """Decide for each page whether it is stored or refers to an equal one.

    ``pages`` has ``page_id, url, html`` and may have ``captured_at``.  A page without a
    capture time is dated ``UNKNOWN_DATE``; such pages follow each other by their ids.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
        _capture_date(pages).alias("date"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(F.encode(html, "UTF-8"), 256).alias("payload_digest"),
    )
    equal = (
        records.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return records.join(broadcast_if_small(materialize(equal)), "payload_digest", "left")


def _record_text() -> Column:
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), F.col("html")))
    size = F.when(revisit, F.lit(len(_HTTP))).otherwise(F.col("payload_bytes") + len(_HTTP))
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
        F.concat(F.lit("Payload-Length: "), "payload_bytes"),
        F.concat(F.lit("URL-Key: "), "url_key"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), size),
    ]
    return F.concat(F.concat_ws(_BREAK, *headers), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write every page as a record of an archive below ``path``, which must not exist yet.

    Null pages have empty payloads; rows that repeat a page are records of their own.
    Of payloads equal in ``MIN_REVISIT_BYTES`` bytes or more, the smallest ``page_id``
    keeps its payload and the others refer to it.
    """
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    archives = max(1, math.ceil(total / ARCHIVE_BYTES))
    records = capture_records(pages).withColumn("url_key", url_key(F.col("url")))
    (
        records.repartition(archives, F.xxhash64("page_id", "payload_digest"))
        .sortWithinPartitions("url_key", "date", "page_id")
        .select(_record_text().alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .text(path)
    )


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode().split(_BREAK)
    return dict(line.split(": ", 1) for line in lines[1:])


_INDEX = (
    "page_id long, url string, url_key string, date string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, archive string, offset long, place long"
)


def _read_archive(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of one archive; a stored payload must have the length and digest it was given."""
    at, place = 0, 0
    while at < len(content):
        body = content.index(_END.encode(), at) + len(_END)
        head = _headers(content[at : body - len(_END)])
        end = body + int(head["Content-Length"])
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        size = int(head["Payload-Length"])
        if head["WARC-Type"] == "response":
            payload = content[body:end].split(_END.encode(), 1)[1]
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
            if digest != head["WARC-Payload-Digest"].removeprefix("sha256:"):
                raise ValueError(f"{archive}: damaged payload at byte {at}")
        page, refers = (head.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (
            int(page) if page else None, head["WARC-Target-URI"], head["URL-Key"], head["WARC-Date"], head["WARC-Type"],
            digest, size, int(refers) if refers else None, archive, at, place,
        )
        at, place = end + len(_END), place + 1


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split() for f in _INDEX.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], [n for n, _ in fields])


def _read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = list(_read_archive(path.as_py(), gzip.decompress(content.as_py())))
            if rows:
                yield _columns(rows)


def merge_runs(runs: list[list[tuple]], key) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each row.

    Inner nodes keep the loser of their match and the winner moves up, so that after a
    row leaves, only the matches on its own run's path are played again.  Equal keys
    come out in the order of the runs.
    """
    k = len(runs)
    at = [0] * k

    def head(run: int) -> tuple:
        return (0, key(runs[run][at[run]]), run) if at[run] < len(runs[run]) else (1, (), run)

    losers: list[tuple | None] = [None] * k
    winner = (1, (), -1)
    for run in range(k):
        player, node = head(run), (run + k) // 2
        while node and losers[node] is not None:
            if losers[node] < player:
                losers[node], player = player, losers[node]
            node //= 2
        if node:
            losers[node] = player
        else:
            winner = player
    while k and not winner[0]:
        run = winner[2]
        yield runs[run][at[run]]
        at[run] += 1
        player, node = head(run), (run + k) // 2
        while node:
            if losers[node] < player:
                losers[node], player = player, losers[node]
            node //= 2
        winner = player


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(row[8], []).append(row)
    merged: list[tuple] = []
    for row in merge_runs(list(runs.values()), lambda r: (r[2], r[3], -1 if r[0] is None else r[0])):
        merged.append(row)
        if len(merged) == 10_000:
            yield _columns(merged)
            merged = []
    if merged:
        yield _columns(merged)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives below ``path`` and return their captures, ordered by URL key, time and page.

    The order is global: partition after partition, row after row.  Every stored payload
    is read in full and checked against its digest.  ``archive`` and ``offset`` locate the
    record in its unpacked archive.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    captures = materialize(files.mapInArrow(_read_all, _INDEX))
    ranges = max(1, math.ceil(captures.count() / RANGE_ROWS))
    return (
        captures.repartitionByRange(ranges, "url_key", "date", "page_id")
        .sortWithinPartitions("archive", "place")
        .mapInArrow(_merge_range, _INDEX)
    )


def page_captures(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive all pages and return what the archives hold, one row per page in capture order.

    Archives go to ``archive_dir``, or to a new folder below the checkpoint folder.
    """
    path = archive_dir or scratch_dir(spark, "archives")
    write_archives(load_table(spark, data_dir, "pages"), path)
    captures = index_archives(spark, path)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "date")

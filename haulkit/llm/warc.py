"""Writing pages as web archives, and reading archives that may be damaged.

Archives are written by Spark's own text writer, one record per line of output,
so they reach any store that Spark reaches and appear only when complete.  A
payload is stored once: the record with the largest ``page_id`` is a response,
equal payloads are revisits that name it.

The reader checks each record's header, length, end and payload digest.  Where
a check fails it searches for the next place at which a valid record or gzip
member begins, goes on there, and logs the bytes between as a quarantined gap.

Defined results: a null page is an empty payload; a null URL leaves its header
out; a null ``page_id`` is kept; rows that repeat the largest ``page_id`` of a
payload are all responses; an empty table gives an empty archive; further
columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.bitmap import marked
from haulkit.llm.storage import keep, read_table
from haulkit.session import new_work_dir

#: Bounds of an archive file, which is read as a whole; a larger record has a file of its own.
RECORDS_PER_FILE, BYTES_PER_FILE = 2000, 256 * 2 ** 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``payload``: four letters for every five hex digits."""
    def encoded(digits: Column) -> Column:
        def letters(group: Column) -> Column:
            number = F.conv(F.substring(digits, group * 5 + 1, F.lit(5)), 16, 10).cast("int")
            return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(number, s).bitwiseAND(31) + 1, F.lit(1))
                              for s in (15, 10, 5, 0)])

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), letters), "")

    return F.transform(F.array(F.sha1(payload)), encoded)[0]  # hashes the payload once, not for every letter


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) below ``path``."""
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    longest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 1
    records_per_file = max(1, min(records_per_file, BYTES_PER_FILE // longest))
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    copies = keep(rows.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
                  .filter("n > 1").select(F.xxhash64("digest").alias("key"), F.col("digest").alias("of"), "keeper"), "copies")
    rows = marked(rows.withColumn("key", F.xxhash64("digest")), "key", copies, "shared").drop("key")
    rows = (rows.filter("shared").join(copies.drop("key"), F.col("digest") == F.col("of"), "left")
            .unionByName(rows.filter("not shared"), allowMissingColumns=True))  # payloads without copies are not shuffled
    revisit = F.col("of").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    record_id = F.regexp_replace(F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url", "digest")),
                                 "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("X-Page-ID", F.col("page_id")),
        header("X-Refers-To-Page", F.when(revisit, F.col("keeper"))),
        header("X-Payload-Length", F.octet_length("html")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block)
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_file).text(path))


class Entry(NamedTuple):
    """A record, or a quarantined gap if ``problem`` is set."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class Damaged(ValueError):
    """The bytes at a place do not form a valid record."""


_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_END = b"\r\n\r\n"


def _record(data: bytes, start: int) -> Entry:
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, start):
        raise Damaged("no version line")
    if (head_end := data.find(_END, start)) < 0:
        raise Damaged("header without end")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    begin = head_end + len(_END)
    end = begin + int(headers["content-length"])
    if data[end:end + len(_END)] != _END:
        raise Damaged("record does not end where its length says")
    block = data[begin:end]
    payload = block.partition(_END)[2] if "application/http" in headers.get("content-type", "") else block
    digest = headers.get("warc-payload-digest", "")
    if (headers.get("warc-type") != "revisit" and digest.startswith("sha1:")
            and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]):
        raise Damaged("payload differs from its digest")
    return Entry(start, end + len(_END), headers, payload, None)


def _member(data: bytes, start: int) -> list[Entry]:
    """Records of the gzip member at ``start``, placed at the member's bytes."""
    inflate = zlib.decompressobj(31)
    try:
        inner = inflate.decompress(memoryview(data)[start:])
    except zlib.error as error:
        raise Damaged(f"gzip member: {error}") from error
    if not inflate.eof:
        raise Damaged("gzip member is cut off")
    end = len(data) - len(inflate.unused_data)
    return [e._replace(start=start, end=end) for e in read_entries(inner)] or [Entry(start, end, {}, None, "empty")]


def _at(data: bytes, start: int) -> list[Entry]:
    return _member(data, start) if data.startswith(b"\x1f\x8b", start) else [_record(data, start)]


def read_entries(data: bytes) -> Iterator[Entry]:
    """Records of an archive in order, with a gap for each stretch that is damaged."""
    at = 0
    while at < len(data):
        try:
            found = _at(data, at)
        except Damaged as error:
            begin, problem, found = at, str(error), []
            for place in _START.finditer(data, at + 1):
                try:
                    found = _at(data, place.start())
                except Damaged:
                    continue
                break
            at = found[0].start if found else len(data)
            yield Entry(begin, at, {}, None, problem)
        yield from found
        at = found[-1].end if found else at


RECORD_SCHEMA = "archive string, start long, end long, headers map<string,string>, payload binary, problem string"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records below ``path``, and quarantined gaps with their ``problem``."""
    kinds = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                       ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
                       ("problem", pa.string())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                rows = [(archive.as_py(), e.start, e.end, list(e.headers.items()), e.payload, e.problem)
                        for e in read_entries(content.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind.type) for column, kind in
                     zip(zip(*rows, strict=True) if rows else [()] * 6, kinds, strict=True)], schema=kinds)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and list each page's record."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    records = read_archives(spark, path).filter("problem is null")
    revisit = F.col("headers")["warc-type"] == "revisit"
    return records.select(
        F.col("headers")["x-page-id"].cast("long").alias("page_id"),
        F.when(revisit, F.col("headers")["x-payload-length"].cast("long"))
        .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.col("headers")["x-refers-to-page"].cast("long").alias("refers_to"))

"""WARC archives of web pages: writing records in segments, and putting them together again.

Each page becomes one record: a ``response`` with its HTTP message in
chunked framing, or a ``revisit`` that refers to the response with the same
payload. A record above a certain size is cut into segments: the first
names its number, ``continuation`` records carry the rest, and the last one
states the total length. Readers group segments by the identifier of their
first one, order them by number, check that length and take the chunked
framing off.

Archives are gzip files written and read by Spark's text source, with the
records' own separators in place of line ends. So they can lie in any
storage that Spark reaches, and a task that is lost leaves no part of a file.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tubelens.llm.common import ship_package
from tubelens.session import job_dir, materialize
from tubelens.sources.tables import table_path

VERSION = b"WARC/1.1\r\n"
END = "\r\n\r\n"
CHUNK_BYTES = 8 << 10
SEGMENT_BYTES = 16 << 10
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Digits of base 32 as Spark's conv() writes them, and as digests are written in archives.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = StructType([
    StructField("record_id", StringType()), StructField("type", StringType()), StructField("page_id", StringType()),
    StructField("url", StringType()), StructField("payload_digest", StringType()),
    StructField("refers_to", StringType()), StructField("origin_id", StringType()),
    StructField("segment", IntegerType()), StructField("total_length", LongType()), StructField("block", BinaryType())])
_HEADERS = ["WARC-Record-ID", "WARC-Type", "Page-ID", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To",
            "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length"]


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base 32: five hexadecimal digits give four of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def record_id(*parts: Column) -> Column:
    """An identifier that follows from the parts; nulls count as parts of their own."""
    digest = F.md5(F.to_json(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


# ---------------------------------------------------------------- writing

def _head(fields: list[tuple[str, object]], length: int) -> bytes:
    # A control character or space in a value would end its line, so it is percent-encoded.
    lines = [f"{name}: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))
             for name, value in fields if value is not None]
    return VERSION + "\r\n".join([*lines, f"Content-Length: {length}", "", ""]).encode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    chunks = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def records_of(page: dict, date: str) -> Iterator[bytes]:
    """A page's record, in segments where it is long, each without the separator at its end."""
    common = [("WARC-Date", date), ("WARC-Target-URI", page["url"]), ("Page-ID", page["page_id"]),
              ("WARC-Payload-Digest", f"sha1:{page['digest']}")]
    if page["refers_to"] is not None:
        yield _head([("WARC-Type", "revisit"), ("WARC-Record-ID", page["record_id"]), *common,
                     ("WARC-Refers-To", page["refers_to"]), ("WARC-Profile", SAME_PAYLOAD)], 0)
        return
    block = HTTP_HEAD + chunked(page["html"])
    starts = range(0, len(block), SEGMENT_BYTES)
    for number, start in enumerate(starts, 1):
        part = block[start:start + SEGMENT_BYTES]
        fields = [("WARC-Segment-Number", number)] if len(starts) > 1 else []
        if number == 1:
            fields = [("WARC-Type", "response"), ("WARC-Record-ID", page["record_id"]), *common,
                      ("Content-Type", "application/http;msgtype=response"), *fields]
        else:
            fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{page['record_id'][:-1]}:{number}>"),
                      ("WARC-Date", date), ("WARC-Segment-Origin-ID", page["record_id"]), *fields]
            if number == len(starts):
                fields.append(("WARC-Segment-Total-Length", len(block)))
        yield _head(fields, len(part)) + part


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str | None = None) -> None:
    """Write one record per page into archives in a new folder.

    Of pages with equal payloads the one with the least id (null last) is a
    response, and the others revisit it. A null payload is an empty one, and a null
    url is left out. Repeated rows each get a record. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit(""))
    pages = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"),
                         payload.alias("html")).withColumn("digest", sha1_base32(F.col("html")))
    seen = materialize(pages.drop("html"), "payloads")
    first = seen.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")).alias("first"))
    first = first.select("digest", F.col("first.page_id").alias("first_id"),
                         record_id(F.col("first.page_id"), F.col("first.url"), F.col("digest")).alias("refers_to"))
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    own_id = record_id(F.col("page_id"), F.col("url"), F.col("digest")).alias("record_id")
    columns = ["page_id", "url", "digest", own_id]
    # Only responses need their payload; revisits are joined without it.
    responses = pages.join(first.withColumnRenamed("digest", "of"), (F.col("digest") == F.col("of")) & is_first, "left_semi")
    revisits = seen.join(first, "digest").where(~is_first)
    rows = responses.select(*columns, F.lit(None).cast("string").alias("refers_to"), "html").unionByName(
        revisits.select(*columns, "refers_to", F.lit(None).cast("string").alias("html")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [r for page in batch.to_pylist() for r in records_of(page, date)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    records = rows.withColumn("html", F.col("html").cast("binary")).mapInArrow(build, "value binary")
    # Text of any bytes: the cast keeps them as they are, and so does the writer.
    records.select(F.col("value").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(folder)


# ---------------------------------------------------------------- reading

def _parse(record: bytes, body: int) -> dict:
    lines = record[:body].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    return dict(zip(RECORD.names, [headers.get(h) for h in _HEADERS])) | {"length": int(headers["Content-Length"])}


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records from the pieces between version lines; a payload may hold such a line itself."""
    parts, size, file, found = [], 0, None, None
    for path, piece in pieces:
        if found is None:
            if not piece.strip():
                continue  # what stands before the first record of a file
            body = piece.index(b"\r\n\r\n") + 4
            parts, size, file, found = [piece[body:]], len(piece) - body, path, _parse(piece, body)
        elif path != file:
            break
        else:
            parts += [VERSION, piece]
            size += len(VERSION) + len(piece)
        if size >= found["length"]:
            yield found | {"block": b"".join(parts)[:found["length"]]}
            found = None
    if found is not None:
        raise ValueError(f"{file} ends within record {found['record_id']}")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder, segments apart, with the columns of ``RECORD``.

    The archives must be gzip files, which Spark reads from start to end.
    """
    ship_package(spark)
    pieces = spark.read.option("lineSep", VERSION.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, waiting, size = to_arrow_schema(RECORD), [], 0
        pairs = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for record in _records(pairs):
            for number in ("segment", "total_length"):
                record[number] = record[number] and int(record[number])
            waiting.append(record)
            size += len(record["block"])
            if size > 1 << 22 or len(waiting) == 10_000:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema)

    return pieces.mapInArrow(parse, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """Whole records: those that were never cut, and those put together from their segments.

    A record whose segments are not all there, or whose length is not the
    one stated, is an error. The columns ``block`` (here a list of parts)
    and ``total_length`` are for :func:`decode_payloads`.
    """
    own = ["record_id", "type", "page_id", "url", "payload_digest", "refers_to"]
    whole = records.where("segment IS NULL").select(*own, F.array("block").alias("block"), F.lit(None).cast("long").alias("total_length"))
    # Repeated pages have equal records, whose segments come several times: each number is kept once, and counted.
    parts = records.where("segment IS NOT NULL").groupBy(
        F.coalesce("origin_id", "record_id").alias("origin"), "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.first("block").alias("block"), F.max("total_length").alias("total_length"),
        F.first(F.struct(*own)).alias("own"))
    groups = parts.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total_length"),
        F.max(F.when(F.col("segment") == 1, F.struct("copies", "own"))).alias("first"))
    numbers = F.transform("parts", lambda p: p["segment"])
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    sound = F.coalesce((numbers == F.sequence(F.lit(1), F.size("parts"))) & (length == F.col("total_length")), F.lit(False))
    checked = groups.withColumn("parts", F.when(sound, F.col("parts")).otherwise(
        F.raise_error(F.concat(F.lit("segments missing or too long: "), F.col("origin"))).cast(groups.schema["parts"].dataType)))
    joined = checked.select("first.own.*", F.transform("parts", lambda p: p["block"]).alias("block"), "total_length",
                            F.explode(F.array_repeat(F.lit(0), F.col("first.copies").cast("int"))))
    return whole.unionByName(joined.drop("col"))


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    chunks, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        at = end + 2 + size + 2
        chunks.append(body[end + 2:at - 2])
        if body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than it says")


def decode_payloads(records: DataFrame) -> DataFrame:
    """The payload of every response, as ``payload`` in place of ``block``; null for other records."""
    ship_package(records.sparkSession)
    rest = [c for c in records.columns if c not in ("block", "total_length")]
    narrow = records.select(F.struct(*rest).alias("record"), "block")
    schema = StructType([narrow.schema["record"], StructField("payload", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, parts in zip(batch.column(0).field("type").to_pylist(), batch.column(1).to_pylist()):
                head, _, body = b"".join(parts).partition(b"\r\n\r\n")
                is_chunked = b"transfer-encoding: chunked" in head.lower()
                payloads.append((dechunked(body) if is_chunked else body) if kind == "response" else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(payloads, pa.binary())], names=schema.names)

    return narrow.mapInArrow(decode, schema).select("record.*", "payload")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of the archives in a folder, with its payload if it is a response."""
    return decode_payloads(join_segments(read_records(spark, folder)))


def describe_archives(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload, and the page that a revisit refers to.

    A revisit has the size and digest of the response that it names.
    """
    found = materialize(records.select("record_id", "type", "page_id", "refers_to", F.octet_length("payload").cast("long").alias(
        "payload_bytes"), F.when(F.col("type") == "response", sha1_base32(F.col("payload"))).alias("payload_digest")), "records")
    responses = found.where("type = 'response'")
    named = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.first(F.struct(F.col("page_id").alias("of_page"), "payload_bytes", "payload_digest")).alias("first"))
    revisits = found.where("type = 'revisit'").select("page_id", "type", "refers_to").join(named, "refers_to", "left")
    return responses.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                            F.lit(None).cast("string").alias("refers_to")).unionByName(
        revisits.select("page_id", "first.payload_bytes", "first.payload_digest", F.col("type").alias("record_type"),
                        F.col("first.of_page").alias("refers_to")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page as found there."""
    folder = f"{job_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    found = describe_archives(read_archives(spark, folder))
    return found.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))

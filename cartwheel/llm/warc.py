"""Web archives: write captures as WARC records, read them back, assemble transactions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, "
    "target_uri string, warc_date string, declared_digest string, payload_bytes long, "
    "payload_digest string, head string, payload string"
)
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32, upper case."""
    digest = F.sha1(text.cast("binary"))
    # Five hexadecimal digits are 20 bits, four digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record(kind: Column | str, record_id: Column, headers: list, block: Column) -> Column:
    """One record without its closing blank lines; null headers are left out."""
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        *[F.concat(F.lit(f"{name}: "), value) for name, value in headers],
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), block)


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    ``pages`` has a unique ``page_id``, ``url`` and ``html``; null html is an
    empty payload.  Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes the one with the largest id is the response and
    the others revisit it; smaller payloads are all responses.  A null url
    leaves out the target; each row without ``page_id`` gets a random id of its own.

    Records end with two line breaks, so Spark's text writer makes the gzipped
    archive files and commits them; other columns of ``pages`` are ignored.
    """
    page = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", sha1_base32(F.col("html")))
    held = F.octet_length("html") >= min_revisit_bytes
    first = (
        page.where(held)
        .groupBy("digest")
        .agg(F.max("page_id").cast("string").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    own_id = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("none-"), F.expr("uuid()")))
    page = page.join(first, "digest", "left").withColumn("page", own_id)
    revisits = held & (F.col("original") != F.col("page"))

    def name(page_id: Column, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), page_id, F.lit(f":{kind}>"))

    own = name(F.col("page"), "response")
    target = ("WARC-Target-URI", F.col("url"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    path = F.regexp_extract("url", r"^[a-z]+://[^/]*(/[^#]*)", 1)
    request = F.concat(
        F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\nHost: "),
        F.regexp_extract("url", r"^[a-z]+://([^/]*)", 1), F.lit(BREAK * 2),
    )
    records = [
        _record(
            F.when(revisits, "revisit").otherwise("response"),
            own,
            [
                target,
                digest,
                ("WARC-Refers-To", F.when(revisits, name(F.col("original"), "response"))),
                ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
            ],
            F.concat(http, F.when(revisits, "").otherwise(F.col("html"))),
        ),
        _record(
            "request",
            name(F.col("page"), "request"),
            [target, ("WARC-Concurrent-To", own)],
            F.coalesce(request, F.lit("")),
        ),
        _record(
            "metadata",
            name(F.col("page"), "metadata"),
            [target, ("WARC-Concurrent-To", own)],
            F.concat(F.lit("payload-length: "), F.octet_length("html").cast("string"), F.lit(BREAK)),
        ),
    ]
    page.select(F.concat_ws(BREAK * 2, *records)).write.option("lineSep", BREAK * 2).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", 10_000).text(folder)


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield headers, block


def parse_record(headers: dict[str, str], block: bytes) -> tuple:
    """A row of ``RECORD``; the payload of a request or response follows its HTTP head."""
    head, payload = b"", block
    if headers["warc-type"] in ("request", "response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
    return (
        headers["warc-record-id"],
        headers["warc-type"],
        headers.get("warc-concurrent-to"),
        headers.get("warc-refers-to"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        head.decode("utf-8", "replace"),
        payload.decode("utf-8", "replace"),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzipped archives in ``folder``, one row each.

    A task holds the compressed files of its split and a few megabytes of records.
    """
    names = [column.split()[0] for column in RECORD.split(", ")]
    kinds = [pa.int64() if " long" in column else pa.string() for column in RECORD.split(", ")]

    def table(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names
        )

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for headers, block in records_in(stream):
                        rows.append(parse_record(headers, block))
                        size += len(block)
                        if size > 8_000_000 or len(rows) >= 10_000:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, request and metadata.

    Requests and metadata name their response in ``WARC-Concurrent-To``; all
    records of a transaction meet under the response's id.  Missing parts have
    null fields; records whose response is missing, and other record types, are
    left out.  Of several records with the same id, one is taken whole.
    """
    answer = F.col("record_type").isin("response", "revisit")
    key = F.when(answer, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id")

    def one(kind: Column, *columns: str) -> Column:
        return F.max(F.when(kind, F.struct(*columns)))

    # The payload follows the record chosen by the other columns, whose digest
    # settles it, so it isn't shuffled for those who don't ask for it.
    columns = ["payload_digest", "record_type", "refers_to", "target_uri", "warc_date"]
    columns += ["declared_digest", "payload_bytes", "head"]
    kind = F.col("record_type")
    grouped = records.groupBy(key).agg(
        one(answer, *columns).alias("response"),
        F.max_by("payload", F.when(answer, F.struct(*columns))).alias("payload"),
        one(kind == "request", "record_id", "head").alias("request"),
        one(kind == "metadata", "record_id", "payload").alias("metadata"),
    )
    return grouped.where("capture_id is not null and response is not null").select(
        "capture_id",
        F.struct("response.*", "payload").alias("response"),
        F.struct("request.record_id", "request.head").alias("request"),
        F.struct(F.col("metadata.record_id").alias("record_id"), F.col("metadata.payload").alias("text")).alias(
            "metadata"
        ),
    )

"""Build WARC records from pages, extract their fields, and read and write WARC files.

A record is a row with two binary columns, `header` and `payload`. `header` holds the WARC fields
and, for an HTTP message, its status line and headers. A serialised record is `header`, `payload`
and two CRLFs.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.execution import broadcast_if_small
from lakemart.llm.expressions import let, or_empty
from lakemart.runtime import checkpoint

RESPONSE, REVISIT = "response", "revisit"

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's base-32 digits and the corresponding RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used by WARC tools."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (F.substring(hex_digest, start, 10) for start in (1, 11, 21, 31))
        digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))
        return F.translate(digits, _BASE32_DIGITS, _BASE32_LETTERS)

    return let(F.sha1(payload), hex_to_base32)


def field(name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, or return null if it is missing."""
    warc_header = F.substring_index(F.col("header").cast("string"), _BLANK_LINE, 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(warc_header, F.lit(pattern), 1), 0)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `build_page_records`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one record per page, with its UTF-8 HTML as the payload. `captured_at` is in UTC.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    a response record, and its duplicates become revisit records that refer to it and have no
    payload.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Spaces, tabs and line
    breaks in URLs are percent-encoded. Null ids sort last. Duplicate rows produce identical
    records, and extra columns are ignored.
    """
    payload, page_id = F.col("payload"), F.col("id")
    url = F.coalesce(url_column, F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    capture_hash = F.hex(F.xxhash64("url", "address", F.lit(date)))
    record_id = F.format_string(
        "<urn:page:%s:%s>", or_empty(page_id.cast("string")), capture_hash
    )
    captures = (
        pages.select(
            F.col(id_column).cast("long").alias("id"),
            url.alias("url"),
            or_empty(html_column).cast("binary").alias("payload"),
        )
        .withColumn("address", F.unhex(F.sha2(payload, 256)))
        .withColumn("record_id", record_id)
    )

    original_id = F.min(F.struct(page_id.isNull(), page_id, "record_id"))["record_id"]
    by_payload = captures.where(F.length(payload) >= min_revisit_bytes).groupBy(
        "address"
    )
    originals = by_payload.agg(
        original_id.alias("original"), F.count("*").alias("copies")
    )
    originals = checkpoint(originals.where("copies > 1").drop("copies"))
    joined_df = captures.join(broadcast_if_small(originals, 96), "address", "left")

    is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    http_header = F.format_string(_HTTP_HEADER, F.length(payload))
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_header) + F.length(stored_payload)).cast(
            "string"
        ),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return joined_df.select(
        header.cast("binary").alias("header"), stored_payload.alias("payload")
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return `record_id`, `record_type`, `url`, `refers_to`, `payload_bytes` and `payload_digest`.

    The size and digest are computed from the payload. A revisit inherits them from the record it
    refers to, or has nulls if that record is missing.
    """
    payload_columns = ["payload_bytes", "payload_digest"]
    index_df = checkpoint(
        records.select(
            field("WARC-Record-ID").alias("record_id"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Target-URI").alias("url"),
            field("WARC-Refers-To").alias("refers_to"),
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    non_revisits = index_df.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original"), *payload_columns
    ).distinct()
    revisits = index_df.where(is_revisit).drop(*payload_columns)
    revisits = revisits.join(originals, F.col("refers_to") == F.col("original"), "left")
    return non_revisits.unionByName(revisits.drop("original"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the records to a new folder as gzipped WARC files, one per partition."""
    record_bytes = F.concat("header", F.coalesce("payload", F.lit(b"")))
    records.select(record_bytes.cast("string")).write.text(
        folder, "gzip", lineSep=_BLANK_LINE
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from WARC files, byte for byte. Files are streamed, so they can be any size.

    Files should be gzipped, either whole or per record, to prevent Spark from splitting them. A
    split file, a truncated record or a missing Content-Length raises an error.
    """
    chunks_df = spark.read.text(path, lineSep=_BLANK_LINE).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return chunks_df.mapInArrow(_parse_files, "header binary, payload binary")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    buffer, buffered_bytes = [], 0
    for (path, block_start), file_rows in groupby(rows, itemgetter(0, 1)):
        if block_start:
            raise ValueError(f"{path} was split among tasks; compress it with gzip")
        for header, payload in _parse_records(path, map(itemgetter(2), file_rows)):
            buffer.append({"header": header, "payload": payload})
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _parse_records(path: str, chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Reassemble records from chunks split on blank lines, using each record's Content-Length."""
    delimiter = _BLANK_LINE.encode()
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk + delimiter
        start = buffer.index(delimiter) + len(delimiter)
        length_match = _CONTENT_LENGTH.search(buffer, 0, start)
        if not buffer.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} has no WARC record at {bytes(buffer[:40])}")
        end = start + int(length_match[1])
        if len(buffer) < end + len(delimiter):
            continue
        if not buffer.startswith(delimiter, end):
            break
        if (
            _HTTP_CONTENT_TYPE.search(buffer, 0, start)
            and buffer.find(delimiter, start, end) >= 0
        ):
            start = buffer.index(delimiter, start) + len(delimiter)
        yield bytes(buffer[:start]), bytes(buffer[start:end])
        del buffer[: end + len(delimiter)]
    if buffer.strip():
        raise ValueError(
            f"{path} has a record of the wrong length at {bytes(buffer[:80])}"
        )

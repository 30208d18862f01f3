import base64
import gzip
import hashlib
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from lakemart.llm import archive as archive_module
from lakemart.llm.archive import Archive
from lakemart.llm.warc import (
    index_records,
    extract_page_id,
    build_page_records,
    read_warc,
    write_warc,
)
from lakemart.runtime import create_small_df
from tests.llm.corpus import sorted_rows, with_conflicting_columns

LONG_HTML = "<p>é</p>\r\n\r\n" * 100_000
PAGES = [
    (5, "http://a/", "same"),
    (-2, "http://b/\r\nWARC-Type: forged", "same"),
    (None, "http://c/", "same"),
    (7, None, None),
    (8, "http://d/", ""),
    (9, "http://e/", LONG_HTML),
    (9, "http://e/", LONG_HTML),
]


def make_page_records(spark, pages, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string, html string")
    )
    return build_page_records(pages_df, datetime(2025, 1, 1), **options)


def make_resource_records(spark, payloads):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:%d\r\n\r\n"
    rows = [(header % len(payload), payload) for payload in payloads]
    return create_small_df(spark, rows, "header binary, payload binary")


def listed(records_df):
    id_columns = (extract_page_id(F.col(name)) for name in ("record_id", "refers_to"))
    return sorted_rows(
        index_records(records_df).select(
            *id_columns, "record_type", "payload_bytes", "payload_digest"
        )
    )


def compute_length_and_digest(text):
    return (
        len(text.encode()),
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode(),
    )


def test_archive_round_trips_pages_as_responses_and_revisits(
    spark, tmp_path, either_join
):
    archive = Archive(spark, str(tmp_path))
    records_df = make_page_records(spark, PAGES)
    archive.add(records_df)
    assert sorted_rows(archive.records()) == sorted_rows(records_df)
    assert archive.payloads.read().count() == 2
    assert listed(archive.records()) == sorted_rows(
        [
            (5, -2, "revisit", *compute_length_and_digest("same")),
            (-2, None, "response", *compute_length_and_digest("same")),
            (None, -2, "revisit", *compute_length_and_digest("same")),
            (7, None, "response", *compute_length_and_digest("")),
            (8, 7, "revisit", *compute_length_and_digest("")),
            *[(9, None, "response", *compute_length_and_digest(LONG_HTML))] * 2,
        ]
    )


def test_payloads_below_min_size_are_not_revisits(spark):
    record_types = {
        row[0]: row[2]
        for row in listed(make_page_records(spark, PAGES[:5], min_revisit_bytes=4))
    }
    assert (record_types[5], record_types[8]) == ("revisit", "response")


def test_files_round_trip_byte_for_byte(spark, tmp_path):
    rng = Random(1)
    fragments = (b"\r\n", b"\r\n\r\n", b"\r", b"\n", b"\xff\x00", b"WARC/1.1")
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(300)
    ]
    records_df = make_resource_records(spark, payloads).union(
        make_page_records(spark, PAGES)
    )
    write_warc(records_df.coalesce(1), str(tmp_path / "files"))
    assert sorted_rows(read_warc(spark, str(tmp_path / "files"))) == sorted_rows(
        records_df
    )
    warc_bytes = gzip.decompress(next((tmp_path / "files").glob("*.gz")).read_bytes())
    assert warc_bytes.startswith(
        b"".join(h + p + b"\r\n\r\n" for h, p in records_df.take(300))
    )


def test_raises_on_truncated_file(spark, tmp_path):
    # The payload is deliberately shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(PythonException, match="wrong length"):
        read_warc(spark, str(tmp_path)).collect()


def test_deduplicates_payloads_across_appends_and_retries(
    spark, tmp_path, stop_before_commit
):
    archive = Archive(spark, str(tmp_path))
    archive.add(make_resource_records(spark, [b"a", b"a"]))
    stop_before_commit(archive.headers)
    with pytest.raises(InterruptedError):
        archive.add(make_resource_records(spark, [b"a", b"b"]))
    archive.add(make_resource_records(spark, [b"a", b"b"]))
    assert sorted_rows(archive.payloads.read().select("payload")) == [(b"a",), (b"b",)]
    assert sorted_rows(archive.records()) == sorted_rows(
        make_resource_records(spark, [b"a"] * 3 + [b"b"])
    )


def test_detects_corrupted_payload(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(make_resource_records(spark, [b"a"]))
    archive.payloads.replace(archive.payloads.read().withColumn("payload", F.lit(b"b")))
    with pytest.raises(SparkRuntimeException, match="lost the payload"):
        archive.records().collect()


def test_raises_on_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive_module, "_address", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(Exception, match="Different payloads"):
        Archive(spark, str(tmp_path)).add(make_resource_records(spark, [b"ab", b"ac"]))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(make_page_records(spark, []))
    assert listed(archive.records()) == []

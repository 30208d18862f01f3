"""Tests for reading and writing CSV. All malformed input is synthetic."""

import csv
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions import csv_text
from lakemart.runtime import create_small_df
from lakemart.sources import csv_files, delivered_files
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.csv_files import read_csv, write_csv
from lakemart.sources.csv_records import validate_records, read_table, split_records
from tests.awkward import TEXTS
from tests.builders import count_row_occurrences, day, make_raw_df, values

SPECIAL_CHARS = '",\n\r\\ aN#\t\0\ufeff😀'


def test_arbitrary_text_round_trips(spark, tmp_path):
    rng = random.Random(0)
    texts = TEXTS + [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(6))) for _ in range(5000)
    ]
    df = create_small_df(
        spark, [(None, None), *zip(texts, reversed(texts))], "a string, b string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert count_row_occurrences(
        read_csv(spark, [str(tmp_path / "out")], df.schema)
    ) == count_row_occurrences(df)


def test_single_column_round_trip_preserves_nulls(spark, tmp_path):
    df = create_small_df(spark, [(text,) for text in TEXTS], "a string")
    write_csv(df, str(tmp_path / "out"))
    assert count_row_occurrences(
        read_csv(spark, [str(tmp_path / "out")], df.schema)
    ) == count_row_occurrences(df)


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1,2,3\n"])
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, [str(tmp_path)], StructType.fromDDL("a int, b int")).collect()


RECORDS_STRATEGY = st.lists(
    st.lists(st.text(SPECIAL_CHARS, max_size=4), min_size=1, max_size=3), max_size=4
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(RECORDS_STRATEGY, min_size=20, max_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_parses_stdlib_csv_writer_output(spark, records_per_file, line_terminator):
    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(records)
        return "\ufeff" + buffer.getvalue()

    contents_df = create_small_df(
        spark,
        [(serialize_csv(records),) for records in records_per_file],
        "content string",
    )
    parsed_df = contents_df.select(
        F.transform(csv_text.records(F.col("content")), csv_text.fields)
    )
    assert [records for (records,) in parsed_df.collect()] == records_per_file


def test_reads_large_quoted_field_without_truncation(spark, table):
    body = 'line "one",\n' * 200_000
    content = 'id,body\n1,"' + body.replace('"', '""') + '"\nx,bad\n2\n'
    file_row = {"file_path": "t/t.csv", "modified_at": day(1), "content": content}
    schema = StructType.fromDDL("id bigint, body string")
    valid_df = read_table(
        make_raw_df(spark, "lake_files", file_row), "t", schema, table
    )
    assert count_row_occurrences(valid_df) == Counter([("t/t.csv", 1, body)])
    rejected = count_row_occurrences(table.read(), "file_path", "record")
    assert rejected == Counter([("t/t.csv", "x,bad"), ("t/t.csv", "2")])


def test_large_file_is_parsed_across_multiple_partitions(spark):
    content = "id,body\n" + "".join(
        f'{i},"line\n{random.random()}"\n' for i in range(300_001)
    )
    files_df = make_raw_df(
        spark,
        "lake_files",
        {"file_path": "t/t.csv", "content": content},
        {"file_path": "t/blank.csv", "content": "\n" * 2_000_000},
    )
    records_df = validate_records(files_df, {}).withColumn(
        "task", F.spark_partition_id()
    )
    stats_df = records_df.groupBy("file_path").agg(
        F.count("*"), F.count_distinct("row_key"), F.count_distinct("task") > 1
    )
    assert count_row_occurrences(stats_df) == {
        ("t/t.csv", 300_001, 300_001, True): 1,
        ("t/blank.csv", 1, 0, False): 1,
    }


@pytest.mark.parametrize("whole_file_limit", [0], indirect=True)
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, whole_file_limit
):
    rng = random.Random(0)
    fields = ["", "é", 'stray"quote', '"a,""\n"",b"', '"\r\n\n"', '""', '"x"y"']

    def generate_csv():
        lines = (",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(200))
        prefix = rng.choice(["", "\ufeff", "\n" * 90])
        return prefix + rng.choice(["\n", "\r\n"]).join(lines)

    contents = {
        "blank.csv": "\n" * 99,
        **{f"{i}.csv": generate_csv() for i in range(12)},
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    monkeypatch.setattr(delivered_files, "PIECE_BYTES", 40)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    try:
        chunked_df = split_records(delivered_files.read_files(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole_file_df = split_records(
        create_small_df(spark, contents.items(), "file_path string, content string")
    )
    actual, expected = (
        count_row_occurrences(
            df.dropna(subset="record").selectExpr(
                "file_path", "string(header)", "record"
            )
        )
        for df in (chunked_df, whole_file_df)
    )
    assert actual == expected
    assert set(values(chunked_df, "file_path")) == set(contents)


def test_large_table_is_gzipped_and_readable_by_both_readers(
    spark, tmp_path, monkeypatch
):
    df = create_small_df(
        spark, enumerate([None, "", *TEXTS] * 50), "id bigint, text string"
    )
    sizes, record_counts = [], []
    for threshold in (1 << 60, 0):
        monkeypatch.setattr(csv_files, "PLAIN_TABLE_BYTES", threshold)
        lake = BatchLake(spark, str(tmp_path / str(threshold)))
        lake.write_snapshot("t", df.coalesce(2), day(1))
        assert count_row_occurrences(lake.read("t")) == count_row_occurrences(df)
        sizes.append(
            sum(
                file.stat().st_size for file in tmp_path.glob(f"{threshold}/t/*/part-*")
            )
        )
        records_df = split_records(delivered_files.read_files(spark, lake.location))
        record_counts.append(
            count_row_occurrences(records_df.selectExpr("string(header)", "record"))
        )
    assert sizes[1] < sizes[0] / 2
    assert (
        record_counts[1] == record_counts[0] and record_counts[1].total() == df.count()
    )

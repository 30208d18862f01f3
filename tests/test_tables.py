from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakemart.operators import key_set
from lakemart.operators.key_set import KeySet
from lakemart.operators.upsert import SchemaChangeError
from lakemart.runtime import create_small_df
from lakemart.sources import tables
from lakemart.sources.tables import Table
from tests.builders import count_row_occurrences, inject_task_failure, values


def make_id_text_df(spark, *rows):
    return create_small_df(spark, rows, "id bigint, text string")


def test_replace_changes_schema_without_affecting_existing_readers(spark, table):
    original_df = table.replace(make_id_text_df(spark, (1, "a")))
    table.replace(spark.range(2))
    assert values(table.read(), "id") == [0, 1]
    assert table.read().columns == ["id"]
    assert (
        count_row_occurrences(original_df)
        == count_row_occurrences(table.read(1))
        == Counter([(1, "a")])
    )


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_task_failure_during_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped by the test"):
        write(
            table, inject_task_failure(spark.range(10, 50, numPartitions=4), "id", 49)
        )
    assert values(Table(spark, table.location).read(), "id") == [0, 1, 2]


@pytest.mark.parametrize("broadcast_bytes", [0, key_set.BROADCAST_BYTES])
def test_merge_upserts_by_key_without_matching_nulls(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(key_set, "BROADCAST_BYTES", broadcast_bytes)
    table.replace(
        make_id_text_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")).coalesce(1)
    )
    table.merge(make_id_text_df(spark, (1, "x"), (1, "x"), (3, "y"), (None, "z")), "id")
    expected = [(1, "x"), (1, "x"), (2, "c"), (3, "y"), (None, "d"), (None, "z")]
    assert count_row_occurrences(table.read()) == Counter(expected)


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    table.replace(spark.range(0, 400, numPartitions=4))
    original_files = set(table.read().inputFiles())
    table.merge(spark.range(150, 152), "id")
    assert len(original_files & set(table.read().inputFiles())) == 3
    assert values(table.read(), "id") == list(range(400))


def test_retained_versions_do_not_reference_expired_files(spark, table):
    table.replace(spark.range(0, 400, numPartitions=4))
    table.merge(spark.range(150, 152), "id")
    assert table.retired_files(keep_versions=2) == []
    [expired_file] = table.retired_files(keep_versions=1)
    Path(expired_file).unlink()
    assert values(table.read(), "id") == list(range(400))


def test_merge_rejects_schema_changes_and_reports_columns(spark, table):
    table.replace(make_id_text_df(spark, (1, "a")))
    batch_df = create_small_df(spark, [(1, "x")], "id int, note string")
    with pytest.raises(
        SchemaChangeError, match="note.*added.*id.*retyped.*text.*removed"
    ):
        table.merge(batch_df, "id")
    assert table.version.number == 1
    table.merge(make_id_text_df(spark, (1, "x")).select("text", "id"), "id")
    assert count_row_occurrences(table.read()) == Counter([(1, "x")])


def test_replace_where_keeps_rows_when_predicate_is_null(spark, warehouse):
    table = warehouse.table("split", split_by=["text"])
    table.replace(
        make_id_text_df(
            spark, (1, "a b:%"), (None, "a b:%"), (2, "a b:%"), (3, None), (4, "c")
        )
    )
    table.replace_where(F.col("id") == 1, make_id_text_df(spark, (5, "c")))
    table.replace_where(F.col("id") == 4, make_id_text_df(spark))
    assert count_row_occurrences(table.read()) == Counter(
        [(None, "a b:%"), (2, "a b:%"), (3, None), (5, "c")]
    )


def test_metadata_commits_atomically_and_persists_across_writes(
    spark, table, stop_before_commit
):
    table.append(spark.range(1), batch=1)
    table.append(spark.range(1), other="x")
    stop_before_commit(table)
    with pytest.raises(InterruptedError):
        table.append(spark.range(1), batch=2)
    reopened = Table(spark, table.location)
    assert (
        reopened.note("batch"),
        reopened.note("other"),
        reopened.read().count(),
    ) == (1, "x", 2)


def test_concurrent_write_conflict_fails_without_data_loss(spark, table):
    def simulate_concurrent_write(target_df, batch_df):
        Table(spark, table.location).append(spark.range(7, 8))
        return batch_df

    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.merge(spark.range(2), "id", simulate_concurrent_write)
    assert values(table.read(), "id") == [0, 7]


def test_table_names_cannot_cause_path_traversal_or_hidden_paths(spark, warehouse):
    names = ["", "..", "../out", "_hidden", "a[1]*", "depots.v2"]
    for name in names:
        warehouse.replace(name, spark.range(1))
    assert sorted(warehouse.tables()) == names
    assert [path.name for path in Path(warehouse.location).parent.iterdir()] == [
        "ware house"
    ]


def test_clustered_table_colocates_adjacent_keys_in_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(session, str(tmp_path / "clustered"), cluster_by="id")
    table.replace(session.range(4000).repartition(8, "id"))
    original_files = set(table.read().inputFiles())
    table.merge(session.range(3900, 4100), "id")
    assert (
        len(original_files) == 8
        and len(original_files - set(table.read().inputFiles())) == 1
    )
    assert values(table.read(), "id") == list(range(4100))


def test_merging_nondeterministic_batch_does_not_duplicate_keys(spark, table):
    table.replace(spark.range(1000))
    nondeterministic_df = spark.range(1000).where(
        "java_method('java.lang.Math', 'random') < 0.5"
    )
    table.merge(nondeterministic_df, "id")
    assert values(table.read(), "id") == list(range(1000))


def test_large_key_set_is_broadcast_after_pruning_to_target_keys(spark, monkeypatch):
    monkeypatch.setattr(key_set, "BROADCAST_BYTES", 100)
    target_df = spark.range(1000)
    batch_keys = KeySet(spark.range(995, 5000), "id")
    matched_keys = batch_keys.narrowed_to(target_df)
    assert matched_keys.is_small and not batch_keys.is_small
    assert values(matched_keys.others(target_df), "id") == list(range(995))


def test_partitioned_table_merges_keys_above_broadcast_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(key_set, "BROADCAST_BYTES", 0)
    table = warehouse.table("split", split_by=["text"])
    table.replace(make_id_text_df(spark, (1, "a"), (2, "a"), (None, "a"), (3, None)))
    for batch in ([(1, "b"), (3, "a")], [(9, "c")]):
        table.merge(
            make_id_text_df(spark, *batch), "id", lambda target_df, batch_df: batch_df
        )
    assert count_row_occurrences(table.read()) == Counter(
        [(1, "b"), (2, "a"), (None, "a"), (3, "a"), (9, "c")]
    )


def test_high_watermark_is_max_key_across_all_writes(spark, table):
    watermarks = []
    for key in (None, -5, 0, -9, None):
        table.append(make_id_text_df(spark, (key, "")))
        watermarks.append(table.mark())
    assert watermarks == [None, -5, 0, 0, 0]


def test_merge_periodically_compacts_small_files(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 4)
    for key in range(5):
        table.clustered("id").merge(spark.range(key, key + 1), "id")
    assert table.read().select("_metadata.file_path").distinct().count() == 2
    assert values(table.read(), "id") == list(range(5))

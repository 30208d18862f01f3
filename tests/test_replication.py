"""Test the extract, load and sync jobs. The malformed CSV content is synthetic test data."""

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakemart.operators import key_set
from lakemart.operators.marks import filter_above_watermark, compute_watermark
from lakemart.plans.sync import sync
from lakemart.replication import drift
from lakemart.replication.compaction import compact
from lakemart.replication.drift import find_drifted_ranges, repair
from lakemart.replication.extract import full_extract, incremental_extract
from lakemart.replication.inferred import load_inferred
from lakemart.replication.load import full_load, incremental_load
from lakemart.replication.progress import compute_column_totals
from lakemart.replication.schemas import get_declared_schemas
from lakemart.runtime import create_small_df
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.csv_records import get_latest_files
from lakemart.sources.delivered_files import read_files
from lakemart.sources.file_lake import FileLake
from tests.builders import (
    count_row_occurrences,
    day,
    inject_task_failure,
    make_raw_df,
    values,
)


class FakeKeySource:
    """An in-memory source whose tables contain one row for each given key."""

    def __init__(self, spark, key_type="bigint", **keys):
        schema = f"id {key_type}, text string"
        self.rows = {
            t: create_small_df(spark, [(k, "") for k in ks], schema)
            for t, ks in keys.items()
        }

    def tables(self):
        return list(self.rows)

    def mark(self, table):
        return compute_watermark(self.rows[table]).first().mark

    def read(self, table, above=None):
        return filter_above_watermark(self.rows[table], above)


@pytest.fixture
def lake(spark, tmp_path):
    return BatchLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes CSV files to a landing folder and reads back all its files."""
    landing_dir = tmp_path / "delivered files"

    def write_files(contents):
        for path, text in contents.items():
            (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / path).write_text(text)
        return read_files(spark, str(landing_dir))

    return write_files


def get_replication_outcomes(report_df):
    return sorted(
        count_row_occurrences(report_df, "table_name", "status", "rows_written", "mark")
    )


def test_sync_handles_zero_and_negative_watermarks(spark, lake, warehouse):
    for run_day, keys in enumerate(
        [[None], [None, -1], [None, -2, -1, 0], [-1, 0, 1, 1]], start=1
    ):
        sync(FakeKeySource(spark, t=keys), lake, warehouse, day(run_day))
    stored_rows = count_row_occurrences(warehouse.read("t"), "id", "ingestion_time")
    assert stored_rows == {
        (None, day(2)): 1,
        (-1, day(2)): 1,
        (0, day(3)): 1,
        (1, day(4)): 2,
    }


def test_sync_is_idempotent_and_skips_excluded_tables(spark, lake, warehouse):
    source = FakeKeySource(spark, t=[1, 2], pg_stat_statements=[1])
    assert get_replication_outcomes(sync(source, lake, warehouse, day(1))) == [
        ("t", "written", 2, 2)
    ]
    assert get_replication_outcomes(sync(source, lake, warehouse, day(1))) == [
        ("t", "no_new_data", 0, 2)
    ]
    assert warehouse.table("t").version.number == len(lake.batches("t")) == 1


@pytest.mark.parametrize("latest_only, expected", [(False, [1, 2, 3]), (True, [1, 3])])
def test_pending_batches_are_loaded(spark, lake, warehouse, latest_only, expected):
    sync(FakeKeySource(spark, t=[1]), lake, warehouse, day(1))
    incremental_extract(FakeKeySource(spark, t=[1, 2]), lake, day(2))
    incremental_extract(FakeKeySource(spark, t=[1, 2, 3]), lake, day(3))
    assert not any(
        "t_20240101" in path for path in lake.read("t", above=1).inputFiles()
    )
    incremental_load(lake, warehouse, day(3), latest_only)
    assert values(warehouse.read("t"), "id") == expected


def test_sync_resumes_after_load_failure(spark, lake, warehouse, stop_before_commit):
    source = FakeKeySource(spark, a=[1, 2], b=[3])
    stop_before_commit(warehouse.table("a"))
    with pytest.raises(InterruptedError):
        sync(source, lake, warehouse, day(1))
    sync(source, lake, warehouse, day(2))
    assert [values(warehouse.read(table), "id") for table in "ab"] == [[1, 2], [3]]


def test_snapshot_supersedes_older_batches_only_when_complete(spark, lake, warehouse):
    incremental_extract(FakeKeySource(spark, t=[1, 9]), lake, day(1))
    with pytest.raises(Exception, match="stopped by the test"):
        lake.write_snapshot(
            "t", inject_task_failure(spark.range(40, numPartitions=4), "id", 39), day(2)
        )
    assert values(lake.read("t"), "id") == [1, 9]
    full_extract(FakeKeySource(spark, t=[1, 2], none=[]), lake, day(2))
    report_df = full_load(lake, warehouse, day(2))
    assert get_replication_outcomes(report_df) == [
        ("none", "empty", 0, None),
        ("t", "written", 2, 2),
    ]
    assert [Path(folder).name for folder in lake.retired_folders("t")] == [
        "t_20240101000000"
    ]
    assert [file.read_text() for file in Path(lake.location).glob("none/*/*.csv")] == [
        "id,text\n"
    ]


def test_duplicate_batch_label_is_rejected(spark, lake):
    incremental_extract(FakeKeySource(spark, t=[1]), lake, day(1))
    with pytest.raises(FileExistsError, match="t_20240101000000"):
        incremental_extract(FakeKeySource(spark, t=[1, 2]), lake, day(1))
    assert lake.mark("t") == 1


@pytest.mark.parametrize("stopped", ["quarantine", "file_index", "coupons"])
def test_bad_records_are_quarantined_once(
    deliver, warehouse, stop_before_commit, stopped
):
    def run_load(contents, run_day):
        lake = FileLake(deliver(contents), get_declared_schemas(), warehouse.location)
        incremental_load(lake, warehouse, day(run_day))
        return lake

    stop_before_commit(warehouse.table(stopped))
    with pytest.raises(InterruptedError):
        run_load(
            {"coupons/a b.csv": "coupon_id,code\n1,007\nx,y\n", "coupons/none.csv": ""},
            1,
        )
    lake = run_load({"coupons/c.csv": "code,coupon_id\nNA,2\n3\n"}, 2)
    assert count_row_occurrences(warehouse.read("coupons")) == Counter(
        [(1, "007", day(2)), (2, "NA", day(2))]
    )
    rejected = count_row_occurrences(lake.quarantine.read(), "file_path", "record")
    assert rejected == Counter([("coupons/a b.csv", "x,y"), ("coupons/c.csv", "3")])


def test_header_only_file_truncates_target_but_blank_file_does_not(
    spark, deliver, warehouse, tmp_path
):
    for table in ("blank", "coupons"):
        warehouse.replace(table, spark.range(1))
    files_df = deliver(
        {"blank/blank.csv": "\n", "coupons/coupons.csv": "coupon_id,code\n"}
    )
    full_load(
        FileLake(files_df, get_declared_schemas(), str(tmp_path / "screening")),
        warehouse,
        day(1),
    )
    assert [warehouse.read(table).count() for table in ("blank", "coupons")] == [1, 0]


def test_unreadable_target_fails_load_before_any_write(
    spark, deliver, warehouse, tmp_path
):
    warehouse.replace("coupons", spark.range(1))
    for file in Path(warehouse.location).rglob("*.parquet"):
        file.write_text("damaged for the test")
    files_df = deliver({"coupons/c.csv": "coupon_id\n5\nx\n", "other/o.csv": "id\n1\n"})
    lake = FileLake(files_df, get_declared_schemas(), str(tmp_path / "screening"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        incremental_load(lake, warehouse, day(1))
    assert warehouse.tables() == ["coupons"] and not lake.quarantine.exists()


def test_compaction_partitions_by_month_and_records_rejection_reasons(
    deliver, warehouse
):
    csv_text = (
        "shipment_id,shipped_at\n1,2024-01-05 10:00:00\n2,2024-02-05 10:00:00\n,\nx,\n"
    )
    files_df = deliver({"shipments/a.csv": csv_text})
    schema = get_declared_schemas()["shipments"]
    for _ in range(2):
        compacted_df = compact(files_df, "shipments", schema, "shipped_at", warehouse)
    partitions = sorted(Path(file).parent.name for file in compacted_df.inputFiles())
    assert partitions == ["month_start=2024-01-01", "month_start=2024-02-01"]
    rejected = count_row_occurrences(
        warehouse.read("shipments_quarantine"), "record", "reason"
    )
    assert rejected == Counter([(",", "null_key"), ("x,", "bad_record")])


def test_full_extract_can_be_retried_with_same_run_time(spark, lake):
    source = FakeKeySource(spark, a=[1], b=[2])
    failing_source = FakeKeySource(spark, a=[1])
    failing_source.rows["b"] = inject_task_failure(spark.range(3), "id", 2)
    with pytest.raises(Exception, match="stopped by the test"):
        full_extract(failing_source, lake, day(1))
    report_df = full_extract(source, lake, day(1))
    assert get_replication_outcomes(report_df) == [
        ("a", "written", 1, 1),
        ("b", "written", 1, 2),
    ]


def test_path_filter_prunes_non_matching_files(deliver, tmp_path):
    matching_path = "a b/é+%20[1].csv"
    files_df = deliver({matching_path: "id\n1\n", "other/gone.csv": "id\n2\n"})
    next(tmp_path.rglob("gone.csv")).unlink()
    filtered_df = files_df.where(F.col("file_path").startswith("a b/"))
    assert count_row_occurrences(filtered_df, "file_path", "content") == Counter(
        [(matching_path, "id\n1\n")]
    )


def test_detects_drift_in_values_duplicate_counts_and_null_positions(spark):
    schema = "id bigint, a string, b string"
    max_key = 2**63 - 1
    common_rows = [(-4, "x", "x"), (-1, "x", "x")]
    source = [
        (None, "x", "x"),
        (1, "x", None),
        (4, "x", "x"),
        (4, "x", "x"),
        (max_key, "x", "x"),
    ]
    replica = [(1, None, "x"), (4, "x", "x"), (max_key, "x", "y")]
    dfs = (
        create_small_df(spark, [*common_rows, *rows], schema)
        for rows in (source, replica)
    )
    assert count_row_occurrences(find_drifted_ranges(*dfs, range_bits=2)) == Counter(
        [(None, None, 1, 0), (0, 3, 1, 1), (4, 7, 2, 1), (max_key - 3, max_key, 1, 1)]
    )


def test_repair_copies_only_drifted_rows_and_skips_keys_above_watermark(
    spark, lake, warehouse
):
    sync(FakeKeySource(spark, t=[-3, 0, 5, 9, 20]), lake, warehouse, day(1))
    source = FakeKeySource(spark, t=[None, -3, 0, 1, 9, 20, 21], unsynced=[1])
    reports = [
        get_replication_outcomes(repair(source, lake, warehouse, day(n), range_bits=2))
        for n in (2, 3)
    ]
    assert reports == [[("t", "repaired", 2, 20)], [("t", "in_step", 0, 20)]]
    sync(source, lake, warehouse, day(4))
    ingestion_days = {None: 2, -3: 1, 0: 1, 1: 2, 9: 1, 20: 1, 21: 4}
    stored_rows = count_row_occurrences(warehouse.read("t"), "id", "ingestion_time")
    assert stored_rows == Counter(
        (key, day(run_day)) for key, run_day in ingestion_days.items()
    )


@pytest.mark.parametrize("listed", [0, key_set.MAX_LISTED_KEYS])
def test_falls_back_to_older_file_when_latest_is_blank(spark, monkeypatch, listed):
    monkeypatch.setattr(key_set, "MAX_LISTED_KEYS", listed)
    contents = {
        "a/1": "id",
        "a/2": "id",
        "b/1": "id",
        "b/2": "id",
        "b/3": "\n",
        "c/1": "",
    }
    files = (
        {"file_path": p, "modified_at": day(1), "content": c}
        for p, c in contents.items()
    )
    latest_df = get_latest_files(make_raw_df(spark, "lake_files", *files))
    assert values(latest_df, "file_path") == ["a/2", "b/2"]


def test_duplicate_bad_records_are_all_quarantined(deliver, warehouse):
    files_df = deliver({"coupons/a.csv": "coupon_id,code\nx,y\n1,a\nx,y\n"})
    lake = FileLake(files_df, get_declared_schemas(), warehouse.location)
    lake.screen()
    assert values(lake.quarantine.read(), "record") == ["x,y", "x,y"]
    assert count_row_occurrences(lake.summary(), "rows_rejected", "mark") == Counter(
        [(2, 1)]
    )


def test_subsequent_loads_do_not_revert_repair(spark, lake, warehouse):
    sync(FakeKeySource(spark, t=[1, 2, 3]), lake, warehouse, day(1))
    source = FakeKeySource(spark, t=[1, 2])
    repair(source, lake, warehouse, day(2))
    sync(source, lake, warehouse, day(3))
    assert values(warehouse.read("t"), "id") == [1, 2]
    full_load(lake, warehouse, day(4))
    assert values(warehouse.read("t"), "id") == [1, 2]


def test_file_loader_ignores_superseded_snapshots(spark, lake, warehouse, tmp_path):
    def load_and_get_ids():
        file_lake = FileLake(
            read_files(spark, lake.location), {}, str(tmp_path / "screening")
        )
        full_load(file_lake, warehouse, day(9))
        return values(warehouse.read("t"), "id")

    full_extract(FakeKeySource(spark, t=[1, 2]), lake, day(1))
    assert load_and_get_ids() == [1, 2]
    full_extract(FakeKeySource(spark, t=[2, 3]), lake, day(2))
    incremental_extract(FakeKeySource(spark, t=[2, 3, 4]), lake, day(3))
    assert load_and_get_ids() == [2, 3, 4]


def test_load_does_not_reparse_validated_files(deliver, warehouse, tmp_path):
    files_df = deliver({f"{table}/a.csv": "id\n1\n" for table in "abc"})
    lake = FileLake(files_df, {}, str(tmp_path / "screening"))
    lake.screen()
    for file in tmp_path.rglob("a.csv"):
        mtime_ns = file.stat().st_mtime_ns
        file.write_text("id\n2\n")
        os.utime(file, ns=(mtime_ns, mtime_ns))
    full_load(lake, warehouse, day(1))
    assert [values(warehouse.read(table), "id") for table in "abc"] == [[1]] * 3


def test_declared_schema_change_reparses_all_files(deliver, warehouse, tmp_path):
    files_df = deliver(
        {"payments/a.csv": "payment_id,paid_on\n1,2024-01-05\n2,never\n"}
    )
    for schemas, rejected in (({}, []), (get_declared_schemas(), ["2,never"])):
        lake = FileLake(files_df, schemas, str(tmp_path / "screening"))
        full_load(lake, warehouse, day(1))
        assert values(lake.quarantine.read(), "record") == rejected
    assert values(warehouse.read("payments"), "paid_on") == [date(2024, 1, 5)]


def test_schema_inference_uses_all_files_and_preserves_all_columns(
    deliver, warehouse, table
):
    contents = {
        "t/a.csv": "name,amount,code,ok\nNA,1,007,True\nragged\n",
        "t/b.csv": "code,amount,Name,ingestion_time\nx,-2.5,7,old\n",
        "bare/bare.csv": "id\n",
        "blank/blank.csv": "\n",
    }
    report_df = load_inferred(deliver(contents), warehouse, table, day(1))
    assert get_replication_outcomes(report_df) == [
        ("bare", "empty", 0, None),
        ("t", "written", 2, None),
    ]
    assert count_row_occurrences(table.read()) == Counter([("t", "t/a.csv", "ragged")])
    assert values(warehouse.read("t"), "ingestion_time") == [day(1)] * 2
    assert sorted(
        count_row_occurrences(
            compute_column_totals(warehouse.read("t").drop("ingestion_time"))
        )
    ) == [
        ("Name", "bigint", 2, 1, 1, 7.0),
        ("amount", "double", 2, 0, 2, -1.5),
        ("code", "string", 2, 0, 2, 4.0),
        ("name", "string", 2, 1, 1, 2.0),
        ("ok", "boolean", 2, 1, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "key_type, number", [("decimal(18,2)", Decimal), ("double", float)]
)
def test_fractional_watermark_is_not_rounded(spark, lake, warehouse, key_type, number):
    for run_day, keys in enumerate(
        (["1.1"], ["1.1", "1.05", "1.2"], ["1.1", "1.2"]), start=1
    ):
        sync(
            FakeKeySource(spark, key_type, t=map(number, keys)),
            lake,
            warehouse,
            day(run_day),
        )
    assert values(warehouse.read("t"), "id") == [number("1.1"), number("1.2")]


@pytest.mark.parametrize("sieve_bits, most_joined", [(20, 320), (1, 2_000)])
def test_large_repair_shuffles_only_drift_candidates(
    spark, lake, warehouse, monkeypatch, sieve_bits, most_joined
):
    sync(FakeKeySource(spark, t=[-1, 500, *range(300, 1_990)]), lake, warehouse, day(1))
    shuffled_row_counts = []
    original_join = key_set.KeySet._join

    def join_spy(keys, df, how):
        shuffled_row_counts.append(0 if keys.is_small else df.count())
        return original_join(keys, df, how)

    monkeypatch.setattr(key_set.KeySet, "_join", join_spy)
    monkeypatch.setattr(key_set, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(drift, "SIEVE_BITS", sieve_bits)
    keys = [None, *range(1_990)]
    repair(FakeKeySource(spark, t=keys), lake, warehouse, day(2))
    assert values(warehouse.read("t"), "id") == values(lake.read("t"), "id") == keys
    assert 0 < max(shuffled_row_counts) <= most_joined

"""Test stream recovery from failures between writes or between a write and its checkpoint."""

from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lakemart.replication.schemas import get_declared_schemas
from lakemart.sources import tables
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import Table, TableFolder
from lakemart.star import CUSTOMER
from lakemart.streaming import figures, history, loads
from lakemart.streaming.runner import MicroBatch
from tests.builders import count_row_occurrences, day, make_raw_df, make_sales_df


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to a streaming file source and run a job until all input is processed."""

    def append_and_run(job, output, df):
        source_dir = str(tmp_path / "inbox")
        df.write.mode("append").parquet(source_dir)
        job(
            spark.readStream.schema(df.schema).parquet(source_dir), output
        ).awaitTermination()

    return append_and_run


def read_table_contents(folder):
    return {
        name: count_row_occurrences(folder.read(name).drop("ingestion_time"))
        for name in folder.tables()
    }


@pytest.mark.parametrize(
    "name", ["files", "fact", "dedup", "history", "regions", "hours", "spells"]
)
def test_recovery_from_post_commit_crash_matches_single_batch_run(
    spark, awkward_data, warehouse, tmp_path, feed, monkeypatch, name
):
    raw = RawTables(spark, awkward_data)
    payments_schema = get_declared_schemas()["payments"]
    salespeople_df = raw["dimsalesperson"]
    source_table, job = {
        "files": (
            "lake_files",
            partial(loads.load_files, table="payments", schema=payments_schema),
        ),
        "fact": ("salesfact", loads.upsert_sales),
        "dedup": ("salesfact", loads.deduplicate_sales),
        "history": (
            "customer_feed",
            partial(history.track_history, dimension=CUSTOMER),
        ),
        "regions": (
            "salesfact",
            partial(figures.total_by_region, salespeople=salespeople_df),
        ),
        "hours": ("salesfact", partial(figures.monitor_quality, raw=raw)),
        "spells": ("salesfact", figures.track_spells),
    }[name]
    first_batch_df, second_batch_df = raw[source_table].randomSplit([1.0, 1.0], seed=0)
    feed(job, warehouse, first_batch_df)

    original_commit = Table._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Table, "_commit", commit_and_crash)
        feed(job, warehouse, second_batch_df)
    feed(job, warehouse, second_batch_df.limit(0))

    baseline = TableFolder(spark, str(tmp_path / "undisturbed"))
    feed(job, baseline, second_batch_df.limit(0))
    assert read_table_contents(warehouse) == read_table_contents(baseline)


def test_late_arriving_row_merges_two_sessions(spark, warehouse, feed):
    days = [date(2024, 1, 1), date(2024, 3, 1), date(2024, 1, 31)]
    feed(
        figures.track_spells,
        warehouse,
        make_sales_df(spark, {"date": days[0]}, {"date": days[1]}),
    )
    assert warehouse.read(figures.PURCHASE_SESSIONS).count() == 2
    feed(figures.track_spells, warehouse, make_sales_df(spark, {"date": days[2]}))
    assert warehouse.read(figures.PURCHASE_SESSIONS).collect() == [
        (1, days[0], days[1], 3, 30)
    ]


def test_late_arriving_delete_turns_noop_change_into_new_version(
    spark, warehouse, feed
):
    job = partial(history.track_history, dimension=CUSTOMER)
    changes = [
        {"change_id": 1, "_synced_at": day(5)},
        {"change_id": 3, "_synced_at": day(2)},
    ]
    feed(job, warehouse, make_raw_df(spark, "customer_feed", *changes))
    delete = {"change_id": 2, "_deleted": True, "_landed_at": day(9)}
    feed(job, warehouse, make_raw_df(spark, "customer_feed", delete))
    history_df = warehouse.read(history.history_table(CUSTOMER))
    assert count_row_occurrences(history_df, "change_id", "valid_to") == Counter(
        [(1, day(9)), (3, None)]
    )


def test_detects_lost_checkpoint(spark, table):
    table.append(spark.range(1), **MicroBatch("stream", 5, None).note)
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        MicroBatch("stream", 0, None).is_new_to(table)

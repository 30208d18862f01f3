import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from lakemart.sources.raw import RawTables
from lakemart.star import CUSTOMER, SALE_COLUMNS
from lakemart.warehouse.held_sales import HeldSales
from lakemart.warehouse.histories import History
from lakemart.warehouse.members import CurrentMembers
from lakemart.warehouse.queries import dev_star_sample
from lakemart.warehouse.sample import compute_customer_metrics, is_sampled, sample_star
from lakemart.warehouse.staging import stage
from tests.builders import (
    count_row_occurrences,
    day,
    make_raw_df,
    make_sales_df,
    values,
)


def make_synced_sales(spark, *rows):
    """Build a sales DataFrame from (id, sync day, quantity) tuples."""
    columns = ("sales_id", "_synced_at", "quantity")
    return make_sales_df(
        spark, *(dict(zip(columns, (i, d and day(d), q))) for i, d, q in rows)
    )


def customers(spark, *rows):
    """Build a raw customer DataFrame from (id, name, sync day) tuples."""
    columns = ("customer_id", "customer_name", "_synced_at")
    records = (dict(zip(columns, (i, name, d and day(d)))) for i, name, d in rows)
    return make_raw_df(spark, "dimcustomer", *records)


def test_staging_reports_missing_column(spark):
    with pytest.raises(ValueError, match="quantity"):
        stage(make_sales_df(spark).drop("quantity"), SALE_COLUMNS)


def test_history_detects_updates_by_sync_timestamp_only(spark, warehouse):
    history = History(warehouse, CUSTOMER)
    history.advance(customers(spark, *((i, "a", 2) for i in range(1, 6))), day(10))
    second_snapshot_df = customers(
        spark, (1, "a", 3), (2, "b", 2), (3, "b", 1), (4, "b", None)
    )
    history.advance(second_snapshot_df, day(11))
    closed_files = [
        file for file in history.read().inputFiles() if "is_open=false" in file
    ]
    for _ in range(2):
        history.advance(
            second_snapshot_df.union(customers(spark, (5, "back", 2))), day(12)
        )
    assert count_row_occurrences(
        history.read(), "customer_id", "customer_name", "valid_from", "valid_to"
    ) == Counter(
        [
            (1, "a", day(2), day(3)),
            (1, "a", day(3), None),
            *((unchanged_id, "a", day(2), None) for unchanged_id in (2, 3, 4)),
            (5, "a", day(2), day(11)),
            (5, "back", day(2), None),
        ]
    )
    assert closed_files and set(closed_files) <= set(history.read().inputFiles())


def test_history_can_keep_deleted_members_open(spark, warehouse):
    history = History(warehouse, CUSTOMER, close_deleted=False)
    history.advance(customers(spark, (1, "a", 1)), day(1))
    history.advance(customers(spark), day(2))
    assert values(history.read(), "valid_to") == [None]


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_history_rejects_null_and_duplicate_ids(spark, warehouse, ids):
    with pytest.raises(ValueError, match="customer_id must be unique"):
        History(warehouse, CUSTOMER).advance(
            customers(spark, *((i, "a", 1) for i in ids)), day(1)
        )
    assert warehouse.tables() == []


def test_change_log_recovers_after_interrupted_merge(
    spark, warehouse, stop_before_commit
):
    changes = [
        {"change_id": 1, "customer_name": "a", "_landed_at": day(1)},
        {"change_id": 3, "_deleted": True, "_landed_at": day(2)},
        {"change_id": 2, "customer_name": "late", "_landed_at": day(3)},
    ]
    members = CurrentMembers(warehouse, CUSTOMER)
    members.merge(make_raw_df(spark, "customer_feed", *changes[:1]), day(1))
    assert count_row_occurrences(members.read()) == Counter([(1, "a", None)])
    stop_before_commit(warehouse.table("customer_change_log"))
    with pytest.raises(InterruptedError):
        members.merge(make_raw_df(spark, "customer_feed", *changes[:2]), day(2))
    for _ in range(2):
        members.merge(make_raw_df(spark, "customer_feed", *changes), day(3))
    assert members.read().isEmpty()
    assert count_row_occurrences(members.log(), "run_at", "action") == {
        (day(1), "insert"): 1,
        (day(2), "delete"): 1,
    }


def test_member_changes_are_appended_until_compaction_threshold(spark, warehouse):
    members = CurrentMembers(warehouse, CUSTOMER)
    table = warehouse.table("current_customer")
    feed, expected_names = [], {}

    def merge_and_verify(run_day, updates):
        for customer_id, name in updates.items():
            change = {
                "change_id": len(feed),
                "customer_id": customer_id,
                "customer_name": name,
            }
            feed.append(change | {"_deleted": name is None, "_landed_at": day(run_day)})
        expected_names.update(updates)
        members.merge(make_raw_df(spark, "customer_feed", *feed), day(run_day))
        assert count_row_occurrences(members.read()) == Counter(
            (c, name, None) for c, name in expected_names.items() if name
        )
        return set(table.read().inputFiles()), table.read().count()

    original_files, _ = merge_and_verify(1, dict.fromkeys(range(20), "a"))
    merge_and_verify(2, {0: "b", 19: None})
    files, row_count = merge_and_verify(3, {0: "c", 20: "new"})
    assert original_files < files and row_count == 24
    files, row_count = merge_and_verify(4, {1: "d", 2: None})
    assert not original_files & files and row_count == 21
    assert merge_and_verify(5, {19: "back"})[1] == 22
    renames_df = members.log().where("customer_id = 0 AND action = 'update'")
    assert count_row_occurrences(
        renames_df, "old.customer_name", "new.customer_name"
    ) == {("a", "b"): 1, ("b", "c"): 1}


def test_ten_percent_sample_preserves_customer_metrics(spark, medium_data):
    all_metrics = count_row_occurrences(
        compute_customer_metrics(RawTables(spark, medium_data)).dropna(
            subset="customer_id"
        )
    )
    sample_metrics = count_row_occurrences(dev_star_sample(spark, medium_data))
    assert sample_metrics <= all_metrics
    assert (
        abs(len(sample_metrics) - len(all_metrics) / 10)
        <= 1.5 * math.sqrt(len(all_metrics)) + 1
    )


def test_sample_preserves_referential_integrity(spark, awkward_data, warehouse):
    raw = RawTables(spark, awkward_data)
    expected_df = compute_customer_metrics(raw).where(
        is_sampled(F.col("customer_id"), 0.5)
    )
    assert (
        count_row_occurrences(
            compute_customer_metrics(sample_star(raw, warehouse, 0.5))
        )
        == count_row_occurrences(expected_df)
        != {}
    )


def test_history_rejects_change_feed_with_null_id(spark, warehouse):
    feed_df = make_raw_df(spark, "customer_feed", {"change_id": 1, "customer_id": None})
    with pytest.raises(ValueError, match="customer_id must be unique and not null"):
        History(warehouse, CUSTOMER).advance_from_feed(feed_df, day(1))
    assert warehouse.tables() == []


@pytest.mark.parametrize(
    "stopped", ["release_decisions", "released_sales", "held_sales"]
)
def test_each_sale_is_released_or_held_after_retry(
    spark, warehouse, stop_before_commit, stopped
):
    feeds = ("customer_feed", "product_feed", "salesperson_feed")
    raw = {feed: make_raw_df(spark, feed, {"change_id": 1}) for feed in feeds}
    raw["salesfact"] = make_sales_df(
        spark, {}, {"product_id": 2}, {"customer_id": None}
    )
    held_sales = HeldSales(warehouse)
    held_sales.run(raw, day(1))
    changes = [{"change_id": 2, "_deleted": True}, {"change_id": 3, "product_id": 2}]
    raw["product_feed"] = raw["product_feed"].union(
        make_raw_df(spark, "product_feed", *changes)
    )
    stop_before_commit(warehouse.table(stopped))
    with pytest.raises(InterruptedError):
        held_sales.run(raw, day(2))
    for _ in range(2):
        held_sales.run(raw, day(2))
    assert count_row_occurrences(
        held_sales.read(), "product_id", "first_seen_at", "released_at", "waiting_for"
    ) == Counter(
        [
            (1, day(1), day(1), None),
            (2, day(1), day(2), None),
            (1, day(1), None, "customer,product"),
        ]
    )

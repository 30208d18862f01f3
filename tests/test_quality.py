"""Test data quality and freshness checks with rules beyond the star schema defaults."""

from collections import Counter
from datetime import timedelta

import pytest

from lakemart.functions.times import MICROSECOND
from lakemart.quality.checks import (
    NotNull,
    Relationship,
    Unique,
    run_checks,
    with_failure_reasons,
)
from lakemart.quality.freshness import FreshnessThresholds, check_source_freshness
from lakemart.quality.history_audit import find_missed_updates, find_invalid_periods
from lakemart.quality.offenders import CLEAN_SALES, route_sales
from lakemart.quality.reconciliation import late_members
from lakemart.quality.rules import RAW_CHECKS
from lakemart.runtime import create_small_df
from lakemart.sources.raw import RawTables
from lakemart.star import PRODUCT, RAW_SALES, RAW_STAR
from lakemart.warehouse.histories import History
from tests.builders import (
    count_row_occurrences,
    day,
    make_raw_df,
    make_sales_df,
    values,
)


def test_checks_can_be_declared_on_any_table_and_column(spark):
    staff_df = create_small_df(
        spark, [(1, None), (2, 1), (2, 9), (2, 9), (None, 2)], "id int, `boss id` int"
    )
    checks = [
        Unique("staff", "id"),
        NotNull("staff", "boss id"),
        Relationship("staff", "boss id", "staff", "id"),
    ]
    results = count_row_occurrences(
        run_checks({"staff": staff_df}, checks), "check_name", "failures"
    )
    assert results == Counter([("unique", 1), ("not_null", 1), ("relationships", 2)])
    assert values(
        with_failure_reasons({"staff": staff_df}, "staff", checks), "reasons"
    ) == [
        "",
        "not_null:boss id",
        *["relationships:boss id,unique:id"] * 2,
        "unique:id",
    ]


def test_clean_table_passes_all_sales_checks(spark, awkward_data, warehouse):
    raw = RawTables(spark, awkward_data, RAW_STAR)
    for _ in range(2):
        route_sales(raw, warehouse)
    stored_count = sum(warehouse.read(name).count() for name in warehouse.tables())
    assert stored_count == raw[RAW_SALES].count()
    sales_checks = [check for check in RAW_CHECKS if check.table == RAW_SALES]
    results_df = run_checks(
        {**raw, RAW_SALES: warehouse.read(CLEAN_SALES)}, sales_checks
    )
    assert values(results_df, "status") == ["pass"] * 12


@pytest.mark.parametrize(
    "minutes, micros, status",
    [(-1, 0, "pass"), (5, 0, "pass"), (5, 1, "warn"), (10, 1, "error")],
)
def test_freshness_thresholds_have_microsecond_precision(
    spark, minutes, micros, status
):
    as_of = day(1) + timedelta(minutes=minutes) + micros * MICROSECOND
    thresholds = FreshnessThresholds(timedelta(minutes=5), timedelta(minutes=10))
    assert values(
        check_source_freshness({"t": make_sales_df(spark, {})}, as_of, thresholds),
        "status",
    ) == [status]


def test_placeholders_are_created_only_for_missing_dimension_members(spark, warehouse):
    changes = [{"_landed_at": day(2)}, {"product_id": 2, "_deleted": True}]
    feed_df = make_raw_df(spark, "product_feed", *changes)
    late_df = late_members(
        make_sales_df(spark, {}, {"product_id": 2}), feed_df, PRODUCT, warehouse
    )
    assert count_row_occurrences(late_df, "member_id", "known_at") == Counter(
        [(1, day(2)), (2, None)]
    )
    assert warehouse.read("placeholder_product").collect() == [(2, None, None, None)]


def test_audits_detect_history_errors_caused_by_unreliable_timestamps(spark, warehouse):
    def make_products_df(name, sync_days):
        records = (
            {
                "product_id": key,
                "product_name": name,
                "_synced_at": sync_day and day(sync_day),
            }
            for key, sync_day in sync_days.items()
        )
        return make_raw_df(spark, "dimproduct", *records)

    history = History(warehouse, PRODUCT)
    history.advance(
        make_products_df("old", {1: 2, 2: 2, 3: None, 4: 2, 5: 20, 6: 2}), day(10)
    )
    updated_df = make_products_df("new", {1: 2, 2: 1, 3: 5, 6: 3})
    history.advance(updated_df, day(11))
    reinserted_df = updated_df.union(make_products_df("old", {4: 2}))
    history.advance(reinserted_df, day(12))
    invalid_periods = count_row_occurrences(
        find_invalid_periods(history.read(), PRODUCT.key), PRODUCT.key, "fault"
    )
    assert invalid_periods == Counter(
        [(3, "no_start"), (4, "overlap"), (5, "ends_before_start")]
    )
    missed_updates = count_row_occurrences(
        find_missed_updates(history.read(), reinserted_df, PRODUCT),
        PRODUCT.key,
        "reason",
    )
    assert missed_updates == Counter(
        [(1, "same_stamp"), (2, "older_stamp"), (3, "no_stamp")]
    )

"""Test reports on small synthetic datasets against manually calculated results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from lakemart.cli import named_queries
from tests.awkward import write_tables
from tests.builders import count_row_occurrences

QUERIES = named_queries()
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def at(month, day, hour=0):
    return datetime(2024, month, day, hour)


def make_sale_row(sales_id, dimension_keys, sold_at, quantity, amount):
    return (
        sales_id,
        *dimension_keys,
        sold_at.date(),
        quantity,
        amount,
        None,
        sold_at,
        sold_at,
    )


def change(change_id, member_id, changed_at, *attributes):
    return (
        change_id,
        member_id,
        *attributes,
        changed_at,
        changed_at,
        not any(attributes),
    )


def make_synced_sale_row(sales_id, amount, synced_at, landed_at):
    return (
        sales_id,
        1,
        1,
        1,
        date(2024, 1, 5),
        1,
        Decimal(amount),
        None,
        synced_at,
        landed_at,
    )


def make_catalog_column_row(database, table, column, data_type):
    return (database, "public", table, "BASE TABLE", column, 1, data_type)


SNAPSHOT = "coupons/coupons.csv"
INCREMENT = "coupons/coupons_20240101020000.csv"
TABLES = {
    "salesfact": [
        make_sale_row(1, (1, 1, 1), at(1, 10), 1, Decimal(100)),
        make_sale_row(2, (1, 1, 1), at(1, 14), 2, Decimal(50)),
        make_sale_row(3, (2, 2, 2), at(1, 14), 1, Decimal(150)),
        make_sale_row(4, (2, 2, 2), at(2, 3), 1, None),
        make_sale_row(5, (1, 1, 1), at(3, 4), 3, Decimal(660)),
        make_sale_row(6, (None, 3, 9), at(3, 5), 1, Decimal(40)),
    ],
    "dimcustomer": [(1, "Acme", " NORTH ", at(1, 20)), (2, "Acme", "South", at(1, 20))],
    "dimproduct": [(1, "bolt", "Parts", None, None), (2, "saw", None, None, None)],
    "dimsalesperson": [(1, "Sam", "East", None), *[(2, "Kim", "West", None)] * 2],
    "dimdate": [
        (day, None, None, None, None) for day in (date(2024, 1, 14), date(2024, 2, 3))
    ],
    "country_currency": [("north", "Crown", "NCR")],
    "customer_feed": [
        change(1, 1, at(1, 1), "Acme", "North"),
        change(2, 1, at(1, 14, 12), "Acme", "South"),
        change(3, 2, at(1, 20), " ACME ", "south"),
        change(4, 1, at(3, 1), None, None),
        change(5, 3, at(2, 1), "Bolt", "North"),
    ],
    "product_feed": [
        change(1, 1, at(1, 1), "bolt", "Parts", Decimal(10)),
        change(2, 1, at(1, 2), "bolts", "Parts", Decimal(10)),
        change(3, 1, at(2, 1), "bolts", "Parts", Decimal(12)),
        change(4, 1, at(4, 1), None, None, None),
    ],
    "lake_files": [
        (SNAPSHOT, at(1, 1, 1), "coupon_id,code\n1,a\n2,b\nx,c\n"),
        (INCREMENT, at(1, 1, 2), "code,coupon_id,new\n7,2,\n"),
        ("loose.v1.csv", at(1, 1), ""),
    ],
    "db_columns": [
        make_catalog_column_row("source", "a", "id", "bigint"),
        make_catalog_column_row("target", "a", "id", "integer"),
        make_catalog_column_row("source", "a", "Name", "text"),
        make_catalog_column_row("target", "a", "name", "text"),
        make_catalog_column_row("target", "a", "ingestion_time", "timestamp"),
        make_catalog_column_row("source", "b", "id", "bigint"),
        make_catalog_column_row("target", "c", "id", "bigint"),
    ],
}
EXPECTED_RESULTS = {
    "sales_by_currency": [
        (JAN, "NCR", 2, 1, 150),
        (JAN, None, 1, 1, 150),
        (FEB, None, 1, 1, 0),
        (MAR, "NCR", 1, 1, 660),
    ],
    "top_products_by_region": [
        ("East", JAN, 1, 1, 150, 3),
        ("East", MAR, 1, 1, 660, 3),
        ("West", JAN, 1, 2, 300, 2),
        ("West", FEB, 1, 2, 0, 2),
    ],
    "salesperson_leaderboard": [
        (1, JAN, 150, 1, 1, 150, 150),
        (2, JAN, 150, 1, 1, 150, 150),
        (2, FEB, 0, 1, 1, -150, 150),
        (1, MAR, 660, 1, 1, 660, 810),
        (9, MAR, 40, 0, 2, 40, 40),
    ],
    "daily_sales_trend": [
        ("Parts", date(2024, 1, 14), 50, 150, 150, 0),
        ("Parts", date(2024, 2, 3), 0, 0, 150, 0),
        (None, date(2024, 1, 14), 150, 150, 150, 0),
        (None, date(2024, 2, 3), 0, 0, 150, 0),
    ],
    "cohort_retention": [
        (JAN, 0, 2, 2, 1.0, 300),
        (JAN, 1, 2, 1, 0.5, 0),
        (JAN, 2, 2, 1, 0.5, 660),
    ],
    "customer_rfm": [(1, 303, 3, 810, 3, 3, 3), (2, 333, 2, 150, 1, 1, 1)],
    "customer_revenue_bridge": [
        (JAN, "new", 2, 300),
        (FEB, "lost", 1, -150),
        (FEB, "shrunk", 1, -150),
        (MAR, "returned", 1, 660),
        (MAR, "lost", 1, 0),
        (APR, "lost", 1, -660),
    ],
    "product_abc_classes": [
        (1, 810, 1, 0.81, "A"),
        (2, 150, 2, 0.96, "B"),
        (3, 40, 3, 1.0, "C"),
    ],
    "repurchase_intervals": [(1, 1, 1, 2, 27, 27), (2, 1, 1, 1, 20, 20)],
    "product_price_periods": [
        (1, 1, 10, 2, at(1, 1), at(2, 1), "reprice", None),
        (1, 3, 12, 1, at(2, 1), at(4, 1), "delete", 10),
    ],
    "duplicate_customer_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "mart_reconciliation": [
        (JAN, 3, 300, 1, 100, 1, 150, 350),
        (FEB, 1, 0, 0, 0, 1, 0, 0),
        (MAR, 2, 700, 2, 700, 0, 0, 0),
    ],
    "name_collisions": [("dimcustomer", "Acme", 2, 1, 5, 960)],
    "dimension_reconcile": [
        (1, "extra", 1, None),
        (2, "changed", 1, "customer_name,country"),
        (3, "missing", 0, None),
    ],
    "lake_scan": [
        (SNAPSHOT, "coupons", "coupons", "snapshot", None, 27, 2, 1, 1, 2),
        (
            INCREMENT,
            "coupons_20240101020000",
            "coupons",
            "increment",
            at(1, 1, 2),
            24,
            1,
            0,
            2,
            2,
        ),
        ("loose.v1.csv", "loose.v1", "loose.v1", "snapshot", None, 0, 0, 0, None, None),
    ],
    "lake_header_drift": [(INCREMENT, "coupons", SNAPSHOT, "new", "", True)],
    "skipped_lake_files": [(SNAPSHOT, "coupons", at(1, 1, 6), INCREMENT, 2, 1)],
    "csv_infer_types": [
        ("coupons", "coupon_id", "string", 1, 3),
        ("coupons", "coupon_id", "bigint", 1, 1),
        ("coupons", "code", "string", 1, 3),
        ("coupons", "code", "bigint", 1, 1),
        ("coupons", "new", "empty", 1, 0),
    ],
    "catalog_schema_diff": [
        ("a", "id", "bigint", "integer", "retyped"),
        ("a", "Name", "text", None, "missing_column"),
        ("a", "name", None, "text", "extra_column"),
        ("b", "id", "bigint", None, "missing_table"),
        ("c", "id", None, "bigint", "extra_table"),
    ],
}

# An original sale, its correction, and three late arrivals with equal, null and older sync times.
SYNCED_SALES = [
    make_synced_sale_row(5, 10, at(1, 1, 12), at(1, 1, 12)),
    make_synced_sale_row(5, 12, at(2, 2, 12), at(2, 2, 12)),
    make_synced_sale_row(3, 20, at(1, 1, 12), at(1, 2, 12)),
    make_synced_sale_row(None, 1, None, at(1, 2, 12)),
    make_synced_sale_row(6, 7, at(1, 1), at(1, 2, 12)),
]
EXPECTED_MISSED_ROWS = {
    "key_mark_misses": [
        (3, 20, at(1, 2, 12), at(1, 3, 6), 5, "late_key"),
        (None, 1, at(1, 2, 12), at(1, 3, 6), 5, "null_key"),
        (5, 12, at(2, 2, 12), at(2, 3, 6), 6, "known_key"),
    ],
    "sync_mark_misses": [
        (at(1, 2), None, 1, 0, 0, 0, 0),
        (at(1, 3), at(1, 1, 12), 0, 1, 1, 1, 28),
        (at(2, 3), at(1, 1, 12), 1, 0, 0, 0, 0),
    ],
    "sales_restatements": [(JAN, 3, 37, 3, 39, 2)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report(spark, folder, name):
    assert count_row_occurrences(QUERIES[name](spark, folder)) == Counter(
        EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_MISSED_ROWS)
def test_reports_missed_late_arriving_rows(spark, tmp_path, name):
    result_df = QUERIES[name](spark, write_tables(tmp_path, salesfact=SYNCED_SALES))
    assert count_row_occurrences(result_df) == Counter(EXPECTED_MISSED_ROWS[name])


def test_cube_distinguishes_null_category_from_subtotal(spark, folder):
    assert count_row_occurrences(
        QUERIES["sales_cube"](spark, folder).where("rolled_up IN (13, 15)")
    ) == Counter(
        [
            (13, None, None, "Parts", None, 3, 6, 810),
            (13, None, None, None, None, 4, 4, 300),
            (15, None, None, None, None, 7, 10, 1110),
        ]
    )


def test_point_in_time_join_uses_dimension_state_at_end_of_sale_date(spark, folder):
    result_df = QUERIES["point_in_time_sales"](spark, folder)
    assert sorted(
        count_row_occurrences(
            result_df, "sales_id", "country", "list_price", "states_found"
        )
    ) == [
        (1, "North", 10, 2),
        (2, "South", 10, 2),
        (3, None, None, 0),
        (4, "south", None, 1),
        (5, None, 12, 1),
        (6, None, None, 0),
    ]


def test_change_at_month_boundary_counts_toward_new_month(spark, folder):
    changes_df = QUERIES["customers_at_month_end"](spark, folder).where(
        "gained + lost > 0"
    )
    assert sorted(count_row_occurrences(changes_df)) == [
        (JAN, "South", 1, 1, 0),
        (JAN, "south", 1, 1, 0),
        (FEB, "North", 1, 1, 0),
        (MAR, "South", 0, 0, 1),
    ]


def test_reports_sale_with_late_arriving_customer(spark, folder):
    result_df = QUERIES["late_arriving_members"](spark, folder).where(
        "dimension = 'customer'"
    )
    assert result_df.collect() == [("customer", 2, at(1, 20), at(1, 14), 1, 150)]


@pytest.mark.parametrize("extra_length", [1, 21_000_000])
def test_fallback_applies_only_to_invalid_responses(spark, tmp_path, extra_length):
    people = (
        '"number": 5, "people": [{"name": "Ann", "craft": "Kite"}, {"craft": "Kite"}]'
    )
    valid = [
        f'{{"extra": "{"x" * extra_length}", {people}}}',
        '{"number": 0, "people": []}',
    ]
    # Deliberately invalid payloads: truncated JSON, trailing text and wrong field types.
    invalid = [f"{{{people}", f"{{{people}}} x", '{"number": "5", "people": []}']
    invalid.append('{"number": 5, "people": {"name": "Ann"}}')
    responses = [(i, at(1, 1), 200, body) for i, body in enumerate(valid + invalid)]
    responses.append((6, at(1, 1), 400, valid[1]))
    result_df = QUERIES["payload_messages"](
        spark, write_tables(tmp_path, api_payloads=responses)
    )
    format_message = "{} is currently in space flying on the {}! Hello! :)".format
    unknown = ("unknown", "unknown")
    assert sorted(result_df.collect()) == [
        (0, 1, 5, "Ann", "Kite", False, format_message("Ann", "Kite")),
        (0, 2, 5, None, "Kite", False, None),
        *((i, 1, 12, *unknown, True, format_message(*unknown)) for i in range(2, 7)),
    ]

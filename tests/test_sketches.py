"""Test approximate aggregations against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lakemart.analytics.queries import approx_distinct_buyers
from lakemart.functions.times import MICROSECOND
from lakemart.quality import profiling, queries
from lakemart.star import RAW_STAR


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def merge_across_task_groups(monkeypatch):
    monkeypatch.setattr(profiling, "TASKS_PER_MERGE", 3)


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet")


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_approx_quantile(value, sorted_values, quantile, slack):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, "the value doesn't occur"
    tolerance = 1 + len(sorted_values) * slack
    assert min_rank - tolerance <= len(sorted_values) * quantile <= max_rank + tolerance


def test_column_profile(spark, data):
    profiles = {
        row[:2]: row for row in queries.approx_column_profile(spark, data).collect()
    }
    for table in RAW_STAR:
        for column, values in read(data, table).to_pydict().items():
            profile = profiles.pop((table, column))
            max_len = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            assert profile[2:5] == (len(values), values.count(None), max_len)
            assert_approx_count(profile.approx_distinct, len(set(values) - {None}))
    assert not profiles


def test_distinct_count_deduplicates_across_partitions(spark):
    df = spark.range(900_000, numPartitions=12).selectExpr(
        "nullif(id % 100000, 0) AS id"
    )
    [profile] = profiling.profile_columns(df).collect()
    assert profile[:4] == ("id", 900_000, 9, None)
    assert_approx_count(profile.approx_distinct, 99_999)


def test_distinct_buyers(spark, data):
    categories = defaultdict(set)
    buyers = defaultdict(set)
    for product in read(data, "dimproduct").to_pylist():
        categories[product["product_id"]].add(product["category"])
    sales = (
        read(data, "salesfact")
        .select(["customer_id", "product_id", "date"])
        .drop_null()
    )
    for customer, product, day in zip(*sales.to_pydict().values()):
        starts = {
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
            "all": None,
        }
        for category in categories[product]:
            for period in starts.items():
                buyers[(category, *period)].add(customer)
    rows = approx_distinct_buyers(spark, data).collect()
    estimates = {row[:3]: row.approx_buyers for row in rows}
    assert estimates.keys() == buyers.keys()
    for period, estimate in estimates.items():
        assert_approx_count(estimate, len(buyers[period]))


def test_landing_lag(spark, data):
    lags = defaultdict(list)
    timestamps = (
        read(data, "salesfact").select(["_synced_at", "_landed_at"]).drop_null()
    )
    for synced_at, landed_at in zip(*timestamps.to_pydict().values()):
        lags[landed_at.date().replace(day=1)].append(
            (landed_at - synced_at) // MICROSECOND
        )
    rows = queries.approx_landing_lag(spark, data).collect()
    assert len(rows) == 4 * len(lags)
    for month, permille, count, lag in rows:
        assert count == len(lags[month])
        assert_approx_quantile(
            lag, sorted(lags[month]), permille / 1000, slack=1 / 2000
        )


def test_key_splits(spark, data):
    rows = queries.approx_key_splits(spark, data).collect()
    for table in queries.GROWING_TABLES:
        keys = sorted(read(data, table).column(0).drop_null().to_pylist())
        splits = sorted(row[1:] for row in rows if row.table_name == table)
        assert len(splits) == (31 if keys else 0)
        for split, count, upper_key in splits:
            assert count == len(keys)
            assert_approx_quantile(upper_key, keys, split / 32, slack=1 / 1000)


def test_key_splits_return_existing_keys_beyond_sketch_capacity(spark):
    keys = range(2**62 + 1, 2**62 + 9_000_000, 3)
    splits = profiling.compute_key_splits(
        spark.range(keys.start, keys.stop, keys.step, 16)
    ).collect()
    for split, _, upper_key in splits:
        assert_approx_quantile(upper_key, keys, split / 32, slack=1 / 2000)


def test_hot_keys(spark, data):
    sales = read(data, "salesfact")
    estimates = {
        row[:2]: row.approx_rows
        for row in queries.approx_hot_keys(spark, data).collect()
    }
    counts = Counter(
        (column, key)
        for column in ("customer_id", "product_id", "salesperson_id")
        for key in sales[column].drop_null().to_pylist()
    )
    assert {
        key for key, count in counts.items() if count >= len(sales) / 100
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= len(sales) / 200
        assert abs(estimate - counts[key]) <= max(1, len(sales) / 400)


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000).selectExpr("if(id % 100 = 0, -1, id) AS key")
    [(_, key, estimate)] = profiling.find_hot_keys(df, ["key"]).collect()
    assert key == -1 and abs(estimate - 10_000) <= 2_500

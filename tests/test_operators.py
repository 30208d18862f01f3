"""Compare the skew-resistant operators with plain Python results on small random inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lakemart.analytics.queries import product_price_periods
from lakemart.operators import ordered
from lakemart.operators.components import with_connected_components
from lakemart.operators.gaps import find_key_gaps
from lakemart.operators.ordered import (
    Ordered,
    last_before,
    max_before,
    next_row,
    sum_before,
)
from lakemart.operators.periods import point_in_time_join
from lakemart.runtime import create_small_df
from lakemart.statements import statement
from lakemart.streaming.queries import stream_customer_history
from tests.builders import count_row_occurrences
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_scans_carry_state_across_range_boundaries(spark, ranges):
    rng = random.Random(ranges)
    rows = [
        (
            rng.choice([None, 1, 2, 2, 2]),
            position,
            rng.choice([None, None, None, -3, 0, position]),
        )
        for position in range(150)
    ]
    expected = Counter()
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [(v,) for k, p, v in rows if k == key and p > position]
        scanned = (
            sum(preceding),
            max(preceding, default=None),
            (preceding or [None])[-1],
        )
        expected[(key, position, value, *scanned, (following or [None])[0])] += 1

    value = F.col("value")
    df = create_small_df(spark, rows, "key int, at int, value int")
    scanned = Ordered.split(df, ["key"], ["at"], ranges).scan(
        total=sum_before(value),
        top=max_before(value),
        last=last_before(value),
        next=next_row("value"),
    )
    assert count_row_occurrences(scanned.rows) == expected


@pytest.mark.parametrize(
    "query, package",
    [(product_price_periods, "analytics"), (stream_customer_history, "streaming")],
)
def test_histories_are_unchanged_when_key_groups_are_split(
    spark, awkward_data, monkeypatch, query, package
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = run_sql(awkward_data, statement(package, query.__name__))
    assert_same_rows(query(session, awkward_data).toArrow(), expected)


def test_finds_key_gaps_at_block_boundaries_and_bigint_limits(spark):
    keys = [
        -(2**63),
        -(2**62),
        -16385,
        -16384,
        -1,
        0,
        2,
        16383,
        16385,
        2**63 - 2,
        2**63 - 1,
    ]
    df = create_small_df(
        spark, [("t", key) for key in [None, *keys, *keys]], "t string, key bigint"
    )
    expected = [("t", a + 1, b - 1, b - a - 1) for a, b in pairwise(keys) if b - a > 1]
    assert count_row_occurrences(find_key_gaps(df, "t", "key")) == Counter(expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((299, n) for n in range(200, 300)),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = {node: {node} for node in range(-100, 500)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = with_connected_components(
        spark.range(-100, 500), "id", create_small_df(spark, edges, "a long, b long")
    )
    assert count_row_occurrences(result_df) == Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_point_in_time_join_is_independent_of_time_buckets(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(9)]
    events_df = create_small_df(
        spark, [(1, None), *((1, day) for day in days)], "id int, day date"
    )
    periods_df = create_small_df(
        spark,
        [
            (1, days[2], days[3], "a"),
            (1, days[3], days[7], "b"),
            (1, days[7], None, "c"),
        ],
        "id int, valid_from date, valid_until date, state string",
    )
    expected = Counter(zip([None, *days], [None, None, None, *"abbbbcc"]))
    for bucket_boundaries in ([], days, [days[3], days[3], days[5]]):
        assert (
            count_row_occurrences(
                point_in_time_join(
                    events_df, periods_df, "id", "day", bucket_boundaries
                ),
                "day",
                "state",
            )
            == expected
        )

"""Evaluate the ML models on holdout data or against synthetic ground truth.

The customer names and the sales with data entry errors are synthetic test data.
"""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakemart.learning import queries
from lakemart.learning.anomalies import score_sales
from lakemart.learning.churn import score_churn
from lakemart.learning.demand import forecast_demand
from lakemart.learning.matching import match_customers
from lakemart.learning.segments import segment_customers
from lakemart.runtime import create_small_df
from lakemart.sources.raw import RawTables
from lakemart.statements import statement
from tests.builders import count_row_occurrences, day, make_raw_df, make_sales_df
from tests.comparison import assert_same_rows, run_sql

CUTOFF = date(2024, 10, 1)


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(200):
        centroids = compute_centroids(
            points, squared_distances(points, centroids).argmin(axis=1)
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, data):
    result = queries.customer_segments(spark, data).toArrow()
    expected_rfm = run_sql(data, statement("analytics", "customer_rfm")).select(
        range(4)
    )
    assert_same_rows(result.drop_columns("segment"), expected_rfm)
    labels = result["segment"].to_numpy()
    assert set(labels) <= set(range(5))
    if len(result) < 1000:
        return
    log_rfm = np.log1p(
        result.select([1, 2, 3]).to_pandas().astype(float).clip(lower=0).to_numpy()
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    distances = squared_distances(points, compute_centroids(points, labels))
    assert len(set(labels)) == 5
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    best_cost = min(compute_kmeans_cost(points, seed) for seed in range(10))
    assert distances[range(len(labels)), labels].sum() <= 1.15 * best_cost


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(spark, data):
    result = queries.customer_churn_scores(spark, data).toArrow()
    outcomes = run_sql(data, statement("learning", "churn_outcomes"))
    assert_same_rows(result.drop_columns("churn_probability"), outcomes)
    _, recency, churned, probability = (column.to_numpy() for column in result.columns)
    assert ((probability >= 0) & (probability <= 1)).all()
    if len(result) >= 1000:
        assert (
            area_under_curve(probability, churned)
            >= area_under_curve(recency, churned) - 0.02
        )
        assert ((probability - churned) ** 2).mean() < churned.var()


def test_demand_forecast_beats_naive_baseline(spark, data):
    result = queries.product_demand_forecast(spark, data).toArrow()
    demand = run_sql(data, statement("learning", "weekly_demand"))
    assert_same_rows(
        result.drop_columns("forecast_quantity"), demand.drop_columns("last_known")
    )
    weekly_pdf = result.to_pandas().merge(demand.to_pandas())
    forecast = weekly_pdf.forecast_quantity
    actual = weekly_pdf.actual_quantity
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if len(weekly_pdf) >= 2000:
        assert (
            abs(forecast - actual).sum()
            <= 0.95 * abs(weekly_pdf.last_known - actual).sum()
        )
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_post_cutoff_data_does_not_leak_into_predictions(spark, medium_data, table):
    def predict(df):
        churn_df = score_churn(df, CUTOFF, timedelta(days=92), table).drop("churned")
        return count_row_occurrences(churn_df), count_row_occurrences(
            forecast_demand(df, CUTOFF, table).drop("actual_quantity")
        )

    sales_df = RawTables(spark, medium_data)["salesfact"]
    assert predict(sales_df) == predict(
        sales_df.where(F.col("date") < CUTOFF).repartition(5)
    )


def test_every_sale_gets_a_finite_anomaly_score(spark, data):
    scores = (
        queries.sales_anomaly_scores(spark, data).toArrow()["anomaly_score"].to_numpy()
    )
    assert len(scores) == RawTables(spark, data)["salesfact"].count()
    assert np.isfinite(scores).all() and (scores >= 0).all()


def test_anomaly_detection_flags_data_entry_errors_but_not_price_increase(spark, table):
    rng = random.Random(0)

    def make_sale(sales_id, sale_day, quantity, price):
        return {
            "sales_id": sales_id,
            "date": day(sale_day).date(),
            "_landed_at": day(sale_day + rng.choice([0, 0, 0, 1, 3])),
            "quantity": quantity,
            "total_amount": Decimal(quantity * price),
        }

    days = [rng.randint(1, 25) for _ in range(600)]
    rows = [
        make_sale(0, d, rng.choice([1, 2, 3, 5, -1]), 10 if d < 24 else 100)
        for d in days
    ]
    rows += [
        make_sale(1, 5, 2, 1000),
        make_sale(2, 5, 200, 10),
        make_sale(3, 5, 2, -10),
    ]
    rows += [make_sale(4, 5, 2, 10) | {"date": date(2014, 1, 5)}]
    prices = [
        {"change_id": 1, "price": Decimal(10), "_landed_at": day(1)},
        {"change_id": 24, "price": Decimal(100), "_landed_at": day(24)},
    ]
    scored_df = score_sales(
        make_sales_df(spark, *rows), make_raw_df(spark, "product_feed", *prices), table
    )
    assert count_row_occurrences(
        scored_df.where("needs_review"), "sales_id", "suspect_column"
    ) == Counter(
        [(1, "total_amount"), (2, "quantity"), (3, "total_amount"), (4, "date")]
    )


def test_every_customer_id_is_in_one_group(spark, data):
    raw = RawTables(spark, data)
    rows = queries.customer_record_matching(spark, data).collect()
    customers_df = (
        raw["customer_feed"].where("NOT _deleted").unionByName(raw["dimcustomer"], True)
    )
    assert Counter((row.customer_id,) for row in rows) == count_row_occurrences(
        customers_df.select("customer_id").dropna().distinct()
    )
    group_sizes = Counter(row.group_id for row in rows)
    for row in rows:
        assert (
            row.group_id <= row.customer_id
            and row.group_size == group_sizes[row.group_id]
        )
        assert (row.match_probability is None) == (row.group_size == 1)


def test_matching_links_name_variants_but_not_distinct_customers_with_same_name(
    spark, table
):
    rng = random.Random(0)
    name_transforms = [
        str.upper,
        " {} ".format,
        lambda n: n[:3] + n[4:],
        lambda n: n.replace("e", "é"),
    ]
    records, orders, duplicates = [], [], {}

    def add_customer(customer_id, name, profile):
        country, salesperson_id = profile
        records.append(
            {"customer_id": customer_id, "customer_name": name, "country": str(country)}
        )
        orders.append({"customer_id": customer_id, "salesperson_id": salesperson_id})

    for i in range(600):
        name = "".join(rng.choices("abcdefghiklmnoprstu", k=12)).title()
        profile, other_profile = (
            (rng.randrange(12), rng.randrange(40)) for _ in range(2)
        )
        add_customer(i, name, profile)
        if i < 120:
            add_customer(1000 + i, rng.choice(name_transforms)(name), profile)
            duplicates[1000 + i] = i
        elif i < 200:
            add_customer(2000 + i, name, other_profile)

    customers_df = make_raw_df(spark, "dimcustomer", *records)
    empty_feed_df = make_raw_df(spark, "customer_feed")
    matched_df = match_customers(
        customers_df, empty_feed_df, make_sales_df(spark, *orders), table
    )
    predicted_pairs = set(
        count_row_occurrences(
            matched_df.where("group_id <> customer_id"), "customer_id", "group_id"
        )
    )
    assert duplicates.items() <= predicted_pairs
    assert len(predicted_pairs - duplicates.items()) <= 2


def test_matching_handles_name_collisions_renames_and_short_names(spark, table):
    rng = random.Random(1)
    records = []
    changes = []
    orders = []
    true_pairs = set()

    def add_customer(customer_id, name, country, profile):
        records.append(
            {"customer_id": customer_id, "customer_name": name, "country": str(country)}
        )
        orders.append(
            {
                "customer_id": customer_id,
                "salesperson_id": profile[0],
                "product_id": profile[1],
            }
        )

    def make_random_name(length):
        return "".join(rng.choices("abcdefghiklmnoprstu", k=length))

    for i in range(500):
        name, country = make_random_name(5 if i % 10 == 0 else 12), rng.randrange(3)
        profile, other_profile = (
            (rng.randrange(60), rng.randrange(200)) for _ in range(2)
        )
        add_customer(1000 + i, name, country, profile)
        if i < 400:
            add_customer(i, name, rng.randrange(3), other_profile)
        if i < 150:
            add_customer(
                2000 + i,
                name[1:] if i % 5 < 3 else make_random_name(12),
                country,
                profile,
            )
            true_pairs.add((1000 + i, 2000 + i))
        if i < 150 and i % 5 >= 3:
            changes.append(records[-1] | {"change_id": i, "customer_name": name})

    customers_df = make_raw_df(spark, "dimcustomer", *records)
    feed_df = make_raw_df(spark, "customer_feed", *changes)
    groups = defaultdict(list)
    for row in sorted(
        match_customers(
            customers_df, feed_df, make_sales_df(spark, *orders), table
        ).collect()
    ):
        groups[row.group_id].append(row.customer_id)
    predicted_pairs = {
        pair for group in groups.values() for pair in combinations(group, 2)
    }
    assert len(predicted_pairs & true_pairs) >= 0.95 * max(
        len(predicted_pairs), len(true_pairs)
    )


@pytest.mark.parametrize("each", [3, 12])
def test_churn_model_separates_classes_across_sample_sizes(spark, table, each):
    active_sales = [
        (n, days_ago) for n in range(each) for days_ago in range(5 + n, 300, 20)
    ]
    churned_sales = [(100 + n, 250 + n) for n in range(each)]
    rows = (
        {"customer_id": n, "date": CUTOFF - timedelta(days=days_ago)}
        for n, days_ago in active_sales + churned_sales
    )
    scores = score_churn(
        make_sales_df(spark, *rows), CUTOFF, timedelta(days=92), table
    ).collect()
    assert all(
        (row.churn_probability > 0.5) == (row.customer_id >= 100) for row in scores
    )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, table, kinds):
    rows = [(3 ** (i % kinds),) * 3 for i in range(30)]
    customers_df = create_small_df(
        spark, rows, "recency_days int, purchase_days int, total_spent int"
    )
    assert len(
        count_row_occurrences(segment_customers(customers_df, table), "segment")
    ) == min(kinds, 5)

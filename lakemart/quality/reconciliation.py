"""Reconcile reported totals with raw data: join effects, name collisions, drift and late data."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import to_money, money_sum, integer_sum
from lakemart.functions.times import month_start
from lakemart.operators.changes import get_current_members
from lakemart.operators.joins import count_matches, lookup_join
from lakemart.sources.tables import TableFolder
from lakemart.star import DIMENSIONS, RAW_SALES, Dimension, Tables, get_raw_dimensions
from lakemart.warehouse.fact import DELIVERY_RANK


def measure_join_effects(raw: Tables) -> DataFrame:
    """Measure the sales dropped or duplicated by inner joins to all four dimensions, per month.

    Matches are counted rather than materialized, so duplicate dimension rows cause no fan-out here.
    """
    sales = count_matches(raw[RAW_SALES], get_raw_dimensions(raw))
    sales = sales.withColumn(
        "factor", math.prod(F.col(f"{dim.key}_matches") for dim in DIMENSIONS)
    )
    fanout = F.col("factor")
    amount = F.col("total_amount")
    extra_rows = F.when(fanout > 1, fanout - 1)
    monthly_totals = sales.groupBy(month_start("date").alias("month_start")).agg(
        F.count("*").alias("fact_rows"),
        money_sum(amount).alias("fact_amount"),
        F.count_if(fanout == 0).alias("dropped_rows"),
        money_sum(F.when(fanout == 0, amount)).alias("dropped_amount"),
        integer_sum(extra_rows).alias("extra_rows"),
        money_sum(extra_rows * amount).alias("extra_amount"),
    )
    mart_amount = F.col("fact_amount") - F.col("dropped_amount") + F.col("extra_amount")
    return monthly_totals.withColumn("mart_amount", to_money(mart_amount))


def find_name_collisions(
    sales: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find names shared by multiple members, with the sales that the marts group under each."""
    key = dimension.key
    member_names = (
        members.dropna(subset=key).select(key, dimension.name_column).distinct()
    )
    sales_by_member = sales.groupBy(key).agg(
        F.count("*").alias("rows"), F.sum("total_amount").alias("amount")
    )
    grouped_by_name = lookup_join(member_names, sales_by_member, [key], "left").groupBy(
        F.col(dimension.name_column).alias("member_name")
    )
    return grouped_by_name.agg(
        F.count("*").alias("member_count"),
        F.min(key).alias("lowest_id"),
        integer_sum("rows").alias("sales_rows"),
        money_sum("amount").alias("total_amount"),
    ).where(F.col("member_count") > 1)


def find_drift_from_feed(
    members: DataFrame, feed: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find the IDs for which a replicated dimension differs from its change feed."""
    key = dimension.key
    compare_cols = [*dimension.attributes, "_synced_at"]
    expected_df = get_current_members(feed, key).select(
        key, F.struct(*compare_cols).alias("expected")
    )
    actual_df = members.groupBy(key).agg(
        F.count("*").alias("stored_rows"),
        F.max(F.struct(*compare_cols)).alias("stored"),
    )
    expected = F.col("expected")
    actual = F.col("stored")
    issue = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(actual != expected, "changed")
    )
    changed_cols = [
        F.when(~actual[name].eqNullSafe(expected[name]), name) for name in compare_cols
    ]
    comparison_df = actual_df.join(expected_df, key, "full").select(
        key,
        issue.alias("issue"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
        F.when(issue == "changed", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
    return comparison_df.dropna(subset="issue")


def late_members(
    sales: DataFrame, feed: DataFrame, dimension: Dimension, output: TableFolder
) -> DataFrame:
    """Write and return late-arriving members, whose sales landed before their dimension row.

    Members that never arrived also get a row with null attributes in `placeholder_<dimension>`.
    Adding those rows to the dimension keeps their sales in reports.
    """
    key = dimension.key
    known_at = F.col("known_at")
    landed_at = F.col("_landed_at")
    first_seen = (
        feed.where(~F.col("_deleted"))
        .groupBy(key)
        .agg(F.min(landed_at).alias("known_at"))
    )
    early_sales = lookup_join(
        sales.dropna(subset=key), first_seen, [key], "left"
    ).where(known_at.isNull() | (landed_at < known_at))
    late_arrivals = output.table(f"late_{dimension.name}").replace(
        early_sales.groupBy(F.col(key).alias("member_id"), known_at).agg(
            F.min(landed_at).alias("first_sale_landed_at"),
            F.count("*").alias("early_rows"),
            money_sum("total_amount").alias("early_amount"),
        )
    )
    null_attributes = [
        F.lit(None).cast(feed.schema[attr].dataType).alias(attr)
        for attr in dimension.attributes
    ]
    placeholders = late_arrivals.where(known_at.isNull()).select(
        F.col("member_id").alias(key), *null_attributes
    )
    output.table(f"placeholder_{dimension.name}").replace(placeholders)
    return late_arrivals


def compute_restatements(raw_sales: DataFrame) -> DataFrame:
    """Compare each month's sales at month-end close with their current values.

    Each sale is first deduplicated to its top-ranked row per landing month. The top-ranked row up
    to that month is the current version from that month's close until the next landing month's.
    """
    ranking_cols = DELIVERY_RANK[: DELIVERY_RANK.index("date") + 1]
    sales = raw_sales.dropna(subset="sales_id").withColumnRenamed(
        "_synced_at", "synced_at"
    )
    monthly_versions = sales.groupBy(
        "sales_id", month_start("_landed_at").alias("since")
    ).agg(F.max(F.struct(*ranking_cols)).alias("best"))
    sale_window = Window.partitionBy("sales_id").orderBy("since")
    versions = monthly_versions.select(
        "since",
        F.lead("since").over(sale_window).alias("until"),
        F.max("best").over(sale_window).alias("current"),
    )
    month = month_start("current.date")
    amount = F.col("current.total_amount")
    is_latest = F.col("until").isNull()
    is_current_at_close = (F.col("since") <= month) & (
        is_latest | (month < F.col("until"))
    )
    relevant_versions = versions.where(
        month.isNotNull() & (is_current_at_close | is_latest)
    )
    return (
        relevant_versions.groupBy(month.alias("month_start"))
        .agg(
            F.count_if(is_current_at_close).alias("closed_sales"),
            money_sum(F.when(is_current_at_close, amount)).alias("closed_amount"),
            F.count_if(is_latest).alias("final_sales"),
            money_sum(F.when(is_latest, amount)).alias("final_amount"),
        )
        .withColumn(
            "restated_amount", to_money(F.col("final_amount") - F.col("closed_amount"))
        )
    )

"""Derive the state of dimension members from a change data capture (CDC) feed.

Each feed row holds a member's values after a change, plus `change_id` (the sequence number),
`_landed_at` (when it became visible) and `_deleted`. Changes may be duplicated or arrive out of
order; the highest `change_id` received always takes precedence.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import union_all


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `change_id` per key, including deletes."""
    value_columns = [name for name in feed.columns if name not in keys]
    latest_df = feed.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "change_id").alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def get_current_members(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each member, excluding deleted members."""
    return get_latest_changes(feed, [key]).where(~F.col("_deleted"))


def get_latest_changes_per_period(
    feed: DataFrame, key: str, period: Column
) -> DataFrame:
    """Return the change in effect at the end of each `period` in which a member was updated.

    Each member has at most one row per period, so window partitions over the result are bounded
    by the number of periods. Late-arriving changes that were already superseded are dropped.
    """
    latest_df = get_latest_changes(feed.withColumn("period", period), [key, "period"])
    running_window = Window.partitionBy(key).orderBy("period")
    is_effective = F.col("change_id") == F.max("change_id").over(running_window)
    return (
        latest_df.withColumn("_in_force", is_effective)
        .where("_in_force")
        .drop("_in_force")
    )


def build_daily_states(
    feed: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each member's `state` over date ranges from `valid_from` to `valid_until` (exclusive).

    `state` is a struct of the end-of-day `attributes`, or null while the member is deleted.
    """
    changes = feed.select(key, *attributes, "change_id", "_landed_at", "_deleted")
    return get_latest_changes_per_period(changes, key, F.to_date("_landed_at")).select(
        key,
        F.col("period").alias("valid_from"),
        F.lead("period")
        .over(Window.partitionBy(key).orderBy("period"))
        .alias("valid_until"),
        F.when(~F.col("_deleted"), F.struct(*attributes)).alias("state"),
    )


def compute_date_splits(feeds: Iterable[DataFrame], num_ranges: int = 8) -> list[date]:
    """Return the dates that split the feeds into ranges with roughly equal numbers of changes."""
    dates_df = union_all(
        feed.select(F.to_date("_landed_at").alias("day")) for feed in feeds
    )
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return dates_df.agg(F.percentile_approx("day", quantiles, 100)).first()[0] or []

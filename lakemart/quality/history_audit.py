"""Audit SCD Type 2 history tables for errors caused by unreliable sync timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.star import Dimension


def find_invalid_periods(history: DataFrame, key: str) -> DataFrame:
    """Return the versions that a join on `valid_from` and `valid_to` would drop or double-count.

    `fault` is 'no_start' for a null `valid_from`, 'ends_before_start', or 'overlap' if the version
    starts within an earlier one, as when a deleted member reappears with its old timestamp. Each
    snapshot adds at most one version per member, which bounds the window partition size.
    """
    start = F.col("valid_from")
    end = F.coalesce("valid_to", timestamp_ntz_literal(datetime.max))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max(F.when(start.isNotNull(), end)).over(preceding_window)
    violation = (
        F.when(start.isNull(), "no_start")
        .when(end < start, "ends_before_start")
        .when((start < end) & (start < prev_max_end), "overlap")
    )
    return history.select(key, start, "valid_to", violation.alias("fault")).dropna(
        subset="fault"
    )


def find_missed_updates(
    history: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose current version is stale and won't be corrected by a snapshot.

    Their attributes changed with an unchanged, older or null sync timestamp, as reported in
    `reason`. `source_df` is the current raw dimension table.
    """
    key = dimension.key
    attributes = dimension.attributes
    recorded_df = history.where(F.isnull("valid_to")).select(
        key, "valid_from", F.struct(*attributes).alias("recorded")
    )
    actual_df = source_df.select(
        key,
        F.col("_synced_at").alias("synced_at"),
        F.struct(*attributes).alias("actual"),
    )
    recorded = F.col("recorded")
    actual = F.col("actual")
    changed_cols = [
        F.when(~recorded[name].eqNullSafe(actual[name]), name) for name in attributes
    ]
    synced_at = F.col("synced_at")
    valid_from = F.col("valid_from")
    reason = (
        F.when(synced_at.isNull() | valid_from.isNull(), "no_stamp")
        .when(synced_at == valid_from, "same_stamp")
        .when(synced_at < valid_from, "older_stamp")
    )
    missed_df = recorded_df.join(actual_df, key).where(
        (recorded != actual) & reason.isNotNull()
    )
    return missed_df.select(
        key,
        valid_from,
        synced_at,
        F.concat_ws(",", *changed_cols).alias("changed_columns"),
        reason.alias("reason"),
    )

"""SCD Type 2 history: one row per member version, valid from its sync time until superseded.

Change detection uses only the sync time. A strictly later timestamp opens a new version even if no
attribute changed; an equal, older or null timestamp is ignored even if attributes did change.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.operators.ordered import (
    Ordered,
    last_before,
    max_before,
    next_row,
    sum_before,
)


def validate_member_keys(source: DataFrame, key: str) -> None:
    """Raise ValueError on null or duplicate keys, which would give a member two open versions."""
    counts = source.groupBy(key).count()
    invalid_row = counts.where(F.col(key).isNull() | (F.col("count") > 1)).first()
    if invalid_row:
        raise ValueError(
            f"{key} must be unique and not null: {invalid_row['count']} rows have {invalid_row[key]}"
        )


def build_open_versions(source: DataFrame, key: str) -> DataFrame:
    """Add the SCD2 columns that turn each staged source row into a new open version."""
    synced_at = F.col("synced_at")
    id_parts = [
        F.coalesce(part.cast("string"), F.lit("")) for part in (F.col(key), synced_at)
    ]
    return source.withColumns(
        {
            "scd_id": F.md5(F.concat_ws("|", *id_parts)),
            "updated_at": synced_at,
            "valid_from": synced_at,
            "valid_to": F.lit(None).cast(source.schema["synced_at"].dataType),
        }
    )


def apply_scd2_snapshot(
    current: DataFrame,
    source: DataFrame,
    key: str,
    run_at: datetime,
    close_deleted: bool = True,
) -> DataFrame:
    """Merge a source snapshot taken at `run_at` into the currently open versions.

    Each existing version stays open or is closed, and new or changed members get a new version.
    With `close_deleted`, versions of members missing from the source are closed at `run_at`.
    """
    old, new = F.col("old"), F.col("new")
    version = F.struct(*current.columns)
    joined_df = current.select(key, version.alias("old")).join(
        build_open_versions(source, key).select(key, version.alias("new")), key, "full"
    )
    is_superseded = new["valid_from"] > old["valid_from"]
    valid_to = F.when(is_superseded, new["valid_from"])
    if close_deleted:
        valid_to = valid_to.when(new.isNull(), timestamp_ntz_literal(run_at))
    versions = F.array(
        old.withField("valid_to", valid_to), F.when(old.isNull() | is_superseded, new)
    )
    return joined_df.select(F.inline(F.array_compact(versions)))


def build_scd2_from_changes(changes: Ordered, deleted_at: str) -> DataFrame:
    """Build SCD2 history equivalent to replaying each member's changes in order, without a loop.

    Deletes split a member's changes into lifecycles. The first change in a lifecycle opens a
    version, as does any change whose sync time is later than all previous ones in that lifecycle.
    If the first change has a null sync time, no later update in the lifecycle supersedes it.

    Returns the changes that open a version, with `valid_from`, `valid_to` and `closed_by`. A delete
    closes a version at the timestamp in its `deleted_at` column.
    """
    is_deleted = F.col("_deleted")
    synced_at = F.col("_synced_at")
    starts_lifecycle = F.coalesce(F.col("_after_delete"), F.lit(True))
    rank = F.struct(
        "_life", (starts_lifecycle & synced_at.isNull()).alias("unbeatable"), synced_at
    )
    next_event = F.col("_following")
    events = (
        changes.scan(
            _life=sum_before(is_deleted.cast("int")),
            _after_delete=last_before(is_deleted),
        )
        .scan(_best=max_before(rank))
        .where(is_deleted | starts_lifecycle | (rank > F.col("_best")))
        .scan(_following=next_row("_deleted", "_synced_at", deleted_at))
    )
    return events.rows.where(~is_deleted).select(
        *changes.rows.columns,
        synced_at.alias("valid_from"),
        F.when(next_event["_deleted"], next_event[deleted_at])
        .otherwise(next_event["_synced_at"])
        .alias("valid_to"),
        F.when(next_event["_deleted"], "delete")
        .when(next_event.isNotNull(), "update")
        .alias("closed_by"),
    )

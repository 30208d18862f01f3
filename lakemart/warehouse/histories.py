"""SCD Type 2 history tables for customers, products and salespeople."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import next_daily_run
from lakemart.operators.changes import (
    get_latest_changes_per_period,
    get_current_members,
)
from lakemart.operators.history import (
    apply_scd2_snapshot,
    build_open_versions,
    validate_member_keys,
    build_scd2_from_changes,
)
from lakemart.operators.ordered import Ordered
from lakemart.runtime import checkpoint
from lakemart.sources.tables import TableFolder
from lakemart.star import Dimension
from lakemart.warehouse.staging import stage


class History:
    """A dimension's SCD2 table. Closed versions are partitioned separately and never rewritten."""

    def __init__(
        self, warehouse: TableFolder, dimension: Dimension, close_deleted: bool = True
    ):
        self._table = warehouse.table(dimension.history_table, split_by=["is_open"])
        self._dimension = dimension
        self._close_deleted = close_deleted

    def read(self) -> DataFrame:
        """Return all versions, both open and closed."""
        return self._table.read().drop("is_open")

    def advance(self, snapshot: DataFrame, run_at: datetime) -> None:
        """Apply a snapshot of the raw dimension, which must have one row per member."""
        # Checkpoint so that the validated rows are the ones written, even if the source changes.
        source = checkpoint(stage(snapshot, self._dimension.columns))
        validate_member_keys(source, self._dimension.key)
        self._store(source, run_at)

    def advance_from_feed(self, feed: DataFrame, run_at: datetime) -> None:
        """Apply a snapshot of the current, non-deleted members of a change feed."""
        key = self._dimension.key
        # Keeping the latest change per member makes keys unique, so only nulls need checking.
        validate_member_keys(feed.where(F.isnull(key)), key)
        self._store(
            stage(get_current_members(feed, key), self._dimension.columns), run_at
        )

    def _store(self, source: DataFrame, run_at: datetime) -> None:
        key = self._dimension.key
        if self._table.exists():
            current = self._table.read().where("is_open").drop("is_open")
            versions = apply_scd2_snapshot(
                current, source, key, run_at, self._close_deleted
            )
        else:
            versions = build_open_versions(source, key)
        versions = versions.withColumn("is_open", F.isnull("valid_to"))
        self._table.replace_where(F.col("is_open"), versions)


def build_daily_history(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD2 history from a change feed, as if a snapshot had been taken every midnight.

    Runs as one job however many days the feed spans. Only a member's last change each day is used.
    """
    daily_changes = get_latest_changes_per_period(
        feed, dimension.key, next_daily_run(F.col("_landed_at"))
    )
    snapshots = Ordered.bounded(daily_changes, [dimension.key], ["period"])
    return build_scd2_from_changes(snapshots, deleted_at="period").select(
        dimension.key,
        F.col("period").alias("opened_at"),
        *dimension.attributes,
        "valid_from",
        "valid_to",
        "closed_by",
    )


def backfill_history(
    feed: DataFrame, dimension: Dimension, warehouse: TableFolder
) -> DataFrame:
    """Overwrite `<dimension>_daily_history` with the `build_daily_history` result and return it."""
    table = warehouse.table(f"{dimension.name}_daily_history")
    return table.replace(build_daily_history(feed, dimension))

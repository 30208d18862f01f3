"""Maintain a dimension's current state from its change feed, with a per-run change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.operators.changes import get_latest_changes
from lakemart.operators.key_set import KeySet
from lakemart.sources.tables import TableFolder
from lakemart.star import Dimension
from lakemart.warehouse.deliveries import (
    has_processed_run,
    last_run,
    build_run_metadata,
    get_incremental_batch,
)

# Compact the table once the ratio of delta rows to base rows exceeds this threshold.
COMPACTION_RATIO = 0.25
_COMPACTED_VERSION = "folded_version"


class CurrentMembers:
    """A merge-on-read table holding the current state of each dimension member.

    A deleted member keeps a tombstone row with a null state, so that an older change arriving late
    cannot restore it. Each row also stores its previous state. The change log is derived from
    that, so a run can complete the log of one that was interrupted between its two writes.

    Changed members are spread across all files, so instead of rewriting them a run appends delta
    rows that supersede the old ones. The table is compacted to one row per member only once
    `COMPACTION_RATIO` is exceeded, which keeps amortized write amplification constant.
    """

    def __init__(self, warehouse: TableFolder, dimension: Dimension):
        self._dimension = dimension
        self._members = warehouse.table(
            f"current_{dimension.name}", cluster_by=dimension.key
        )
        self._log = warehouse.table(f"{dimension.name}_change_log")

    def read(self) -> DataFrame:
        """Return the current state of all non-deleted members."""
        return (
            self._newest_rows()
            .dropna(subset="new")
            .select(self._dimension.key, "new.*")
        )

    def log(self) -> DataFrame:
        """Return net changes per run: `run_at`, the key, `action` and the `old` and `new` state."""
        return self._log.read()

    def merge(self, feed: DataFrame, run_at: datetime) -> None:
        """Apply the changes that landed since the last run. Repeating a run is a no-op."""
        self._complete_log()
        if has_processed_run(self._members, run_at):
            return
        key = self._dimension.key
        state = F.struct(*self._dimension.attributes)
        changes, metadata = get_incremental_batch(feed, self._members, run_at)
        batch = get_latest_changes(changes, [key]).select(
            key,
            "change_id",
            F.when(F.lit(False), state).alias("old"),
            F.when(~F.col("_deleted"), state).alias("new"),
            timestamp_ntz_literal(run_at).alias("run_at"),
        )
        if self._members.exists():
            batch = self._superseding(batch, self._members.rows_like(changes, key))
        self._members.append(batch, **metadata)
        self._complete_log()
        self._fold_if_due()

    def _superseding(self, batch: DataFrame, existing: DataFrame) -> DataFrame:
        """Return batch rows newer than any existing row for their key, with the previous state."""
        key = self._dimension.key
        latest = F.max_by(F.struct("change_id", "new"), "change_id").alias("stored")
        joined = batch.join(existing.groupBy(key).agg(latest), key, "left")
        newer_rows = joined.where("stored IS NULL OR change_id > stored.change_id")
        return newer_rows.withColumn("old", F.col("stored.new")).drop("stored")

    def _layers(self) -> tuple[DataFrame, DataFrame]:
        """Return the base rows (last compaction or initial load) and the delta rows added since."""
        base_version = self._members.note(_COMPACTED_VERSION) or 1
        delta = self._members.difference(base_version).added
        return self._members.read(base_version), delta

    def _newest_rows(self) -> DataFrame:
        key = self._dimension.key
        base, delta = self._layers()
        return (
            KeySet(delta, key)
            .others(base)
            .unionByName(get_latest_changes(delta, [key]))
        )

    def _fold_if_due(self) -> None:
        base, delta = self._layers()
        if delta.count() > COMPACTION_RATIO * base.count():
            metadata = {_COMPACTED_VERSION: self._members.version.number + 1}
            self._members.replace(self._newest_rows(), **metadata)

    def _complete_log(self) -> None:
        run_at = last_run(self._members)
        if run_at is None or has_processed_run(self._log, run_at):
            return
        old, new = F.col("old"), F.col("new")
        changed = (F.col("run_at") == timestamp_ntz_literal(run_at)) & ~old.eqNullSafe(
            new
        )
        entries = (
            self._members.read()
            .where(changed)
            .withColumn("action", _change_type(old, new))
        )
        columns = ["run_at", self._dimension.key, "action", "old", "new"]
        self._log.append(entries.select(*columns), **build_run_metadata(run_at))


def _change_type(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )

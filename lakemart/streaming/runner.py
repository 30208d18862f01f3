"""Write streams to tables with exactly-once semantics across restarts.

Rows can arrive weeks late and none may be dropped, so no job sets a watermark. The resulting
unbounded state is kept in the output tables rather than in Spark's state store, so that each
batch touches only a subset of their files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.key_set import KeySet
from lakemart.runtime import checkpoint
from lakemart.sources.tables import Table, TableFolder

# An aggregation that can be reapplied to its own partial results, such as a sum.
FoldFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. On restart, Spark may retry the last one with the same batch id."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def note(self) -> dict[str, int]:
        """The commit metadata to write with this batch's rows."""
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been committed to the table."""
        last_batch_id = table.note(self.stream)
        if last_batch_id is not None and last_batch_id > self.number:
            raise RuntimeError(
                f"{table.location} is ahead of the checkpoint of {self.stream}"
            )
        return last_batch_id != self.number

    def append_to(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from this batch, unless it is already committed to the table."""
        if self.is_new_to(table):
            table.append(df, **self.note)

    def fold_into(
        self, table: Table, df: DataFrame, key: str, aggregate: FoldFn
    ) -> None:
        """Idempotently merge rows derived from this batch, re-aggregating the affected keys."""
        if self.is_new_to(table):
            table.merge(
                df,
                key,
                lambda existing, new: aggregate(existing.unionByName(new)),
                **self.note,
            )

    def revise(
        self, table: Table, old: DataFrame, new: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Idempotently replace the existing rows `old` with `new`, applying only the differences.

        `key_columns` must be numeric or date columns that uniquely identify a row.
        """
        if not self.is_new_to(table):
            return
        signed = new.withColumn("_sign", F.lit(1)).unionByName(
            old.withColumn("_sign", F.lit(-1))
        )
        net_counts = signed.groupBy(*new.columns).agg(F.sum("_sign").alias("_sign"))
        changes = checkpoint(net_counts.where("_sign != 0"))
        row_key = F.concat_ws(" ", *key_columns)
        stale_keys = KeySet(
            changes.where("_sign < 0").select(row_key.alias("name")), "name", row_key
        )
        table.replace_keys(
            stale_keys, changes.where("_sign > 0").drop("_sign"), **self.note
        )

    def fold_into_summary(self, table: Table, df: DataFrame, aggregate: FoldFn) -> None:
        """Idempotently re-aggregate an hourly or daily summary too small to need a keyed merge."""
        if self.is_new_to(table):
            combined = table.read().unionByName(df) if table.exists() else df
            table.replace(aggregate(combined), **self.note)


def start(
    name: str,
    stream: DataFrame,
    output: TableFolder,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, storing its checkpoint alongside its output tables.

    The query stops once all available input is processed, unless `every` sets a trigger interval.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(MicroBatch(name, batch_id, df))
        )
        .option("checkpointLocation", f"{output.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )

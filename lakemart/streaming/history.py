"""SCD Type 2 history from a change stream that may contain duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.history import build_scd2_from_changes
from lakemart.operators.ordered import Ordered
from lakemart.runtime import checkpoint
from lakemart.sources.tables import TableFolder
from lakemart.star import Dimension
from lakemart.streaming.runner import MicroBatch, start


def history_table(dimension: Dimension) -> str:
    """Return the name of the table in which `track_history` stores a dimension's versions."""
    return f"{dimension.name}_versions"


def track_history(
    feed: DataFrame, output: TableFolder, dimension: Dimension, every: str | None = None
) -> StreamingQuery:
    """Maintain an SCD2 history by applying each member's changes in `change_id` order.

    A late change can make a previous no-op take effect, so the full change log is retained. Each
    batch recomputes the versions of its members and writes only those that differ. The table is
    partitioned by `is_open`, so files of closed versions are rarely rewritten.
    """
    key = dimension.key
    table_name = history_table(dimension)
    change_log = output.table(f"{dimension.name}_changes")
    history = output.table(
        table_name, split_by=["is_open"], cluster_by=["valid_to", key]
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append_to(change_log, batch.rows)
        if not batch.is_new_to(history):
            return
        changes = checkpoint(change_log.rows_like(batch.rows, key).distinct())
        ordered_changes = Ordered.measured(changes, [key], ["change_id"])
        versions = build_scd2_from_changes(ordered_changes, deleted_at="_landed_at")
        columns = ["change_id", *dimension.columns, "valid_from", "valid_to"]
        versions = versions.select(*columns, F.isnull("valid_to").alias("is_open"))
        if history.exists():
            batch.revise(
                history, history.rows_like(batch.rows, key), versions, ["change_id"]
            )
        else:
            batch.append_to(history, versions)

    return start(table_name, feed, output, process_batch, every)

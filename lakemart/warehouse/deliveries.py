"""Track a table's incremental load progress through the metadata of its last commit."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import MICROSECOND, timestamp_ntz_literal
from lakemart.operators.marks import filter_after_time
from lakemart.sources.tables import Table

_LAST_RUN = "last_run"
_LAST_LANDING = "last_landing"


class IncrementalBatch(NamedTuple):
    """The rows for a run to process, and the commit metadata to write with them."""

    rows: DataFrame
    notes: dict[str, str]


def build_run_metadata(run_at: datetime) -> dict[str, str]:
    """Build the commit metadata that marks a run as processed."""
    return {_LAST_RUN: run_at.isoformat()}


def last_run(table: Table) -> datetime | None:
    """Return the timestamp of the last run that wrote to the table."""
    return _get_metadata_timestamp(table, _LAST_RUN)


def has_processed_run(table: Table, run_at: datetime) -> bool:
    """Return whether this run, or a later one, has already written to the table."""
    last_run_at = last_run(table)
    return last_run_at is not None and last_run_at >= run_at


def get_incremental_batch(
    source: DataFrame, table: Table, run_at: datetime
) -> IncrementalBatch:
    """Return the batch of rows that landed after the table's high-water mark.

    The mark is the latest landing time processed, not the run time. No row is therefore reprocessed
    or skipped, whether the source data extends beyond `run_at` or ends before it.
    """
    watermark = _get_metadata_timestamp(table, _LAST_LANDING)
    new_rows = (
        filter_after_time(source, "_landed_at", timestamp_ntz_literal(watermark))
        if watermark
        else source
    )
    new_watermark = new_rows.agg(F.max("_landed_at")).first()[0]
    if new_watermark is None:
        return IncrementalBatch(
            new_rows.where(F.lit(False)), build_run_metadata(run_at)
        )
    metadata = build_run_metadata(run_at) | {_LAST_LANDING: new_watermark.isoformat()}
    return IncrementalBatch(
        new_rows.where(F.col("_landed_at") <= timestamp_ntz_literal(new_watermark)),
        metadata,
    )


def get_unprocessed_rows_for_tables(
    source: DataFrame, routes: Mapping[Table, Column]
) -> DataFrame:
    """Return the rows that landed after their target's high-water mark, for all tables at once.

    `routes` maps each table to the predicate selecting its rows. Predicates must not overlap.
    """
    just_before_landing = F.col("_landed_at") - F.lit(MICROSECOND)
    watermarks = []
    for table, predicate in routes.items():
        watermark = _get_metadata_timestamp(table, _LAST_LANDING)
        watermarks.append(
            F.when(
                predicate,
                timestamp_ntz_literal(watermark) if watermark else just_before_landing,
            )
        )
    return filter_after_time(source, "_landed_at", F.coalesce(*watermarks))


def _get_metadata_timestamp(table: Table, key: str) -> datetime | None:
    value = table.note(key)
    return datetime.fromisoformat(value) if value else None

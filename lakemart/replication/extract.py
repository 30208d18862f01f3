"""Extract tables from a source into the lake. Rows stream through without a shuffle."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from lakemart.operators.marks import NoIncrementalKeyError, is_ahead
from lakemart.replication.drift import has_same_rows
from lakemart.replication.endpoints import SYSTEM_TABLES, Source, list_replicated_tables
from lakemart.replication.report import (
    EMPTY,
    NO_NEW_DATA,
    WRITTEN,
    CopyResult,
    for_each_table,
)
from lakemart.sources.batch_lake import Batch, BatchLake


def full_extract(
    source: Source,
    lake: BatchLake,
    run_at: datetime,
    exclude: Collection[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Snapshot every source table, replacing its data in the lake. Returns a per-table report."""

    def extract_table(table: str) -> CopyResult:
        return _batch_to_result(lake.write_snapshot(table, source.read(table), run_at))

    return for_each_table(
        lake.spark, list_replicated_tables(source, exclude), extract_table, run_at
    )


def incremental_extract(
    source: Source,
    lake: BatchLake,
    run_at: datetime,
    exclude: Collection[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Append each table's rows above the lake's watermark as a batch. Returns a per-table report.

    Updates, deletes and late-arriving rows at or below the watermark are missed; a full extract
    picks them up. A table with a non-numeric key is snapshotted if its rows changed.
    """

    def snapshot_if_changed(table: str) -> CopyResult:
        source_df = source.read(table)
        if lake.holds(table) and has_same_rows(source_df, lake.read(table)):
            return CopyResult(NO_NEW_DATA)
        return _batch_to_result(lake.write_snapshot(table, source_df, run_at))

    def extract_table(table: str) -> CopyResult:
        try:
            source_watermark = source.mark(table)
        except NoIncrementalKeyError:
            return snapshot_if_changed(table)
        lake_watermark = lake.mark(table)
        if not is_ahead(source_watermark, lake_watermark):
            return CopyResult(NO_NEW_DATA, mark=lake_watermark)
        return _batch_to_result(
            lake.write_increment(
                table, source.read(table, above=lake_watermark), run_at
            )
        )

    return for_each_table(
        lake.spark, list_replicated_tables(source, exclude), extract_table, run_at
    )


def _batch_to_result(batch: Batch) -> CopyResult:
    return CopyResult(
        WRITTEN if batch.rows else EMPTY, batch.label, batch.rows, batch.mark
    )

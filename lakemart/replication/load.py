"""The load stage of replication: copy lake tables to a target, adding an ingestion timestamp."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from lakemart.operators.marks import (
    INGESTION_TIME,
    Watermark,
    NoIncrementalKeyError,
    is_ahead,
    with_ingestion_time,
)
from lakemart.replication.drift import has_same_rows
from lakemart.replication.endpoints import Lake, Target
from lakemart.replication.report import (
    EMPTY,
    NO_NEW_DATA,
    WRITTEN,
    CopyResult,
    for_each_table,
)
from lakemart.runtime import run_concurrently


def full_load(lake: Lake, target: Target, run_at: datetime) -> DataFrame:
    """Atomically overwrite each target table with the full contents of its lake table."""

    def load_table(table: str) -> CopyResult:
        rows_written = target.replace(
            table, with_ingestion_time(lake.read(table), run_at)
        )
        return CopyResult(
            WRITTEN if rows_written else EMPTY,
            rows_written=rows_written,
            mark=_get_watermark(lake, table),
        )

    return for_each_table(lake.spark, lake.screen(), load_table, run_at)


def incremental_load(
    lake: Lake, target: Target, run_at: datetime, latest_only: bool = False
) -> DataFrame:
    """Append the lake rows above each target table's watermark, creating missing tables.

    All pending batches are loaded. With `latest_only`, only the latest is loaded and rows in
    earlier pending batches are skipped permanently. Target watermarks are read up front, so an
    unreadable target fails the run before anything is written. A table with a non-numeric key is
    fully refreshed if its rows differ from the lake's.
    """
    tables = lake.tables()
    target_watermarks = dict(
        zip(
            tables,
            run_concurrently(
                lake.spark, [partial(_get_watermark, target, t) for t in tables]
            ),
        )
    )
    readable_tables = lake.screen()

    def refresh_if_changed(table: str) -> CopyResult:
        lake_df = lake.read(table).drop(INGESTION_TIME)
        target_exists = table in target.tables()
        if table not in readable_tables or (
            target_exists and has_same_rows(lake_df, target.read(table))
        ):
            return CopyResult(NO_NEW_DATA)
        rows_written = target.replace(table, with_ingestion_time(lake_df, run_at))
        return CopyResult(
            WRITTEN if rows_written or target_exists else NO_NEW_DATA,
            rows_written=rows_written,
        )

    def load_table(table: str) -> CopyResult:
        try:
            target_watermark, lake_watermark = target_watermarks[table], lake.mark(
                table
            )
        except NoIncrementalKeyError:
            return refresh_if_changed(table)
        if not is_ahead(lake_watermark, target_watermark):
            return CopyResult(NO_NEW_DATA, mark=target_watermark)
        rows_written = target.append(
            table,
            with_ingestion_time(
                lake.read(table, target_watermark, latest_only), run_at
            ),
        )
        target_watermark = target.mark(table) if latest_only else lake_watermark
        return CopyResult(
            WRITTEN if rows_written else NO_NEW_DATA,
            rows_written=rows_written,
            mark=target_watermark,
        )

    return for_each_table(lake.spark, tables, load_table, run_at)


def _get_watermark(place: Lake | Target, table: str) -> Watermark | None:
    """Return the table's watermark, or None if it has no incremental key."""
    try:
        return place.mark(table)
    except NoIncrementalKeyError:
        return None

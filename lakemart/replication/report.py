"""The report that every replication job returns: one row per table."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.marks import Watermark
from lakemart.runtime import run_concurrently, create_small_df

WRITTEN = "written"
EMPTY = "empty"
NO_NEW_DATA = "no_new_data"
REPAIRED = "repaired"
IN_SYNC = "in_step"
# The first column is not numeric, so the table is always copied in full and needs no repair.
NO_KEY = "no_increasing_key"

_REPORT_SCHEMA = (
    "run_at timestamp_ntz, table_name string, "
    "status string, batch_label string, rows_written bigint, mark bigint"
)


class CopyResult(NamedTuple):
    """The result of copying one table. `mark` is the destination's watermark after the job."""

    status: str
    batch_label: str | None = None
    rows_written: int = 0
    mark: Watermark | None = None


def for_each_table(
    spark: SparkSession,
    tables: Iterable[str],
    copy_table: Callable[[str], CopyResult],
    run_at: datetime,
) -> DataFrame:
    """Copy the tables concurrently and report on each. Non-integer watermarks appear as null."""
    jobs = {table: partial(copy_table, table) for table in tables}
    rows = [
        (
            run_at,
            table,
            *result_fields,
            watermark if isinstance(watermark, int) else None,
        )
        for table, (*result_fields, watermark) in zip(
            jobs, run_concurrently(spark, jobs.values())
        )
    ]
    return create_small_df(spark, rows, _REPORT_SCHEMA)

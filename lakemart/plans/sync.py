"""The daily sync from a source, through the lake, into a target."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import union_all
from lakemart.replication.endpoints import SYSTEM_TABLES, Source, Target
from lakemart.replication.extract import incremental_extract
from lakemart.replication.load import incremental_load
from lakemart.sources.batch_lake import BatchLake


def sync(
    source: Source,
    lake: BatchLake,
    target: Target,
    run_at: datetime,
    exclude: Collection[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Extract and load new rows, and return a report by stage and table.

    Tables with a numeric key are synced incrementally by watermark; all others are fully reloaded
    whenever they change. A table that can't be synced fails the run. All state lives in the lake
    and the target, so the next run resumes from their contents and loads any pending batches.
    """
    reports = {
        "extract": incremental_extract(source, lake, run_at, exclude),
        "load": incremental_load(lake, target, run_at),
    }
    return union_all(
        report.select(F.lit(stage).alias("hop"), "*")
        for stage, report in reports.items()
    )

"""Queries that replay the daily sync and refresh pipelines over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.operators.joins import union_with_source_label, union_all
from lakemart.operators.marks import INGESTION_TIME, with_ingestion_time
from lakemart.plans.refresh import refresh
from lakemart.plans.replay import LAST_MORNING, PREVIOUS_CLOSE, iter_replay_runs
from lakemart.plans.sync import sync
from lakemart.replication.drift import find_drifted_ranges, repair
from lakemart.replication.extract import incremental_extract
from lakemart.replication.progress import compute_control_totals
from lakemart.replication.report import NO_NEW_DATA
from lakemart.runtime import new_scratch_path
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import TableFolder
from lakemart.star import DELIVERED_TABLES, RAW_SALES

# Tables whose first column is a string, a date or, once `price` is moved first, a fractional number.
NON_INTEGER_KEY_TABLES = ("lake_files", "db_columns", "dimdate", "product_feed")


def _create_lake_and_target(spark: SparkSession) -> tuple[BatchLake, TableFolder]:
    lake = BatchLake(spark, new_scratch_path(spark, "lake"))
    return lake, TableFolder(spark, new_scratch_path(spark, "target"))


def _replay_syncs(raw: RawTables) -> tuple[BatchLake, TableFolder]:
    """Sync into a new lake and target at each quarter close; the second run only extracts."""
    lake, target = _create_lake_and_target(raw.spark)
    for run_at, source in iter_replay_runs(raw):
        if run_at == PREVIOUS_CLOSE:
            incremental_extract(source, lake, run_at)
        else:
            sync(source, lake, target, run_at)
    return lake, target


def _read_target_table(
    target: TableFolder, raw: RawTables, table: str = RAW_SALES
) -> DataFrame:
    """Read a target table, or return an empty DataFrame if the source never had a key to sync."""
    if target.table(table).exists():
        return target.read(table)
    return with_ingestion_time(raw[table], LAST_MORNING).where(F.lit(False))


def sync_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target sales table after three syncs of four tables; the second only extracts.

    Each stage copies the rows whose key is above its destination's watermark, so the third sync
    loads both pending batches. Rows are copied unchanged, with the `ingestion_time` of their load.
    """
    raw = RawTables(spark, data_dir, DELIVERED_TABLES)
    _, target = _replay_syncs(raw)
    return _read_target_table(target, raw)


def sync_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for four target tables with non-integer keys after each of three syncs.

    A table with a fractional key is synced incrementally using an unrounded watermark. One with a
    string or date key is fully reloaded whenever it changes, so the target always matches the source.
    """
    landed_at_cols = ["_landed_at", "modified_at"]
    keys = {"product_feed": "price"}
    raw = RawTables(spark, data_dir, NON_INTEGER_KEY_TABLES, landed_at_cols, keys)
    lake, target = _create_lake_and_target(spark)
    load_reports, totals = [], []
    for run_at, source in iter_replay_runs(raw):
        load_reports.append(sync(source, lake, target, run_at).where("hop = 'load'"))
        target_dfs = {
            table: _read_target_table(target, raw, table).drop(INGESTION_TIME)
            for table in raw
        }
        run_totals = union_with_source_label(
            {table: compute_control_totals(df) for table, df in target_dfs.items()}
        )
        totals.append(run_totals.withColumn("run_at", timestamp_ntz_literal(run_at)))
    status_df = union_all(load_reports).select("run_at", "table_name", "status")
    totals_df = (
        union_all(totals).drop("mark").withColumnRenamed("rows_written", "target_rows")
    )
    report = status_df.join(totals_df, ["run_at", "table_name"], "right")
    return report.fillna(NO_NEW_DATA, ["status"])


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales ID ranges in which the synced target has drifted from its source.

    An incremental sync by key misses updates and late-arriving rows. Checksums per range of 65,536
    IDs locate the drift without comparing the tables row by row.
    """
    raw = RawTables(spark, data_dir, [RAW_SALES])
    _, target = _replay_syncs(raw)
    return find_drifted_ranges(raw[RAW_SALES], _read_target_table(target, raw))


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced target sales table after recopying its drifted rows.

    The target then matches the source, at far less cost than a full load. Recopied rows get the
    repair's ingestion time; all others keep that of their original sync.
    """
    raw = RawTables(spark, data_dir, [RAW_SALES])
    lake, target = _replay_syncs(raw)
    repair(raw, lake, target, LAST_MORNING)
    return _read_target_table(target, raw)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, failed checks and publish status per warehouse object after three builds.

    Each build copies the lookup and dimensions, upserts the fact table, updates three history tables
    and runs the twenty checks. A mart is not published if any of its input tables fails a check.
    """
    warehouse = TableFolder(spark, new_scratch_path(spark, "warehouse"))
    for run_at, raw in iter_replay_runs(RawTables(spark, data_dir)):
        report = refresh(raw, warehouse, run_at)
    return report

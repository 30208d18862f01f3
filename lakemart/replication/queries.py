"""Entry points for running the replication jobs and reports on a directory of raw tables.

Jobs write to new directories under the session's shared directory and return the stored results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import paths
from lakemart.functions.columns import column
from lakemart.functions.times import next_daily_run
from lakemart.operators import marks
from lakemart.operators.joins import union_with_source_label, union_all
from lakemart.plans.replay import (
    LAST_MORNING,
    PREVIOUS_CLOSE,
    PREVIOUS_MORNING,
    REPLICATION_HOUR,
    iter_replay_runs,
)
from lakemart.replication import catalog, extract, lake_audit, load, payloads
from lakemart.replication.compaction import compact
from lakemart.replication.inferred import load_inferred
from lakemart.replication.progress import (
    compute_column_totals,
    compute_control_totals,
    measure_backlog,
)
from lakemart.replication.schemas import LAKE_FILES, get_declared_schemas
from lakemart.runtime import new_scratch_path, create_small_df
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.csv_files import read_csv, write_csv
from lakemart.sources.csv_records import read_table, with_table_name
from lakemart.sources.file_lake import FileLake
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import Table, TableFolder
from lakemart.star import CUSTOMER, DELIVERED_TABLES, PRODUCT, RAW_SALES, SALESPERSON

API_PAYLOADS = "api_payloads"
DB_COLUMNS = "db_columns"
REPLICATED_SCHEMA = "public"
SNAPSHOT_TABLES = (
    RAW_SALES,
    CUSTOMER.raw_table,
    PRODUCT.raw_table,
    SALESPERSON.raw_table,
    API_PAYLOADS,
)
_TABLE_METRICS_SCHEMA = "table_name string, rows_written bigint, distinct_keys bigint, mark bigint, null_cells bigint"
_COLUMN_METRICS_SCHEMA = (
    "table_name string, column_name string, column_type string, "
    "table_rows bigint, null_values bigint, distinct_values bigint, value_sum double"
)


def _create_lake(spark: SparkSession) -> BatchLake:
    return BatchLake(spark, new_scratch_path(spark, "lake"))


def _create_target(spark: SparkSession) -> TableFolder:
    return TableFolder(spark, new_scratch_path(spark, "target"))


def _read_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)[LAKE_FILES]


def _read_catalog(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    return RawTables(spark, data_dir)[DB_COLUMNS].where(F.col("db_name") == database)


def full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot five tables in two daily runs and return control totals for the lake.

    Row count, maximum key, null count and total string length are computed from the CSV as read
    back, so they match the source only if nothing was lost and the second snapshot replaced the
    first.
    """
    source = RawTables(spark, data_dir, SNAPSHOT_TABLES)
    lake = _create_lake(spark)
    for run_at in (PREVIOUS_MORNING, LAST_MORNING):
        extract.full_extract(source, lake, run_at)
    totals = union_with_source_label(
        {table: compute_control_totals(lake.read(table)) for table in lake.tables()}
    )
    status = (
        F.when(F.col("rows_written") > 0, "written").otherwise("empty").alias("status")
    )
    return totals.select(
        "table_name", status, "rows_written", "mark", "null_cells", "text_chars"
    )


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental extracts of sales and the three change feeds, and report on each.

    A run writes one labelled CSV batch per table with the rows above the lake's watermark, or
    reports `no_new_data`. If the lake is empty, it writes all rows, including those with null keys.
    """
    lake = _create_lake(spark)
    runs = iter_replay_runs(RawTables(spark, data_dir, DELIVERED_TABLES))
    return union_all(
        extract.incremental_extract(source, lake, run_at) for run_at, source in runs
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lake files twice and return file statistics and control totals per table.

    Each load overwrites a target table with the valid records from all its files, so it is
    idempotent. Invalid records are quarantined and files without a header are skipped.
    """
    files = _read_lake_files(spark, data_dir)
    lake = FileLake(files, get_declared_schemas(), new_scratch_path(spark, "screening"))
    target = _create_target(spark)
    load.full_load(lake, target, LAST_MORNING)
    load.full_load(lake, target, LAST_MORNING)
    totals = create_small_df(spark, [], _TABLE_METRICS_SCHEMA)
    for table in target.tables():
        table_totals = compute_control_totals(target.read(table)).drop("text_chars")
        totals = totals.unionByName(table_totals.withColumn("table_name", F.lit(table)))
    report = (
        lake.summary().drop("mark", "first_column").join(totals, "table_name", "left")
    )
    return report.fillna(0, ["rows_written", "distinct_keys", "null_cells"])


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and ingestion time of every target row after three incremental loads.

    Each load appends the valid records above the target's watermark. It reads all pending lake
    files rather than just the latest, so a missed run causes no data loss.
    """
    validation_path = new_scratch_path(spark, "screening")
    target = _create_target(spark)
    for run_at, raw in iter_replay_runs(
        RawTables(spark, data_dir, landed_at=["modified_at"])
    ):
        lake = FileLake(raw[LAKE_FILES], get_declared_schemas(), validation_path)
        load.incremental_load(lake, target, run_at)
    keys = create_small_df(
        spark, [], "table_name string, row_key bigint, ingestion_time timestamp_ntz"
    )
    for table in target.tables():
        df = target.read(table)
        keys = keys.union(
            df.select(F.lit(table), column(df.columns[0]), marks.INGESTION_TIME)
        )
    return keys


def inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every lake table using schema inference and profile the stored columns.

    A table's columns are the union of its file headers, each with the narrowest type that fits all
    its values. Records with the wrong number of fields are quarantined.
    """
    target = _create_target(spark)
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    load_inferred(_read_lake_files(spark, data_dir), target, quarantine, LAST_MORNING)
    column_metrics = create_small_df(spark, [], _COLUMN_METRICS_SCHEMA)
    for table in target.tables():
        totals = compute_column_totals(target.read(table).drop(marks.INGESTION_TIME))
        column_metrics = column_metrics.union(totals.select(F.lit(table), "*"))
    return column_metrics


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales to CSV and read them back.

    Replication relies on this round trip being lossless: nulls stay distinct from empty strings,
    and whitespace, quotes, line breaks, decimal precision and microseconds are preserved.
    """
    sales = RawTables(spark, data_dir)[RAW_SALES]
    csv_dir = new_scratch_path(spark, "csv")
    write_csv(sales, csv_dir)
    return read_csv(spark, [csv_dir], sales.schema)


def csv_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's customer feed after three snapshots, each replacing the previous one."""
    lake = _create_lake(spark)
    for run_at, raw in iter_replay_runs(RawTables(spark, data_dir)):
        lake.write_snapshot(CUSTOMER.feed, raw[CUSTOMER.feed], run_at)
    return lake.read(CUSTOMER.feed)


def csv_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's product feed after three incremental extracts, with batch labels."""
    lake = _create_lake(spark)
    raw = RawTables(spark, data_dir)
    for run_at, source in iter_replay_runs(raw):
        new_rows = source.read(PRODUCT.feed, above=lake.mark(PRODUCT.feed))
        lake.write_increment(PRODUCT.feed, new_rows, run_at)
    batch_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return lake.read(PRODUCT.feed).select("*", batch_dir.alias("batch_label"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake's support tickets with their declared schema, quarantining invalid records.

    Columns are matched by header name and empty fields become null. All other strings are preserved
    as delivered, even if they look like a null or a number.
    """
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    schema = get_declared_schemas()["tickets"]
    return read_table(_read_lake_files(spark, data_dir), "tickets", schema, quarantine)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column types that per-file schema inference produces for each lake table.

    Without a declared schema, a loader infers types separately for each file. A column with several
    rows in this report would change type between loads and needs an explicit type.
    """
    return lake_audit.count_inferred_types(_read_lake_files(spark, data_dir))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every lake file with its table, kind, size, record counts and key range.

    The inventory includes empty files. The kind and batch time are parsed from the file name, and
    the key range covers valid records only.
    """
    return lake_audit.build_file_inventory(
        _read_lake_files(spark, data_dir), get_declared_schemas()
    )


def latest_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and watermark of each lake table's latest file.

    The latest file is the most recently modified one with a header. Records in older files aren't
    parsed, which makes this a cheap freshness check.
    """
    return lake_audit.get_latest_file_keys(
        _read_lake_files(spark, data_dir), get_declared_schemas()
    )


def lake_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake files in which columns were added, removed or reordered.

    Each file is compared with its table's previous file, which shows when each upstream schema
    change occurred.
    """
    return lake_audit.detect_header_drift(_read_lake_files(spark, data_dir))


def skipped_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and keys that a daily latest-file-only load would miss.

    Such a load reads only the last file to arrive between two runs. A key counts as lost if it
    appears in none of the loaded files.
    """
    files = _read_lake_files(spark, data_dir)
    return lake_audit.find_skipped_files(
        files, get_declared_schemas(), REPLICATION_HOUR
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the latest records for each shipment into a table partitioned by month.

    For each key, keep the deduplicated valid records from the latest file containing it, along with
    that file's path. Invalid records and null keys are quarantined. The CSV files are retained.
    """
    files = _read_lake_files(spark, data_dir)
    schema = get_declared_schemas()["shipments"]
    return compact(files, "shipments", schema, "shipped_at", _create_target(spark))


def table_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the file stem and table name from the path of every lake file."""
    stem = paths.file_stem(F.col("file_path")).alias("file_stem")
    return with_table_name(_read_lake_files(spark, data_dir)).select(
        "file_path", stem, "table_name"
    )


def batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows landed per table and daily extract, and add the batch label."""
    raw = RawTables(spark, data_dir, DELIVERED_TABLES)
    run_at = next_daily_run(F.col("_landed_at"), REPLICATION_HOUR).alias("run_at")
    landed_df = union_with_source_label(
        {name: df.select(run_at) for name, df in raw.items()}
    )
    counts = landed_df.groupBy("table_name", "run_at").agg(
        F.count("*").alias("rows_landed")
    )
    return counts.withColumn(
        "batch_label", paths.batch_label(F.col("table_name"), F.col("run_at"))
    )


def select_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables to replicate and their key columns.

    Includes the tables and views of one schema, except monitoring views. The key is the first
    column, and its type determines whether the table supports incremental replication.
    """
    return catalog.get_tables_to_replicate(
        _read_catalog(spark, data_dir, "source"), REPLICATED_SCHEMA
    )


def first_column_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key column of every table in every database and schema."""
    columns = RawTables(spark, data_dir)[DB_COLUMNS]
    return catalog.get_key_columns(columns, "db_name", "table_schema", "table_name")


def catalog_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the source and target databases.

    Run before a load to list missing and extra tables and columns, and type changes. The ingestion
    timestamp column added by loads is ignored.
    """
    source, target = (
        _read_catalog(spark, data_dir, database) for database in ("source", "target")
    )
    return catalog.diff_schemas(source, target, REPLICATED_SCHEMA)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark (maximum key) of the sales table and each change feed."""
    raw = RawTables(spark, data_dir, DELIVERED_TABLES)
    return union_with_source_label(
        {name: marks.compute_watermark(df) for name, df in raw.items()}
    )


def detect_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables have new rows since the previous morning's run, and how many.

    A table needs loading only if its watermark is above that of the earlier copy.
    """
    upstream = RawTables(spark, data_dir, DELIVERED_TABLES)
    downstream = upstream.as_of(PREVIOUS_MORNING)
    return union_with_source_label(
        {name: measure_backlog(upstream[name], downstream[name]) for name in upstream}
    )


def filter_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales above the watermark as of the previous quarter's close."""
    raw = RawTables(spark, data_dir)
    return raw.read(RAW_SALES, above=raw.as_of(PREVIOUS_CLOSE).mark(RAW_SALES))


def stamp_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with the last morning's run time as their ingestion timestamp."""
    return marks.with_ingestion_time(
        RawTables(spark, data_dir)[RAW_SALES], LAST_MORNING
    )


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each API response into one row per person."""
    return payloads.parse_roster_records(RawTables(spark, data_dir)[API_PAYLOADS])


def payload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one greeting per person in each API response.

    A response that failed, isn't valid JSON or lacks `number` or `people` produces one fallback
    record, so outages are visible in the result rather than silently dropped.
    """
    return payloads.with_messages(json_flatten(spark, data_dir))


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one greeting per distinct person and craft, with its occurrence count."""
    valid_df = json_flatten(spark, data_dir).where(~F.col("used_fallback"))
    people = valid_df.groupBy("name", "craft").agg(F.count("*").alias("listings"))
    return payloads.with_messages(people)

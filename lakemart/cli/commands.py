"""CLI command handlers, one per job. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakemart.cli import options as opt
from lakemart.cli.named import named_queries
from lakemart.functions.columns import quoted
from lakemart.functions.times import timestamp_ntz_sql
from lakemart.plans.refresh import open_warehouse, refresh
from lakemart.plans.sync import sync
from lakemart.quality.checks import run_checks
from lakemart.quality.freshness import (
    FreshnessThresholds,
    check_source_freshness,
    record_freshness_results,
)
from lakemart.quality.offenders import route_sales
from lakemart.quality.rules import RAW_CHECKS
from lakemart.replication.compaction import compact
from lakemart.replication.drift import repair
from lakemart.replication.endpoints import Lake
from lakemart.replication.extract import full_extract, incremental_extract
from lakemart.replication.inferred import load_inferred
from lakemart.replication.load import full_load, incremental_load
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.delivered_files import read_files
from lakemart.sources.file_lake import FileLake
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import TableFolder
from lakemart.star import FACT, RAW_SALES, RAW_STAR, SALESPERSON
from lakemart.streaming import figures, history, loads
from lakemart.warehouse.catalog import publish_warehouse
from lakemart.warehouse.dimensions import load_currency_lookup
from lakemart.warehouse.fact import backfill_dates, merge_latest
from lakemart.warehouse.held_sales import HeldSales
from lakemart.warehouse.histories import backfill_history
from lakemart.warehouse.marts import PURCHASE_DIMENSIONS
from lakemart.warehouse.members import CurrentMembers
from lakemart.warehouse.sample import sample_star
from lakemart.warehouse.stored_mart import StoredMart


class Command(NamedTuple):
    """A job and its options. The command fails if any result row matches the `problem` predicate."""

    run: Callable[[SparkSession, Namespace], DataFrame]
    options: dict[str, dict]
    problem: str | None


COMMANDS: dict[str, Command] = {}
_SALES_STREAMS = (
    loads.CURRENT_SALES,
    loads.DISTINCT_SALES,
    figures.REGION_SALES,
    figures.HOURLY_QUALITY,
    figures.PURCHASE_SESSIONS,
)


def _register_command(
    name: str, options: dict[str, dict], failure_condition: str | None = None
) -> Callable:
    def register(handler: Callable) -> Callable:
        COMMANDS[name] = Command(handler, options, failure_condition)
        return handler

    return register


@_register_command(
    "extract", opt.SOURCE | opt.EXCLUDE | opt.LAKE | opt.FULL | opt.RUN_AT
)
def _extract(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run an incremental or full extract from a source into the lake."""
    job = full_extract if given.full else incremental_extract
    return job(
        opt.source(spark, given),
        BatchLake(spark, given.lake),
        given.run_at,
        given.exclude,
    )


@_register_command("load", opt.LAKE | opt.TARGET | opt.FULL | opt.RUN_AT)
def _load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run an incremental or full load from the lake into a target."""
    return _load_from_lake(BatchLake(spark, given.lake), given)


@_register_command(
    "load-files",
    opt.FILES | opt.SCREENING | opt.TARGET | opt.FULL | opt.INFER_SCHEMA | opt.RUN_AT,
)
def _load_files(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load external CSV files into a target, quarantining invalid records."""
    files = read_files(spark, given.files)
    if given.infer:
        quarantine = TableFolder(spark, given.screening).table("ragged_records")
        return load_inferred(files, opt.target(spark, given), quarantine, given.run_at)
    return _load_from_lake(FileLake(files, opt.schemas(given), given.screening), given)


def _load_from_lake(lake: Lake, given: Namespace) -> DataFrame:
    job = full_load if given.full else incremental_load
    return job(lake, opt.target(lake.spark, given), given.run_at)


@_register_command(
    "sync", opt.SOURCE | opt.EXCLUDE | opt.LAKE | opt.TARGET | opt.RUN_AT
)
def _sync(spark: SparkSession, given: Namespace) -> DataFrame:
    """Replicate new rows from a source through the lake into a target."""
    source = opt.source(spark, given)
    target = opt.target(spark, given)
    return sync(
        source, BatchLake(spark, given.lake), target, given.run_at, given.exclude
    )


@_register_command(
    "repair", opt.SOURCE | opt.EXCLUDE | opt.LAKE | opt.TARGET_FOLDER | opt.RUN_AT
)
def _repair(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reconcile a target and its upstream lake with the source to repair data drift."""
    lake = BatchLake(spark, given.lake)
    target = TableFolder(spark, given.target)
    return repair(opt.source(spark, given), lake, target, given.run_at, given.exclude)


@_register_command(
    "compact", opt.FILES | opt.TABLE | opt.PARTITION_COLUMN | opt.TARGET_FOLDER
)
def _compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact a table's CSV files into a typed table with the latest records for each key."""
    files = read_files(spark, given.files)
    schema = opt.schemas(given)[given.table]
    return compact(
        files, given.table, schema, given.month_of, TableFolder(spark, given.target)
    )


@_register_command(
    "refresh",
    opt.RAW | opt.WAREHOUSE | opt.FULL | opt.LOOK_BACK | opt.RUN_AT,
    "NOT published",
)
def _refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Build the warehouse from the raw tables. Fails if a mart could not be published."""
    raw = opt.raw(spark, given)
    warehouse = opt.warehouse(spark, given)
    return refresh(raw, warehouse, given.run_at, given.full, given.look_back_hours)


@_register_command("publish", opt.DATA | opt.WAREHOUSE | opt.SCHEMA | opt.RUN_AT)
def _publish(spark: SparkSession, given: Namespace) -> DataFrame:
    """Build the star schema and publish its tables, staging views and marts to the Spark catalog."""
    raw = RawTables(spark, given.data).as_of(given.run_at)
    publish_warehouse(raw, opt.warehouse(spark, given), given.schema, given.run_at)
    return spark.sql(f"SHOW VIEWS IN {quoted(given.schema)}").where("NOT isTemporary")


@_register_command("release-sales", opt.DATA | opt.WAREHOUSE | opt.RUN_AT)
def _release_sales(spark: SparkSession, given: Namespace) -> DataFrame:
    """Release sales whose dimension rows have all arrived, and count the rest by what is missing."""
    sales = HeldSales(opt.warehouse(spark, given))
    sales.run(RawTables(spark, given.data).as_of(given.run_at), given.run_at)
    return sales.held.read().groupBy("waiting_for").count()


@_register_command("seed", {"file": {"help": "a CSV file"}} | opt.WAREHOUSE)
def _seed(spark: SparkSession, given: Namespace) -> DataFrame:
    """Overwrite the currency lookup table from a CSV file."""
    return load_currency_lookup(given.file, opt.warehouse(spark, given))


@_register_command("store-mart", opt.WAREHOUSE | opt.TARGET_FOLDER)
def _store_mart(spark: SparkSession, given: Namespace) -> DataFrame:
    """Refresh the materialized customer mart from a warehouse."""
    warehouse = opt.warehouse(spark, given)
    mart = StoredMart(TableFolder(spark, given.target))
    dimensions = {d.table: warehouse.read(d.table) for d in PURCHASE_DIMENSIONS}
    mart.follow(warehouse.table(FACT), dimensions)
    return mart.read()


@_register_command("backfill", opt.DATE_RANGE | opt.RAW | opt.WAREHOUSE | opt.RUN_AT)
def _backfill(spark: SparkSession, given: Namespace) -> DataFrame:
    """Backfill a range of sale dates in the month-partitioned fact table."""
    sales = opt.raw(spark, given)[RAW_SALES]
    warehouse = opt.warehouse(spark, given)
    return backfill_dates(warehouse, sales, given.first, given.last, given.run_at)


@_register_command("backfill-history", opt.DIMENSION | opt.DATA | opt.WAREHOUSE)
def _backfill_history(spark: SparkSession, given: Namespace) -> DataFrame:
    """Backfill a dimension's history from its change feed, as if it had been snapshotted daily."""
    dimension = opt.dimension(given)
    feed = RawTables(spark, given.data)[dimension.feed]
    return backfill_history(feed, dimension, opt.warehouse(spark, given))


@_register_command("merge-sales", opt.DATA | opt.WAREHOUSE | opt.RUN_AT)
def _merge_sales(spark: SparkSession, given: Namespace) -> DataFrame:
    """Upsert newly landed sales into a fact table, keeping the latest row for each sale."""
    sales = RawTables(spark, given.data).as_of(given.run_at)[RAW_SALES]
    return merge_latest(opt.warehouse(spark, given), sales, given.run_at)


@_register_command(
    "merge-changes", opt.DIMENSION | opt.DATA | opt.WAREHOUSE | opt.RUN_AT
)
def _merge_changes(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge new change feed records into a dimension table and log the net changes."""
    dimension = opt.dimension(given)
    members = CurrentMembers(opt.warehouse(spark, given), dimension)
    members.merge(
        RawTables(spark, given.data).as_of(given.run_at)[dimension.feed], given.run_at
    )
    return members.read()


@_register_command("sample", opt.RAW | opt.TARGET_FOLDER | opt.SAMPLE_FRACTION)
def _sample(spark: SparkSession, given: Namespace) -> DataFrame:
    """Sample a fraction of customers and write their sales and the referenced dimension rows."""
    target = TableFolder(spark, given.target)
    return sample_star(opt.raw(spark, given), target, given.share)[RAW_SALES]


@_register_command("check", opt.RAW, "status = 'fail'")
def _check(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run data quality checks on the raw star schema tables. Fails if any check fails."""
    return run_checks(opt.raw(spark, given), RAW_CHECKS)


@_register_command(
    "freshness", opt.RAW | opt.RUN_AT | opt.FRESHNESS_THRESHOLDS, "status = 'error'"
)
def _freshness(spark: SparkSession, given: Namespace) -> DataFrame:
    """Check the freshness of the raw star schema tables. Fails on any error status."""
    raw = opt.raw(spark, given)
    thresholds = FreshnessThresholds(given.warn_hours, given.error_hours)
    return check_source_freshness(
        {table: raw[table] for table in RAW_STAR}, given.run_at, thresholds
    )


@_register_command(
    "grade",
    opt.DATA | opt.FRESHNESS_RULES | opt.WAREHOUSE | opt.RUN_AT,
    "status = 'error'",
)
def _check_source_freshness(spark: SparkSession, given: Namespace) -> DataFrame:
    """Check each source against its freshness rule and save the results. Fails on any error status."""
    results_table = opt.warehouse(spark, given).table("freshness_grades")
    results = record_freshness_results(
        RawTables(spark, given.data), given.rules, [given.run_at], results_table
    )
    return results.where(f"checked_at = {timestamp_ntz_sql(given.run_at)}")


@_register_command("quarantine", opt.RAW | opt.TARGET_FOLDER)
def _quarantine(spark: SparkSession, given: Namespace) -> DataFrame:
    """Split raw sales into clean and quarantine tables, and count the rows by reason."""
    routed = route_sales(opt.raw(spark, given), TableFolder(spark, given.target))
    return routed.groupBy("route", "reasons").count()


@_register_command(
    "stream-files", opt.FILES | opt.TABLE | opt.WAREHOUSE | opt.POLL_INTERVAL
)
def _stream_files(spark: SparkSession, given: Namespace) -> DataFrame:
    """Stream a table's CSV files into a warehouse, loading each file once as it arrives."""
    files = read_files(spark, given.files, streaming=True)
    output = opt.warehouse(spark, given)
    schema = opt.schemas(given)[given.table]
    loads.load_files(files, output, given.table, schema, given.every).awaitTermination()
    return output.read(given.table)


@_register_command(
    "stream-sales",
    {"table": {"choices": _SALES_STREAMS}}
    | opt.DATA
    | opt.WAREHOUSE
    | opt.POLL_INTERVAL,
)
def _stream_sales(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update the selected streaming table as raw sales files arrive."""
    raw = RawTables(spark, given.data)
    output = opt.warehouse(spark, given)
    sales = raw.stream(RAW_SALES)
    poll_interval = given.every
    match given.table:
        case loads.CURRENT_SALES:
            query = loads.upsert_sales(sales, output, poll_interval)
        case loads.DISTINCT_SALES:
            query = loads.deduplicate_sales(sales, output, poll_interval)
        case figures.REGION_SALES:
            query = figures.total_by_region(
                sales, output, raw[SALESPERSON.raw_table], poll_interval
            )
        case figures.HOURLY_QUALITY:
            query = figures.monitor_quality(sales, output, raw, every=poll_interval)
        case _:
            query = figures.track_spells(sales, output, every=poll_interval)
    query.awaitTermination()
    return output.read(given.table)


@_register_command(
    "stream-history", opt.DIMENSION | opt.DATA | opt.WAREHOUSE | opt.POLL_INTERVAL
)
def _stream_history(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update a dimension's history table as change feed files arrive."""
    dimension = opt.dimension(given)
    output = opt.warehouse(spark, given)
    feed = RawTables(spark, given.data).stream(dimension.feed)
    history.track_history(feed, output, dimension, given.every).awaitTermination()
    return output.read(history.history_table(dimension))


@_register_command("sql", {"statement": {"help": "a SELECT statement"}} | opt.WAREHOUSE)
def _sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run Spark SQL on a warehouse's tables and marts."""
    open_warehouse(opt.warehouse(spark, given))
    return spark.sql(given.statement)


@_register_command("query", opt.QUERY_NAME | opt.DATA)
def _query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a named query against a directory of raw tables."""
    return named_queries()[given.name](spark, given.data)

"""Entry points that run the warehouse jobs and views on a folder of raw tables.

Recurring jobs are replayed at three quarter closes. Each job writes to a new folder under the
session's shared folder and returns the data it wrote.
"""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import times
from lakemart.operators.joins import union_with_source_label
from lakemart.operators.marks import filter_newer_than_target
from lakemart.operators.upsert import upsert
from lakemart.plans.replay import LAST_CLOSE, PREVIOUS_CLOSE, iter_replay_runs
from lakemart.runtime import new_scratch_path, create_small_df
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import TableFolder
from lakemart.star import (
    CALENDAR,
    CUSTOMER,
    FACT,
    PRODUCT,
    RAW_SALES,
    SALE_COLUMNS,
    SALESPERSON,
    Dimension,
)
from lakemart.warehouse import staging
from lakemart.warehouse.held_sales import HeldSales
from lakemart.warehouse.histories import History, backfill_history
from lakemart.warehouse.members import CurrentMembers
from lakemart.warehouse.sample import compute_customer_metrics, sample_star
from lakemart.warehouse.stored_mart import StoredMart

BACKFILL_RANGE = (date(2024, 8, 15), date(2024, 9, 30))
LOOK_BACK = timedelta(days=7)
_AMOUNT_COLUMNS = ("total_amount", "total_spent", "total_sales_amount")
_OBJECT_METRICS_SCHEMA = (
    "run_at timestamp_ntz, object_name string, "
    "row_count bigint, last_synced_at timestamp_ntz, total_amount decimal(38,2)"
)


def _create_warehouse(spark: SparkSession) -> TableFolder:
    return TableFolder(spark, new_scratch_path(spark, "warehouse"))


def _get_staged_sales(raw: RawTables) -> DataFrame:
    return staging.stage(raw[RAW_SALES], SALE_COLUMNS)


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the raw sales, in ascending sync time order.

    Staging selects the sale columns and the sync timestamp, and fails if any is missing. No rows
    are filtered out, so quality checks see the data as it was delivered.
    """
    return staging.publish_staged_view(RawTables(spark, data_dir), RAW_SALES)


def stage_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the raw customers, in ascending sync time order."""
    return staging.publish_staged_view(RawTables(spark, data_dir), CUSTOMER.raw_table)


def stage_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the raw products, in ascending sync time order."""
    return staging.publish_staged_view(RawTables(spark, data_dir), PRODUCT.raw_table)


def stage_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the raw salespeople, in ascending sync time order."""
    return staging.publish_staged_view(
        RawTables(spark, data_dir), SALESPERSON.raw_table
    )


def stage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the raw date dimension, in ascending sync time order."""
    return staging.publish_staged_view(RawTables(spark, data_dir), CALENDAR.raw_table)


def sort_by_sync_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all five raw tables in replication order."""
    return staging.publish_sync_timeline(RawTables(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's reporting year and month, as used by the marts."""
    sales = RawTables(spark, data_dir)[RAW_SALES]
    return sales.select("sales_id", "date").withColumns(times.date_parts("date"))


def filter_newly_synced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales synced after the fact's high-water mark as of the previous close."""
    raw = RawTables(spark, data_dir)
    return filter_newer_than_target(
        _get_staged_sales(raw),
        _get_staged_sales(raw.as_of(PREVIOUS_CLOSE)),
        "synced_at",
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly synced sales into the sales snapshot from the previous close."""
    target = _get_staged_sales(RawTables(spark, data_dir).as_of(PREVIOUS_CLOSE))
    return upsert(target, filter_newly_synced(spark, data_dir), "sales_id")


def release_held_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales after three runs that hold each until its three dimension members exist.

    A released sale records the run that released it and is never held again. A held sale lists the
    dimensions that were missing in the last run.
    """
    sales = HeldSales(_create_warehouse(spark))
    for run_at, raw in iter_replay_runs(RawTables(spark, data_dir)):
        sales.run(raw, run_at)
    return sales.read()


def _compute_object_metrics(df: DataFrame) -> DataFrame:
    synced_at = "synced_at" if "synced_at" in df.columns else "NULL"
    amount = next((name for name in _AMOUNT_COLUMNS if name in df.columns), "NULL")
    return df.selectExpr(
        "count(*) AS row_count",
        f"CAST(max({synced_at}) AS timestamp_ntz) AS last_synced_at",
        f"CAST(sum({amount}) AS decimal(38,2)) AS total_amount",
    )


def _replay_history(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    history = History(_create_warehouse(spark), dimension)
    for run_at, raw in iter_replay_runs(RawTables(spark, data_dir)):
        history.advance_from_feed(raw[dimension.feed], run_at)
    return history.read()


def scd2_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history of each customer's name and country after three snapshots.

    A later sync timestamp closes the open version and opens a new one. A customer deleted from the
    source is closed at the run timestamp. `valid_to` is null while a version is open.
    """
    return _replay_history(spark, data_dir, CUSTOMER)


def scd2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history of each product's name, category and price after three snapshots.

    A later sync timestamp closes the open version and opens a new one. A product deleted from the
    source is closed at the run timestamp. `valid_to` is null while a version is open.
    """
    return _replay_history(spark, data_dir, PRODUCT)


def scd2_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history of each salesperson's name and region after three snapshots.

    A later sync timestamp closes the open version and opens a new one. A salesperson deleted from
    the source is closed at the run timestamp. `valid_to` is null while a version is open.
    """
    return _replay_history(spark, data_dir, SALESPERSON)


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers hard-deleted from the source: those with no open SCD2 version."""
    versions = scd2_customer(spark, data_dir).groupBy("customer_id")
    version_stats = versions.agg(
        F.count("*").alias("versions"),
        F.count("valid_to").alias("closed"),
        F.max("valid_to").alias("closed_at"),
    )
    return version_stats.where(F.col("closed") == F.col("versions")).drop("closed")


def scd2_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product SCD2 history as if daily snapshots had run since the feed began.

    This reconstructs history that predates the warehouse in one job instead of one per day.
    `closed_by` distinguishes updates from deletes.
    """
    feed = RawTables(spark, data_dir)[PRODUCT.feed]
    return backfill_history(feed, PRODUCT, _create_warehouse(spark))


def merge_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes from each of three merges into the customer table.

    Only net changes are logged, with before and after values. An older change that arrives late
    never overwrites a customer or restores a deleted one.
    """
    customers = CurrentMembers(_create_warehouse(spark), CUSTOMER)
    for run_at, raw in iter_replay_runs(RawTables(spark, data_dir)):
        customers.merge(raw[CUSTOMER.feed], run_at)
    return customers.log().select(
        "run_at",
        "customer_id",
        "action",
        F.col("old.customer_name").alias("old_name"),
        F.col("old.country").alias("old_country"),
        F.col("new.customer_name").alias("new_name"),
        F.col("new.country").alias("new_country"),
    )


def dev_star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the star schema by customer, and compute customer metrics on it.

    Sampling depends only on the id, so it is deterministic. All of a sampled customer's sales and
    the dimension rows they reference are kept, so the metrics match those of the full dataset.
    """
    return compute_customer_metrics(
        sample_star(RawTables(spark, data_dir), _create_warehouse(spark))
    )

"""Entry points that replay raw tables through each streaming job in three batches with a restart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakemart.replication.schemas import LAKE_FILES, get_declared_schemas
from lakemart.runtime import new_scratch_path
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import TableFolder
from lakemart.star import CUSTOMER, RAW_SALES, SALE_COLUMNS, SALESPERSON
from lakemart.streaming import figures, history, loads
from lakemart.streaming.replay import replay


def _run_replay(
    job: Callable[..., StreamingQuery],
    df: DataFrame,
    arrival_column: str = "_landed_at",
    **options
) -> TableFolder:
    output = TableFolder(df.sparkSession, new_scratch_path(df.sparkSession, "streamed"))
    replay(df, arrival_column, partial(job, output=output, **options))
    return output


def _select_sales_deliveries(raw: RawTables) -> DataFrame:
    return raw[RAW_SALES].select(*SALE_COLUMNS, "_synced_at", "_landed_at")


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each payments lake file exactly once and return the target table.

    Progress is tracked by file, so late files with lower keys are still loaded. Invalid records
    are quarantined, and the restart neither loses nor duplicates rows.
    """
    files = RawTables(spark, data_dir)[LAKE_FILES]
    schema = get_declared_schemas()["payments"]
    files = files.where(files["file_path"].startswith("payments/"))
    output = _run_replay(
        loads.load_files, files, "modified_at", table="payments", schema=schema
    )
    return output.read("payments")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row of each sale, with its delivery count and first landing time.

    The highest-ranked delivery is kept regardless of when it arrives, so the result is independent
    of batch size and order. Rows with a null id are quarantined.
    """
    output = _run_replay(
        loads.upsert_sales, _select_sales_deliveries(RawTables(spark, data_dir))
    )
    columns = [*SALE_COLUMNS, "synced_at", "deliveries", "first_landed_at"]
    return output.read(loads.CURRENT_SALES).select(*columns)


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales with duplicates removed and corrections retained.

    Rows are duplicates if their sync timestamp and sale columns match. Duplicates are dropped no
    matter how late they arrive.
    """
    output = _run_replay(
        loads.deduplicate_sales, _select_sales_deliveries(RawTables(spark, data_dir))
    )
    return output.read(loads.DISTINCT_SALES).drop("has_id")


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer SCD2 history, as if all changes had arrived in order.

    The full change log is retained and each batch recomputes the versions of its customers, which
    corrects the history after a late change.
    """
    feed = RawTables(spark, data_dir)[CUSTOMER.feed]
    output = _run_replay(history.track_history, feed, dimension=CUSTOMER)
    return output.read(history.history_table(CUSTOMER)).drop("is_open")


def stream_daily_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day sales totals for each region.

    A late sale updates the total for its date and the seven windows that contain that date.
    """
    raw = RawTables(spark, data_dir)
    sales = raw[RAW_SALES].select(
        "salesperson_id", "date", "total_amount", "_landed_at"
    )
    output = _run_replay(
        figures.total_by_region, sales, salespeople=raw[SALESPERSON.raw_table]
    )
    return output.read(figures.REGION_SALES)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of sales rows with nulls, orphaned keys or stale sync timestamps.

    Rows are bucketed by landing time. A lag of over an hour between sync and landing is a warning.
    A lag of over a day, or a missing sync timestamp, is an error.
    """
    raw = RawTables(spark, data_dir)
    output = _run_replay(
        figures.monitor_quality, _select_sales_deliveries(raw), raw=raw
    )
    return output.read(figures.HOURLY_QUALITY)


def stream_purchase_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase sessions, split at gaps of more than 30 days.

    Open sessions are included. A late sale may extend a session or merge two.
    """
    raw = RawTables(spark, data_dir)
    sales = raw[RAW_SALES].select("customer_id", "date", "total_amount", "_landed_at")
    return _run_replay(figures.track_spells, sales).read(figures.PURCHASE_SESSIONS)

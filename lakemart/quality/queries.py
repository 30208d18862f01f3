"""Entry points for running data quality checks and audits on a directory of raw tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.changes import get_current_members
from lakemart.operators.gaps import find_key_gaps
from lakemart.operators.joins import union_with_source_label
from lakemart.plans.replay import LAST_CLOSE, LAST_MORNING, REPLICATION_HOUR
from lakemart.quality import (
    freshness,
    mark_losses,
    offenders,
    profiling,
    reconciliation,
)
from lakemart.quality.checks import run_checks
from lakemart.quality.freshness import FreshnessThresholds, FreshnessRule
from lakemart.quality.history_audit import find_missed_updates, find_invalid_periods
from lakemart.quality.rules import RAW_CHECKS
from lakemart.runtime import run_concurrently, new_scratch_path
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import Table, TableFolder
from lakemart.star import (
    CUSTOMER,
    DELIVERED_TABLES,
    MEMBER_DIMENSIONS,
    PRODUCT,
    RAW_SALES,
    RAW_STAR,
    Tables,
)
from lakemart.warehouse.histories import build_daily_history

GROWING_TABLES = (
    RAW_SALES,
    CUSTOMER.raw_table,
    PRODUCT.raw_table,
    CUSTOMER.feed,
    PRODUCT.feed,
)
FIRST_MORNING = datetime(2023, 1, 1, REPLICATION_HOUR)
FRESHNESS_RULES = {
    "salesfact": FreshnessRule(),
    "customer_feed": FreshnessRule(),
    "product_feed": FreshnessRule(),
    "salesperson_feed": FreshnessRule(
        "_landed_at", FreshnessThresholds(timedelta(hours=24), timedelta(hours=72))
    ),
    "lake_files": FreshnessRule(
        "modified_at", FreshnessThresholds(timedelta(hours=24), timedelta(hours=48))
    ),
    "api_payloads": FreshnessRule("fetched_at", FreshnessThresholds(error_after=None)),
}


def _load_raw_star(spark: SparkSession, data_dir: str) -> Tables:
    return dict(RawTables(spark, data_dir, RAW_STAR))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of each of the twenty checks on the raw star schema.

    Keys must be unique and non-null, sales columns non-null, and foreign keys valid. `failures`
    counts duplicated values for uniqueness checks and failing rows for the others.
    """
    return run_checks(_load_raw_star(spark, data_dir), RAW_CHECKS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values in the raw star schema.

    Duplicate sales are double-counted in the marts, and duplicate dimension rows cause join
    fan-out. Nulls are covered by the not-null checks.
    """
    return offenders.find_duplicate_keys(_load_raw_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the raw star schema.

    Returns one row per null, with the sync timestamp and the sale ID or member name needed to
    trace the row back to its source.
    """
    return offenders.null_values(_load_raw_star(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales that refer to a customer, product, salesperson or date that doesn't exist.

    The marts drop these sales without notice. There is one row per sale and missing value.
    """
    return offenders.find_orphans(_load_raw_star(spark, data_dir))


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each raw sale to the clean table or to quarantine, and return the stored rows.

    The clean table passes all twelve sales checks, so reporting can continue while invalid rows are
    fixed. Quarantined rows include failure reasons. All rows with a duplicated ID are quarantined.
    """
    output = TableFolder(spark, new_scratch_path(spark, "routed"))
    return offenders.route_sales(_load_raw_star(spark, data_dir), output)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each table in the raw star schema as of the last close.

    Age is measured from the latest sync timestamp. Over an hour is a warning; over a day, or no
    timestamp at all, is an error.
    """
    return freshness.check_source_freshness(_load_raw_star(spark, data_dir), LAST_CLOSE)


def freshness_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the freshness status of six sources for every morning.

    Each source has its own timestamp column and thresholds. A check sees only the rows that had
    arrived by that morning, so an outage stays on record even after the delayed rows arrive.
    """
    day_offsets = range((LAST_MORNING - FIRST_MORNING).days + 1)
    check_times = [FIRST_MORNING + timedelta(days=offset) for offset in day_offsets]
    results_table = Table(spark, new_scratch_path(spark, "grades"))
    return freshness.record_freshness_results(
        RawTables(spark, data_dir), FRESHNESS_RULES, check_times, results_table
    )


def freshness_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the sales table or a change feed went over an hour without a sync.

    These are the outages that a freshness check would have reported, with the rows delivered by the
    next sync. A gap of over a day is an error.
    """
    return freshness.find_freshness_breaches(
        RawTables(spark, data_dir, DELIVERED_TABLES)
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of sales rows landed each day with the previous four weeks.

    Volume is high above twice the trailing median and low below a quarter of it. This catches
    duplicate and partial loads that freshness checks miss.
    """
    return freshness.detect_volume_anomalies(RawTables(spark, data_dir)[RAW_SALES])


def key_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales rows that the daily key-based incremental extract never picks up.

    Their ID is null, or at or below the run's watermark. The reason distinguishes corrections to
    existing sales from late-arriving sales.
    """
    return mark_losses.find_missed_by_key(
        RawTables(spark, data_dir)[RAW_SALES], REPLICATION_HOUR
    )


def sync_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded and missed by each midnight fact refresh using a sync-time watermark.

    Missed rows have a timestamp that is null, or at or before the watermark. Their total amount
    shows the impact of the strict comparison.
    """
    return mark_losses.count_missed_by_sync_time(RawTables(spark, data_dir)[RAW_SALES])


def key_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the key ranges missing from the sales table and the change feeds.

    Each gap between adjacent keys is a range to re-extract from the source.
    """
    raw = RawTables(spark, data_dir, DELIVERED_TABLES)
    keys = union_with_source_label(
        {name: df.select(df[0].alias("key")) for name, df in raw.items()}
    )
    return find_key_gaps(keys, "table_name", "key")


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw sales with the salesperson mart's totals.

    Inner joins drop sales with unmatched keys and duplicate those that match several dimension
    rows. The mart total equals the raw amount minus the dropped amount plus the extra amount.
    """
    return reconciliation.measure_join_effects(RawTables(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple customers, products or salespeople.

    The marts group by name, which merges these members. Each shared name is reported with its
    combined sales.
    """
    raw = RawTables(spark, data_dir)
    return union_with_source_label(
        {
            dim.raw_table: reconciliation.find_name_collisions(
                raw[RAW_SALES], raw[dim.raw_table], dim
            )
            for dim in MEMBER_DIMENSIONS
        }
    )


def dimension_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that are missing, extra, duplicated or changed relative to the change feed.

    The latest change in the feed defines the expected state of the replicated table. IDs that
    match on both sides are omitted.
    """
    raw = RawTables(spark, data_dir)
    return reconciliation.find_drift_from_feed(
        raw[CUSTOMER.raw_table], raw[CUSTOMER.feed], CUSTOMER
    )


def late_arriving_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and salespeople whose sales landed before their dimension row.

    Their sales were temporarily orphaned. A placeholder row with null attributes is written for
    each member that never arrived.
    """
    raw = RawTables(spark, data_dir)
    output = TableFolder(spark, new_scratch_path(spark, "late"))
    jobs = {
        dim.name: partial(
            reconciliation.late_members, raw[RAW_SALES], raw[dim.feed], dim, output
        )
        for dim in MEMBER_DIMENSIONS
    }
    return union_with_source_label(
        dict(zip(jobs, run_concurrently(spark, jobs.values()))), label="dimension"
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each month's sales changed after month-end close.

    Compares each sale's top-ranked version at month end with its top-ranked version now, which
    shows how reliable a closed report is.
    """
    return reconciliation.compute_restatements(RawTables(spark, data_dir)[RAW_SALES])


def product_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions in the daily product history with invalid or overlapping validity periods.

    The history relies on the sync timestamp. Null timestamps and products that reappear with an old
    timestamp produce versions that a point-in-time join would drop or double-count.
    """
    history = build_daily_history(RawTables(spark, data_dir)[PRODUCT.feed], PRODUCT)
    return find_invalid_periods(history, PRODUCT.key)


def product_history_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose latest update is missing from the daily history.

    The update arrived with an unchanged, older or null timestamp, so the open version still has the
    old values.
    """
    feed = RawTables(spark, data_dir)[PRODUCT.feed]
    return find_missed_updates(
        build_daily_history(feed, PRODUCT),
        get_current_members(feed, PRODUCT.key),
        PRODUCT,
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw star schema in a single pass.

    Reports row count, null count, max string length and distinct count as an initial check of a
    delivery. Only the distinct count is approximate, with a standard error under 1%.
    """
    raw = _load_raw_star(spark, data_dir)
    return union_with_source_label(
        {name: profiling.profile_columns(df) for name, df in raw.items()}
    )


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of sales landing lag, for sizing a lookback window.

    The median and the 90th, 99th and 99.9th percentiles come from a sketch. Each is an observed
    lag, not an interpolated one.
    """
    return profiling.compute_landing_lag(RawTables(spark, data_dir)[RAW_SALES])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and salespeople that account for about 1% or more of sales rows.

    These keys skew joins and reports. Counts come from a sketch, so keys slightly below the
    threshold may also be listed.
    """
    sales = RawTables(spark, data_dir)[RAW_SALES]
    return profiling.find_hot_keys(
        sales, [dimension.key for dimension in MEMBER_DIMENSIONS]
    )


def approx_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key boundaries for extracting each large table in 32 similarly sized ranges.

    The boundaries are approximate quantiles of the actual keys, so gaps and outliers don't skew
    the range sizes.
    """
    raw = RawTables(spark, data_dir, GROWING_TABLES)
    return union_with_source_label(
        {name: profiling.compute_key_splits(df) for name, df in raw.items()}
    )

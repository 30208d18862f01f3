"""Streaming sales aggregates: regional totals, data quality metrics and purchase sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.columns import any_of
from lakemart.functions.measures import money_sum, weighted_sum
from lakemart.functions.times import hour_start, micros_between
from lakemart.operators.joins import count_matches, is_orphan, weighted_star_join
from lakemart.operators.periods import merge_close_periods
from lakemart.quality.freshness import FreshnessThresholds
from lakemart.sources.tables import TableFolder
from lakemart.star import DIMENSIONS, SALE_COLUMNS, Tables, get_raw_dimensions
from lakemart.streaming.runner import MicroBatch, start

REGION_SALES = "region_sales"
HOURLY_QUALITY = "hourly_quality"
PURCHASE_SESSIONS = "purchase_spells"
_WEEK_DAYS = 7


def total_by_region(
    sales: DataFrame,
    output: TableFolder,
    salespeople: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily and rolling seven-day sales totals for each region."""
    table = output.table(REGION_SALES)
    region_lookup = {"salesperson_id": salespeople.select("salesperson_id", "region")}

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy("region", "window_end").agg(
            F.sum("day_rows").alias("day_rows"),
            money_sum("day_amount").alias("day_amount"),
            F.sum("week_rows").alias("week_rows"),
            money_sum("week_amount").alias("week_amount"),
        )

    def process_batch(batch: MicroBatch) -> None:
        # Pre-aggregate so that daily totals, not individual sales, explode into seven windows.
        windows = (
            weighted_star_join(batch.rows, region_lookup)
            .groupBy("region", "date")
            .agg(
                F.sum("weight").alias("week_rows"),
                weighted_sum("total_amount").alias("amount"),
            )
            .withColumn("ahead", F.explode(F.lit(list(range(_WEEK_DAYS)))))
            .selectExpr(
                "region",
                "date + ahead AS window_end",
                "if(ahead = 0, week_rows, 0) AS day_rows",
                "if(ahead = 0, amount, 0) AS day_amount",
                "week_rows",
                "amount AS week_amount",
            )
        )
        batch.fold_into_summary(table, windows, aggregate_windows)

    dated_sales = sales.dropna(subset="date").select(
        "salesperson_id", "date", "total_amount"
    )
    return start(REGION_SALES, dated_sales, output, process_batch, every)


def monitor_quality(
    sales: DataFrame,
    output: TableFolder,
    raw: Tables,
    limits: FreshnessThresholds = FreshnessThresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Count rows with nulls, orphaned foreign keys or a stale sync timestamp per landing hour."""
    table = output.table(HOURLY_QUALITY)
    dimensions = get_raw_dimensions(raw)
    landed_at = F.col("_landed_at")
    status = limits.status(micros_between(F.col("_synced_at"), landed_at))
    metrics = {
        "rows_landed": F.lit(True),
        "null_rows": any_of(map(F.isnull, SALE_COLUMNS)),
        "orphan_rows": any_of(is_orphan(dimension.key) for dimension in DIMENSIONS),
        "warn_rows": status == "warn",
        "error_rows": status == "error",
    }

    def aggregate_by_hour(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def process_batch(batch: MicroBatch) -> None:
        flags = count_matches(batch.rows, dimensions).select(
            hour_start(landed_at).alias("hour_start"),
            *(condition.cast("int").alias(name) for name, condition in metrics.items()),
        )
        batch.fold_into_summary(table, flags, aggregate_by_hour)

    monitored_sales = sales.select(*SALE_COLUMNS, "_synced_at", "_landed_at")
    return start(HOURLY_QUALITY, monitored_sales, output, process_batch, every)


def track_spells(
    sales: DataFrame,
    output: TableFolder,
    max_gap_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each customer's purchases. A late row may extend a session or merge two.

    Sessions are clustered by end date, so a batch avoids rewriting the files of old sessions.
    """
    key_columns = ["last_date", "customer_id"]
    table = output.table(PURCHASE_SESSIONS, cluster_by=key_columns)
    totals = [
        F.sum("sales_rows").alias("sales_rows"),
        money_sum("total_amount").alias("total_amount"),
    ]

    def sessionize(periods: DataFrame) -> DataFrame:
        period_totals = periods.groupBy("customer_id", "first_date", "last_date").agg(
            *totals
        )
        return merge_close_periods(period_totals, "customer_id", max_gap_days, *totals)

    def process_batch(batch: MicroBatch) -> None:
        if table.exists():
            existing = table.rows_like(batch.rows, "customer_id")
            batch.revise(
                table,
                existing,
                sessionize(existing.unionByName(batch.rows)),
                key_columns,
            )
        else:
            batch.append_to(table, sessionize(batch.rows))

    purchases = sales.dropna(subset=["customer_id", "date"]).selectExpr(
        "customer_id",
        "date AS first_date",
        "date AS last_date",
        "1 AS sales_rows",
        "total_amount",
    )
    return start(PURCHASE_SESSIONS, purchases, output, process_batch, every)

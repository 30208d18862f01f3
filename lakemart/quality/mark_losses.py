"""Use landing times to find the rows missed by incremental loads with a strict high watermark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import money_sum
from lakemart.functions.times import next_daily_run
from lakemart.operators.joins import lookup_join


def _with_daily_watermarks(
    df: DataFrame, watermark_col: str, run_hour: int
) -> DataFrame:
    """Add `run_at` (the first run to see a row) and `mark` (the watermark from earlier runs)."""
    df = df.withColumn("run_at", next_daily_run(F.col("_landed_at"), run_hour))
    # One row per calendar day, so the window and the broadcast don't grow with data volume.
    runs = df.groupBy("run_at").agg(F.max(watermark_col).alias("greatest"))
    preceding_window = Window.orderBy("run_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = runs.select(
        "run_at", F.max("greatest").over(preceding_window).alias("mark")
    )
    return df.join(F.broadcast(watermarks), "run_at")


def find_missed_by_key(sales: DataFrame, run_hour: int) -> DataFrame:
    """Return the rows missed by a daily extract of keys above the watermark, each with a reason."""
    sales_id = F.col("sales_id")
    watermark = F.col("mark")
    missed_df = _with_daily_watermarks(sales, "sales_id", run_hour).where(
        watermark.isNotNull() & (sales_id.isNull() | (sales_id <= watermark))
    )
    first_run = next_daily_run(F.min("_landed_at"), run_hour).alias("first_run")
    reason = (
        F.when(sales_id.isNull(), "null_key")
        .when(F.col("first_run") < F.col("run_at"), "known_key")
        .otherwise("late_key")
    )
    return lookup_join(
        missed_df, sales.groupBy(sales_id).agg(first_run), ["sales_id"], "left"
    ).select(
        sales_id,
        "total_amount",
        F.col("_landed_at").alias("landed_at"),
        "run_at",
        watermark,
        reason.alias("reason"),
    )


def count_missed_by_sync_time(sales: DataFrame, run_hour: int = 0) -> DataFrame:
    """Count the rows loaded and missed by the sync-time filter in each daily fact table refresh."""
    synced_at = F.col("_synced_at")
    watermark = F.col("mark")
    is_loaded = watermark.isNull() | F.coalesce(synced_at > watermark, F.lit(False))
    runs = _with_daily_watermarks(sales, "_synced_at", run_hour).groupBy(
        "run_at", watermark
    )
    return runs.agg(
        F.count_if(is_loaded).alias("rows_loaded"),
        F.count_if(synced_at == watermark).alias("missed_ties"),
        F.count_if(synced_at < watermark).alias("missed_older"),
        F.count_if(~is_loaded & synced_at.isNull()).alias("missed_unstamped"),
        money_sum(F.when(~is_loaded, F.col("total_amount"))).alias("missed_amount"),
    )

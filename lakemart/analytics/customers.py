"""Customer analytics: cohort retention, revenue bridge, RFM scoring and entity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import money_sum
from lakemart.functions.text import normalize_text
from lakemart.functions.times import month_start
from lakemart.operators.components import with_connected_components
from lakemart.operators.joins import lookup_join
from lakemart.operators.ordered import count_below
from lakemart.runtime import checkpoint

NUM_RFM_BUCKETS = 5


def _aggregate_monthly_spend(sales: DataFrame) -> DataFrame:
    """Sum spend per customer and active month, which bounds the size of per-customer windows."""
    return (
        sales.dropna(subset=["customer_id", "date"])
        .groupBy("customer_id", month_start("date").alias("month_start"))
        .agg(money_sum("total_amount").alias("spend"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    cohort_age = (
        F.months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    cohort_activity = (
        _aggregate_monthly_spend(sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age)
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("spend").alias("total_amount"),
        )
    )
    # Every customer is active in their cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_amount",
    )


def build_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down month-over-month revenue change into new, returned, lost, grown, shrunk and flat."""
    month = F.col("month_start")
    spend = F.col("spend")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    monthly_spend = _aggregate_monthly_spend(sales).withColumns(
        {
            "stayed": F.lag(month).over(customer_window) == F.add_months(month, -1),
            "stays": F.lead(month)
            .over(customer_window)
            .eqNullSafe(F.add_months(month, 1)),
            "change": spend - F.lag(spend).over(customer_window),
        }
    )
    is_retained = F.col("stayed")
    change = F.col("change")
    movement_type = (
        F.when(is_retained.isNull(), "new")
        .when(~is_retained, "returned")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("flat")
    )

    def build_movement(period: Column, label: Column, amount: Column) -> Column:
        return F.struct(
            period.alias("month_start"), label.alias("movement"), amount.alias("change")
        )

    current = build_movement(
        month, movement_type, F.when(is_retained, change).otherwise(spend)
    )
    churn = F.when(
        ~F.col("stays"), build_movement(F.add_months(month, 1), F.lit("lost"), -spend)
    )
    return (
        monthly_spend.select(F.inline(F.array(current, churn)))
        .dropna(subset="movement")
        .groupBy("month_start", "movement")
        .agg(
            F.count("*").alias("customers"), money_sum("change").alias("amount_change")
        )
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, distinct purchase days and spend from sales before `as_of`."""
    return (
        sales.where(F.isnotnull("customer_id") & (F.col("date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            F.count_distinct("date").alias("purchase_days"),
            money_sum("total_amount").alias("total_spent"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the exact share of customers ranked lower."""
    metrics = checkpoint(compute_rfm_metrics(sales, as_of))
    num_customers = metrics.count()

    def add_rank(
        df: DataFrame, days_col: str, worst_first: Column, rank_col: str
    ) -> DataFrame:
        # The unpartitioned window is safe: distinct day counts are bounded by the calendar length.
        preceding = Window.orderBy(worst_first).rowsBetween(
            Window.unboundedPreceding, -1
        )
        rank = F.zeroifnull(F.sum("count").over(preceding)).alias(rank_col)
        return df.join(
            F.broadcast(metrics.groupBy(days_col).count().select(days_col, rank)),
            days_col,
        )

    ranked = count_below(metrics, [], F.col("total_spent"), "m")
    ranked = add_rank(ranked, "recency_days", F.desc("recency_days"), "r")
    ranked = add_rank(ranked, "purchase_days", F.asc("purchase_days"), "f")
    scores = [
        F.expr(f"1 + {NUM_RFM_BUCKETS} * {rank_col} div {num_customers}")
        .cast("int")
        .alias(f"{rank_col}_score")
        for rank_col in ("r", "f", "m")
    ]
    return ranked.select(*metrics.columns, *scores)


def find_duplicate_groups(feed: DataFrame) -> DataFrame:
    """Find connected components of customer ids that have ever shared a name and country.

    Each id is linked to the lowest id with the same match key, so n matches yield n edges, not n^2.
    """
    match_keys = ["customer_name", "country"]
    normalized = (
        feed.where(~F.col("_deleted"))
        .select(
            "customer_id", *(normalize_text(name).alias(name) for name in match_keys)
        )
        .dropna()
    )
    min_ids = normalized.groupBy(*match_keys).agg(
        F.min("customer_id").alias("lowest_id")
    )
    edges = lookup_join(normalized, min_ids, match_keys).select(
        "customer_id", "lowest_id"
    )
    return with_connected_components(
        feed.select("customer_id").distinct(), "customer_id", edges
    )

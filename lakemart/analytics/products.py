"""Product analytics: ABC classification, repurchase intervals and distinct buyer estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import money_sum
from lakemart.functions.sketches import distinct_sketch
from lakemart.functions.times import month_start
from lakemart.operators.joins import lookup_join, union_with_source_label
from lakemart.operators.ordered import Ordered, sum_before
from lakemart.sources.tables import Table


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the sales share of those above it."""
    amount = F.col("total_amount")
    preceding_total = F.col("ahead")
    grand_total = F.col("grand_total")
    totals = (
        sales.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(money_sum(amount).alias("total_amount"))
        .where(amount > 0)
    )
    sorted_totals = Ordered.split(
        totals.withColumn("minus", -amount), [], ["minus", "product_id"]
    )
    ranked = sorted_totals.scan(
        better=sum_before(F.lit(1)), ahead=sum_before(amount)
    ).rows
    abc_class = (
        F.when(preceding_total * 100 < grand_total * a_percent, "A")
        .when(preceding_total * 100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "grand_total", sorted_totals.rows.agg(F.sum(amount)).scalar()
    ).select(
        "product_id",
        amount,
        (F.col("better") + 1).alias("place"),
        ((preceding_total + amount).cast("double") / grand_total).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute each product's buyer count, repeat buyer count and days between purchases.

    Each window partition has at most one row per day. The exact median keeps a count per distinct
    interval, so its state is bounded by the calendar length regardless of sales volume.
    """
    purchase_keys = ["product_id", "customer_id", "date"]
    purchase_days = (
        sales.where(F.col("quantity") > 0).select(*purchase_keys).dropna().distinct()
    )
    buyer_window = Window.partitionBy("product_id", "customer_id").orderBy("date")
    purchases = purchase_days.select(
        "product_id",
        F.row_number().over(buyer_window).alias("number"),
        F.datediff("date", F.lag("date").over(buyer_window)).alias("interval"),
    )
    return purchases.groupBy("product_id").agg(
        F.count_if(F.col("number") == 1).alias("buyers"),
        F.count_if(F.col("number") == 2).alias("repeat_buyers"),
        F.count("interval").alias("intervals"),
        F.avg("interval").alias("mean_days"),
        F.median("interval").alias("median_days"),
    )


def store_buyer_sketches(
    sales: DataFrame, products: DataFrame, sketch_table: Table
) -> DataFrame:
    """Store and return one HyperLogLog sketch of distinct buyers per category and month."""
    categories = products.select("product_id", "category").distinct()
    return sketch_table.replace(
        lookup_join(
            sales.dropna(subset=["customer_id", "date"]), categories, ["product_id"]
        )
        .groupBy("category", month_start("date").alias("month_start"))
        .agg(distinct_sketch(F.col("customer_id")).alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate each category's buyers by month, year and all time from the monthly sketches."""
    period_starts = {
        "month": F.col("month_start"),
        "year": F.trunc("month_start", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = {
        grain: sketches.withColumn("period_start", s)
        for grain, s in period_starts.items()
    }
    return (
        union_with_source_label(periods, label="grain")
        .groupBy("category", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))
    )

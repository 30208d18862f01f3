"""Anomaly scores for sales that pass validation but may have a mistyped quantity, amount or date.

Each sale has three log-scale deviations: unit price relative to that day's list price, quantity
above the product's median, and days between the sale date and ingestion. The normal range of each
is estimated from all sales as the median and the central 98% interval.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.changes import build_daily_states, compute_date_splits
from lakemart.operators.joins import lookup_join
from lakemart.operators.periods import point_in_time_join
from lakemart.runtime import checkpoint, create_small_df
from lakemart.sources.tables import Table
from lakemart.star import SALE_COLUMNS

SCORED_COLUMNS = ("total_amount", "quantity", "date")
_NORMAL_RANGE_QUANTILES = (0.01, 0.5, 0.99)
# Even in low-variance data, a deviation below a factor of two doesn't indicate a data entry error.
_MIN_SPREAD = math.log(2)
_MODEL_SCHEMA = "column_name string, low double, median double, high double"


def score_sales(
    sales: DataFrame,
    product_feed: DataFrame,
    model_table: Table,
    review_threshold: float = 1.5,
) -> DataFrame:
    """Return each sale with `anomaly_score`, `needs_review` and the `suspect_column` to inspect.

    A score of 1 is at the boundary of the normal range and 2 is twice as far from the median. Nulls
    score 0, as the data quality checks report them. The normal ranges are saved to `model_table`.
    """
    deviations = checkpoint(_compute_deviations(sales, product_feed))
    percentiles = deviations.agg(
        *(_percentiles(F.col(f"{name}_off")) for name in SCORED_COLUMNS)
    ).first()
    ranges = {
        name: bounds or [0.0, 0.0, 0.0]
        for name, bounds in zip(SCORED_COLUMNS, percentiles)
    }
    model_table.replace(
        create_small_df(
            model_table.spark,
            [(name, *bounds) for name, bounds in ranges.items()],
            _MODEL_SCHEMA,
        )
    )

    scores = {
        name: _score(F.col(f"{name}_off"), *bounds) for name, bounds in ranges.items()
    }
    top_anomaly = F.greatest(
        *(
            F.struct(scores[name].alias("score"), F.lit(name).alias("name"))
            for name in SCORED_COLUMNS
        )
    )
    needs_review = top_anomaly["score"] > review_threshold
    return deviations.select(
        *SALE_COLUMNS,
        F.col("_landed_at").alias("landed_at"),
        "list_price",
        top_anomaly["score"].alias("anomaly_score"),
        needs_review.alias("needs_review"),
        F.when(needs_review, top_anomaly["name"]).alias("suspect_column"),
    )


def _compute_deviations(sales: DataFrame, product_feed: DataFrame) -> DataFrame:
    quantity = F.col("quantity").cast("double")
    amount = F.col("total_amount").cast("double")
    log_quantity = F.log(F.abs(quantity))
    # Treat zero or negative unit prices as a tenth of a cent so the logarithm is defined.
    unit_price = F.try_divide(amount, quantity)
    log_price = F.log(F.when(unit_price <= 0, 0.001).otherwise(unit_price))
    product_medians = sales.groupBy("product_id").agg(
        F.median(_quantize(log_quantity)).alias("usual_quantity"),
        F.median(_quantize(log_price)).alias("usual_price"),
    )
    prices = build_daily_states(product_feed, "product_id", ["price"])
    priced_sales = point_in_time_join(
        sales, prices, "product_id", "date", compute_date_splits([product_feed])
    )
    expected_log_price = F.coalesce(F.log(F.col("state.price")), F.col("usual_price"))
    delay_days = F.datediff("_landed_at", "date")
    return lookup_join(priced_sales, product_medians, ["product_id"], "left").select(
        *SALE_COLUMNS,
        "_landed_at",
        F.col("state.price").alias("list_price"),
        (log_price - expected_log_price).alias("total_amount_off"),
        # Bulk products also sell as single units. An understated quantity shows in the unit price.
        F.greatest(log_quantity - F.col("usual_quantity"), F.lit(0.0)).alias(
            "quantity_off"
        ),
        (F.signum(delay_days) * F.log1p(F.abs(delay_days))).alias("date_off"),
    )


def _quantize(log_value: Column) -> Column:
    """Round to two decimals to save memory, as exact percentiles keep a count per distinct value."""
    return F.rint(log_value * 100) / 100


def _percentiles(deviation: Column) -> Column:
    return F.percentile(_quantize(deviation), list(_NORMAL_RANGE_QUANTILES))


def _score(deviation: Column, low: float, median: float, high: float) -> Column:
    upper_score = (deviation - median) / max(high - median, _MIN_SPREAD)
    lower_score = (median - deviation) / max(median - low, _MIN_SPREAD)
    return F.greatest(upper_score, lower_score, F.lit(0.0))

"""Point-in-time reports that reconstruct historical state from the change feeds."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import integer_sum
from lakemart.functions.times import month_start
from lakemart.operators.changes import (
    get_latest_changes_per_period,
    build_daily_states,
    compute_date_splits,
)
from lakemart.operators.ordered import Ordered, last_before, next_row, sum_before
from lakemart.operators.periods import point_in_time_join
from lakemart.star import (
    CUSTOMER,
    PRODUCT,
    RAW_SALES,
    SALE_COLUMNS,
    SALESPERSON,
    Tables,
)

_POINT_IN_TIME_ATTRIBUTES = {
    CUSTOMER: ("country",),
    PRODUCT: ("category", "price"),
    SALESPERSON: ("region",),
}


def enrich_sales_point_in_time(raw: Tables) -> DataFrame:
    """Enrich each sale with country, category, list price and region as of the end of its day."""
    feeds = {dimension: raw[dimension.feed] for dimension in _POINT_IN_TIME_ATTRIBUTES}
    date_splits = compute_date_splits(feeds.values())
    sales = raw[RAW_SALES].select(*SALE_COLUMNS)
    for dimension, attributes in _POINT_IN_TIME_ATTRIBUTES.items():
        # Flatten the state struct to reduce shuffle size in the subsequent joins.
        states = build_daily_states(feeds[dimension], dimension.key, attributes).dropna(
            subset="state"
        )
        states = states.select("*", "state.*", F.lit(1).alias(dimension.name)).drop(
            "state"
        )
        sales = point_in_time_join(sales, states, dimension.key, "date", date_splits)
    return sales.select(
        *SALE_COLUMNS,
        "country",
        "category",
        F.col("price").alias("list_price"),
        "region",
        sum(F.isnotnull(d.name).cast("int") for d in feeds).alias("states_found"),
    )


def count_customers_per_country(
    feed: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers per country at each month end, along with that month's gains and losses.

    The total is a running sum of gains minus losses, which avoids generating per-customer rows for
    months with no changes.
    """
    month = F.greatest(month_start("_landed_at"), F.add_months(F.lit(first_month), -1))
    changes = feed.select(
        "customer_id", "country", "change_id", "_landed_at", "_deleted"
    )
    # The struct distinguishes a customer with a null country from a deleted or nonexistent one.
    location = F.when(~F.col("_deleted"), F.struct("country"))
    prev_location = F.lag(location).over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    movements = (
        get_latest_changes_per_period(
            changes.where(month <= last_month), "customer_id", month
        )
        .select("period", location.alias("now"), prev_location.alias("before"))
        .where(~F.col("now").eqNullSafe(F.col("before")))
        .unpivot("period", ["now", "before"], "side", "place")
        .dropna(subset="place")
        .groupBy("period", "place.country")
        .agg(
            F.count_if(F.col("side") == "now").alias("gained"),
            F.count_if(F.col("side") == "before").alias("lost"),
        )
    )
    remaining_months = F.sequence(
        "period", F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )
    gained = F.col("gained")
    lost = F.col("lost")
    is_same_month = F.col("period") == F.col("month_start")
    return (
        movements.withColumn("month_start", F.explode(remaining_months))
        .groupBy("month_start", "country")
        .agg(
            F.sum(gained - lost).alias("customers"),
            integer_sum(F.when(is_same_month, gained)).alias("gained"),
            integer_sum(F.when(is_same_month, lost)).alias("lost"),
        )
        .where((F.col("month_start") >= first_month) & (F.col("customers") + lost > 0))
    )


def build_price_periods(feed: DataFrame) -> DataFrame:
    """Merge each product's consecutive same-price changes into validity periods with end reasons."""
    state = F.struct("_deleted", "price")
    changes = feed.select(
        "product_id", "change_id", "_deleted", "price", "_synced_at"
    ).distinct()
    next_change = F.col("following")
    is_run_start = ~F.col("previous").eqNullSafe(state)
    is_run_end = ~next_change.dropFields("_synced_at").eqNullSafe(state)
    start_marker = F.when(is_run_start, F.struct("change_id", "_synced_at", "position"))
    run_ends = (
        Ordered.measured(changes, ["product_id"], ["change_id"])
        .scan(
            position=sum_before(F.lit(1)),
            previous=last_before(state),
            following=next_row("_deleted", "price", "_synced_at"),
        )
        .scan(earlier_opening=last_before(start_marker))
        .where(is_run_end & ~F.col("_deleted"))
        .scan(previous_run=last_before(F.struct("price")))
    )
    run_start = F.coalesce(start_marker, "earlier_opening")
    end_reason = F.when(next_change["_deleted"], "delete").when(
        next_change.isNotNull(), "reprice"
    )
    return run_ends.rows.select(
        "product_id",
        run_start["change_id"].alias("first_change_id"),
        "price",
        (F.col("position") - run_start["position"] + 1).alias("changes"),
        run_start["_synced_at"].alias("valid_from"),
        next_change["_synced_at"].alias("valid_to"),
        end_reason.alias("ended_by"),
        F.col("previous_run.price").alias("previous_price"),
    )

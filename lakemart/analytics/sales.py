"""Sales totals by currency, region, category, salesperson and day.

As in the marts, joins drop sales with unmatched keys and fan out on duplicate dimension keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import to_money, money_sum, weighted_sum, integer_sum
from lakemart.functions.text import lower_trim
from lakemart.functions.times import month_start
from lakemart.operators.joins import lookup_join, weighted_star_join
from lakemart.operators.ordered import count_below
from lakemart.runtime import checkpoint
from lakemart.star import CUSTOMER, PRODUCT, RAW_SALES, SALESPERSON, Tables

# 52 weeks, so year-over-year comparisons fall on the same weekday.
PRIOR_YEAR_OFFSET_DAYS = 364


def aggregate_by_currency(
    sales: DataFrame, customers: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the currency of the customer's country (null if unmatched)."""
    country = lower_trim("country").alias("country")
    currency_lookup = currencies.groupBy(country, "currency_code").agg(
        F.count("*").alias("listings")
    )
    customer_currencies = (
        lookup_join(
            customers.select("customer_id", country),
            currency_lookup,
            ["country"],
            "left",
        )
        .groupBy("customer_id", "currency_code")
        .agg(F.sum(F.coalesce("listings", F.lit(1))).alias("weight"))
    )
    monthly_sales = sales.groupBy(
        "customer_id", month_start("date").alias("month_start")
    ).agg(F.count("*").alias("sales_rows"), F.sum("total_amount").alias("total_amount"))
    return (
        lookup_join(monthly_sales, customer_currencies, ["customer_id"])
        .groupBy("month_start", "currency_code")
        .agg(
            weighted_sum("sales_rows").alias("sales_rows"),
            F.count("*").alias("customers"),
            to_money(weighted_sum("total_amount")).alias("total_amount"),
        )
    )


def cube(raw: Tables) -> DataFrame:
    """Aggregate sales for every grouping set of year, region, category and country.

    `rolled_up` is a bitmask of the rolled-up columns, from 8 for year down to 1 for country. Sales
    are pre-aggregated at the finest grain to avoid expanding every raw row 16 times.
    """
    attributes = {SALESPERSON: "region", PRODUCT: "category", CUSTOMER: "country"}
    dimensions = {
        d.key: raw[d.raw_table].select(d.key, name) for d, name in attributes.items()
    }
    group_cols = ["year", *attributes.values()]
    base_totals = (
        weighted_star_join(
            raw[RAW_SALES].withColumn("year", F.year("date")), dimensions
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("sales_rows"),
            weighted_sum("quantity").alias("total_quantity"),
            weighted_sum("total_amount").alias("total_amount"),
        )
    )
    totals = base_totals.cube(*group_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("sales_rows").alias("sales_rows"),
        integer_sum("total_quantity").alias("total_quantity"),
        money_sum("total_amount").alias("total_amount"),
    )
    return totals.select("rolled_up", *base_totals.columns)


def get_top_products(
    sales: DataFrame, salespeople: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by sales per region and month, breaking ties by lowest id."""
    regions = {"salesperson_id": salespeople.select("salesperson_id", "region")}
    totals = (
        weighted_star_join(sales.dropna(subset=["product_id", "date"]), regions)
        .groupBy("region", month_start("date").alias("month_start"), "product_id")
        .agg(
            to_money(weighted_sum("total_amount")).alias("total_amount"),
            F.zeroifnull(weighted_sum("quantity")).alias("total_quantity"),
        )
    )
    # Spark applies the window group limit in each task first, so only top-N candidates are shuffled.
    rank_window = Window.partitionBy("region", "month_start").orderBy(
        F.desc("total_amount"), "product_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return totals.select(
        "region", "month_start", rank, "product_id", "total_amount", "total_quantity"
    ).where(F.col("place") <= top_n)


def build_leaderboard(sales: DataFrame) -> DataFrame:
    """Compute each salesperson's monthly sales, customers, rank, month-over-month change and YTD."""
    month = F.col("month_start")
    amount = F.col("total_amount")
    totals = (
        sales.dropna(subset=["salesperson_id", "date"])
        .groupBy("salesperson_id", month_start("date").alias("month_start"))
        .agg(
            money_sum(amount).alias("total_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    salesperson_window = Window.partitionBy("salesperson_id").orderBy(month)
    ytd_window = Window.partitionBy("salesperson_id", F.year(month)).orderBy(month)
    is_consecutive = F.lag(month).over(salesperson_window) == F.add_months(month, -1)
    prev_month_amount = F.when(
        is_consecutive, F.lag(amount).over(salesperson_window)
    ).otherwise(0)
    return count_below(checkpoint(totals), ["month_start"], -amount, "ahead").select(
        *totals.columns,
        (F.col("ahead") + 1).cast("int").alias("place"),
        to_money(amount - prev_month_amount).alias("month_change"),
        to_money(F.sum(amount).over(ytd_window)).alias("year_to_date"),
    )


def compute_daily_trend(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute gap-filled daily sales per category, with rolling sums and the prior-year amount."""
    categories = products.select("product_id", "category")
    category_sales = weighted_star_join(
        sales.dropna(subset="date"), {"product_id": categories}
    ).select("category", "date", F.expr("total_amount * weight AS amount"))
    # The date array and the windows below are bounded by the calendar length, not by sales volume.
    calendar_days = calendar.agg(F.collect_set("date")).scalar()
    date_spine = (
        categories.select("category")
        .distinct()
        .withColumn("days", calendar_days)
        .select(
            "category", F.explode("days").alias("date"), F.lit(True).alias("wanted")
        )
    )
    daily_totals = (
        category_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category", "date")
        .agg(
            money_sum("amount").alias("day_amount"), F.bool_or("wanted").alias("wanted")
        )
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date("date"))

    def sum_lookback(max_lag: int, min_lag: int) -> Column:
        return to_money(
            F.sum("day_amount").over(category_window.rangeBetween(-max_lag, -min_lag))
        )

    trend_cols = {
        "amount_7d": sum_lookback(6, 0),
        "amount_28d": sum_lookback(27, 0),
        "amount_year_before": sum_lookback(
            PRIOR_YEAR_OFFSET_DAYS, PRIOR_YEAR_OFFSET_DAYS
        ),
    }
    return daily_totals.withColumns(trend_cols).where("wanted").drop("wanted")

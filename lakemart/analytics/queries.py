"""Named analytics queries that run against a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics import customers, products, sales, timelines
from lakemart.plans.replay import LAST_CLOSE
from lakemart.runtime import new_scratch_path
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import Table
from lakemart.star import (
    CALENDAR,
    CURRENCY_LOOKUP,
    CUSTOMER,
    PRODUCT,
    RAW_SALES,
    SALESPERSON,
)

REPORT_MONTH_RANGE = (date(2023, 1, 1), date(2024, 12, 1))


def sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by the currency of the customer's country, unconverted.

    Country matching ignores case and surrounding spaces. Sales in countries missing from the lookup
    are reported under a null currency.
    """
    raw = RawTables(spark, data_dir)
    return sales.aggregate_by_currency(
        raw[RAW_SALES], raw[CUSTOMER.raw_table], raw[CURRENCY_LOOKUP]
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals and subtotals by year, region, category and country.

    Dashboards can read any of the 16 grouping sets without scanning the fact table. `rolled_up`
    distinguishes a rolled-up column from a null value in the data.
    """
    return sales.cube(RawTables(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products of each region and month.

    Products are ranked by sales amount, net of returns, within the salesperson's region. Ties are
    broken by lowest product id.
    """
    raw = RawTables(spark, data_dir)
    return sales.get_top_products(raw[RAW_SALES], raw[SALESPERSON.raw_table])


def salesperson_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rank and sales metrics for each salesperson.

    Salespeople are ranked by sales amount, and ties share a rank. Also includes the distinct
    customer count, month-over-month change and year-to-date total.
    """
    return sales.build_leaderboard(RawTables(spark, data_dir)[RAW_SALES])


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-filled daily sales time series per category.

    Each calendar day has its sales amount, rolling 7-day and 28-day sums, and the amount on the
    same weekday of the prior year.
    """
    raw = RawTables(spark, data_dir)
    return sales.compute_daily_trend(
        raw[RAW_SALES], raw[PRODUCT.raw_table], raw[CALENDAR.raw_table]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer retention by monthly acquisition cohort.

    Customers are grouped by the month of their first purchase. Reports each cohort's retention rate
    and sales amount from that month onward.
    """
    return customers.cohort_retention(RawTables(spark, data_dir)[RAW_SALES])


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change by customer movement type.

    Customers are classified as new, returned, lost, grown, shrunk or flat relative to the previous
    month. Each month's rows sum to its total revenue change.
    """
    return customers.build_revenue_bridge(RawTables(spark, data_dir)[RAW_SALES])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's recency, frequency and spend scores at the last close.

    Scores range from 1 to 5 based on the exact share of customers ranked lower, so equal values get
    equal scores.
    """
    return customers.compute_rfm_scores(
        RawTables(spark, data_dir)[RAW_SALES], LAST_CLOSE.date()
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer id mapped to its duplicate group.

    Ids match if they ever had the same name and country, ignoring case and whitespace. Matches are
    transitive, and each group is identified by its lowest id.
    """
    return customers.find_duplicate_groups(RawTables(spark, data_dir)[CUSTOMER.feed])


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by sales and classified as A, B or C.

    Class A covers the first 80% of sales and class B the next 15%. Products with zero or negative
    total sales are excluded.
    """
    return products.assign_abc_classes(RawTables(spark, data_dir)[RAW_SALES])


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat buyer counts and days between purchases for each product.

    An interval is the gap between a customer's consecutive purchase dates for a product, excluding
    returns. Mean and median are exact.
    """
    return products.repurchase_intervals(RawTables(spark, data_dir)[RAW_SALES])


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated buyers per category by month, year and all time, from stored sketches.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch is stored
    per category and month, so longer periods roll up without rescanning the sales.
    """
    raw = RawTables(spark, data_dir)
    table = Table(spark, new_scratch_path(spark, "buyer-sketches"))
    sketches = products.store_buyer_sketches(
        raw[RAW_SALES], raw[PRODUCT.raw_table], table
    )
    return products.estimate_distinct_buyers(sketches)


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales enriched with dimension attributes as of the sale date.

    The dimensions hold only the current country, category, price and region, so historical values
    are read from the change feeds. No sale is dropped or duplicated.
    """
    return timelines.enrich_sales_point_in_time(RawTables(spark, data_dir))


def customers_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end customer counts per country for the last two years.

    Each count is the previous month's count plus customers gained minus customers lost. A customer
    who moves counts as lost in one country and gained in another.
    """
    feed = RawTables(spark, data_dir)[CUSTOMER.feed]
    return timelines.count_customers_per_country(feed, *REPORT_MONTH_RANGE)


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of each product's list price.

    Consecutive changes with the same price are merged. A period ends on a price change or a delete.
    """
    return timelines.build_price_periods(RawTables(spark, data_dir)[PRODUCT.feed])

"""Queries that train and apply the models on a folder of raw tables.

Predictive models are trained up to a cutoff date, with later data held out for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics.customers import compute_rfm_metrics
from lakemart.learning import demand
from lakemart.learning.anomalies import score_sales
from lakemart.learning.churn import score_churn
from lakemart.learning.matching import match_customers
from lakemart.learning.segments import segment_customers
from lakemart.plans.replay import LAST_CLOSE, PREVIOUS_CLOSE
from lakemart.runtime import new_scratch_path
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import Table
from lakemart.star import CUSTOMER, PRODUCT, RAW_SALES

FIRST_FORECAST_WEEK = date(2024, 12, 2)


def _create_scratch_table(spark: SparkSession, purpose: str) -> Table:
    return Table(spark, new_scratch_path(spark, purpose))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments using RFM metrics as of the last close.

    Segments come from k-means on scaled logarithms of recency, frequency and spend. The scaling
    parameters and centroids are saved.
    """
    rfm_metrics = compute_rfm_metrics(
        RawTables(spark, data_dir)[RAW_SALES], LAST_CLOSE.date()
    )
    return segment_customers(rfm_metrics, _create_scratch_table(spark, "segment-model"))


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability for the last quarter, as of the previous close.

    A logistic regression is trained on the quarter before that close and saved. `churned` holds the
    actual outcome (no purchase in the quarter), so the scores can be evaluated.
    """
    sales = RawTables(spark, data_dir)[RAW_SALES]
    model_table = _create_scratch_table(spark, "churn-model")
    return score_churn(
        sales, PREVIOUS_CLOSE.date(), LAST_CLOSE - PREVIOUS_CLOSE, model_table
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last four full weeks of the year.

    The forecast is a weighted mean of earlier weeks, scaled to recent total demand. The forecast
    weeks are held out from training.
    """
    sales = RawTables(spark, data_dir)[RAW_SALES]
    return demand.forecast_demand(
        sales, FIRST_FORECAST_WEEK, _create_scratch_table(spark, "forecast")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from the prices paid.

    The elasticity is the slope of log quantity on log unit price. Products with fewer than 30
    sales, a constant quantity or a near-constant price are excluded.
    """
    return demand.estimate_price_elasticity(RawTables(spark, data_dir)[RAW_SALES])


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw sale for likely data entry errors.

    Unit price, quantity and ingestion delay are compared with their normal ranges. `needs_review`
    flags outliers, and `suspect_column` names the column to inspect.
    """
    raw = RawTables(spark, data_dir)
    return score_sales(
        raw[RAW_SALES], raw[PRODUCT.feed], _create_scratch_table(spark, "anomaly-model")
    )


def customer_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that refer to the same customer and assign each cluster a canonical name.

    Candidate pairs come from similar names, and an unsupervised model scores them on country and
    purchase history. Grouping by `canonical_name` keeps a customer's duplicates together in marts.
    """
    raw = RawTables(spark, data_dir)
    model_table = _create_scratch_table(spark, "matching-model")
    return match_customers(
        raw[CUSTOMER.raw_table], raw[CUSTOMER.feed], raw[RAW_SALES], model_table
    )

"""Churn prediction: the probability that a customer makes no purchase in the next period."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.runtime import checkpoint, create_small_df
from lakemart.sources.tables import Table

_INTERCEPT = "intercept"
# Rounding masks floating-point noise in the coefficients caused by distributed summation order.
_ROUND_DIGITS = 8


def score_churn(
    sales: DataFrame, cutoff: date, period: timedelta, model_table: Table
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer seen before `cutoff`.

    A logistic regression is trained on the period just before the cutoff, with features as of its
    start, so later rows can't leak into the scores. The coefficients are saved to `model_table`.
    """
    training_sales = sales.where(F.col("date") < cutoff)
    weights = _fit(
        checkpoint(_build_labelled_customers(training_sales, cutoff - period, period))
    )
    model_table.replace(
        create_small_df(
            model_table.spark, weights.items(), "feature string, weight double"
        )
    )

    features = {_INTERCEPT: F.lit(1.0), **_build_features()}
    log_odds = sum(features[name] * weight for name, weight in weights.items())
    probability = F.round(1 / (1 + F.exp(-log_odds)), _ROUND_DIGITS)
    return _build_labelled_customers(sales, cutoff, period).select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def _build_labelled_customers(
    sales: DataFrame, cutoff: date, period: timedelta
) -> DataFrame:
    """Aggregate each customer's activity before `cutoff` and label churn in the next period."""
    sale_date = F.col("date")
    purchase_dates = (
        sales.where(sale_date < cutoff + period)
        .select("customer_id", sale_date)
        .dropna()
        .distinct()
    )
    days_before_cutoff = F.when(
        sale_date < cutoff, F.datediff(F.lit(cutoff), sale_date)
    )
    customers = purchase_dates.groupBy("customer_id").agg(
        F.min(days_before_cutoff).alias("recency_days"),
        F.max(days_before_cutoff).alias("tenure_days"),
        F.count(days_before_cutoff).alias("purchase_days"),
        F.count_if(days_before_cutoff <= period.days).alias("recent_days"),
        F.bool_and(sale_date < cutoff).alias("churned"),
    )
    return customers.dropna(subset="recency_days")


def _build_features() -> dict[str, Column]:
    # Add 30 days to the active span so that a single purchase yields a low purchase rate.
    purchase_rate = F.col("purchase_days") / (
        F.col("tenure_days") - F.col("recency_days") + 30
    )
    activity_columns = ("recency_days", "tenure_days", "purchase_days", "recent_days")
    return {
        **{f"log_{name}": F.log1p(name) for name in activity_columns},
        "log_missed_purchases": F.log1p(purchase_rate * F.col("recency_days")),
    }


def _fit(training_data: DataFrame) -> dict[str, float]:
    num_churned, num_retained = training_data.agg(
        F.count_if("churned"), F.count_if(~F.col("churned"))
    ).first()
    if not (num_churned and num_retained):
        # Fall back to an intercept-only model, as fitting requires both classes.
        return {_INTERCEPT: math.log((num_churned + 1) / (num_retained + 1))}
    features = _build_features()
    model = GeneralizedLinearRegression(family="binomial", regParam=0.001).fit(
        training_data.select(
            F.col("churned").cast("double").alias("label"),
            array_to_vector(F.array(*features.values())).alias("features"),
        )
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }

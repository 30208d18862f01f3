"""Weekly demand forecasting and price elasticity estimation per product."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import integer_sum
from lakemart.runtime import checkpoint
from lakemart.sources.tables import Table

# Candidate half-lives for exponential smoothing, in weeks.
HALF_LIVES = (1, 2, 4, 8, 16, 32)
# Total demand across products has little noise, so it can use a short half-life.
TOTAL_HALF_LIFE = 2
# Rounding masks floating-point noise caused by distributed summation order.
_ROUND_DIGITS = 6


def forecast_demand(
    sales: DataFrame, first_week: date, table: Table, horizon_weeks: int = 4
) -> DataFrame:
    """Save and return each product's weekly forecasts and actuals, starting at `first_week`.

    The forecast is an exponentially weighted mean of weekly demand since the product's first sale.
    The half-life is selected by backtesting on the weeks just before `first_week`. Smoothing lags
    trend and seasonality, so the forecasts are scaled to sum to recent total demand.
    """
    week = F.floor(F.datediff("date", F.lit(first_week)) / 7)
    weekly_demand = checkpoint(
        sales.where(
            F.isnotnull("product_id") & (F.col("quantity") > 0) & (week < horizon_weeks)
        )
        .groupBy("product_id", week.alias("week"))
        .agg(F.sum("quantity").alias("demand"))
    )
    half_life, scale = _fit(weekly_demand, horizon_weeks)
    product_forecasts = weekly_demand.groupBy("product_id").agg(
        F.round(_smoothed_level(half_life, origin=0) * scale, _ROUND_DIGITS).alias(
            "forecast_quantity"
        ),
        F.array(*map(_sum_week_demand, range(horizon_weeks))).alias("actuals"),
    )
    weekly_forecasts = product_forecasts.dropna(subset="forecast_quantity").select(
        "*", F.posexplode("actuals").alias("week", "actual_quantity")
    )
    week_start = F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start")
    return table.replace(
        weekly_forecasts.select(
            "product_id", week_start, "actual_quantity", "forecast_quantity"
        )
    )


def _sum_week_demand(week: int) -> Column:
    return integer_sum(F.when(F.col("week") == week, F.col("demand")))


def _smoothed_level(half_life: int, origin: int) -> Column:
    """Aggregate demand before `origin` into an exponentially weighted mean, or null if none exists.

    Weeks without sales have no row, so the total weight is computed as a geometric series sum.
    """
    decay = 0.5 ** (1 / half_life)
    age_weeks = F.when(F.col("week") < origin, origin - 1 - F.col("week"))
    total_weight = (1 - decay ** (F.max(age_weeks) + 1)) / (1 - decay)
    return F.sum(F.col("demand") * decay**age_weeks) / total_weight


def _fit(weekly_demand: DataFrame, horizon_weeks: int) -> tuple[int, float]:
    """Return the half-life with the lowest backtest error and the scale factor for its levels."""

    def backtest(half_life: int) -> Column:
        forecast = _smoothed_level(half_life, origin=-horizon_weeks)
        error = sum(
            F.abs(forecast - _sum_week_demand(week))
            for week in range(-horizon_weeks, 0)
        )
        # Cast to decimal so the totals don't depend on summation order.
        metrics = [
            metric.cast(f"decimal(28,{_ROUND_DIGITS})")
            for metric in (error, _smoothed_level(half_life, 0))
        ]
        return F.struct(F.lit(half_life), *metrics)

    backtests = weekly_demand.groupBy("product_id").agg(
        F.array(*map(backtest, HALF_LIVES)).alias("trials")
    )
    results = (
        backtests.select(F.inline("trials").alias("half_life", "error", "level"))
        .groupBy("half_life")
        .agg(F.zeroifnull(F.sum("error")).alias("error"), F.sum("level").alias("total"))
        .collect()
    )
    totals = {result.half_life: result.total for result in results}
    candidates = [
        (result.error, result.half_life) for result in results if result.total
    ]
    if not candidates:
        return TOTAL_HALF_LIFE, 1.0
    _, half_life = min(candidates)
    return half_life, float(totals[TOTAL_HALF_LIFE] / totals[half_life])


def estimate_price_elasticity(
    sales: DataFrame, min_rows: int = 30, min_stddev: float = 0.01
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log unit price for each product.

    A product needs at least `min_rows` sales, two distinct quantities, and a log price standard
    deviation above `min_stddev`. The fit is a single aggregation of moments and collects no rows.
    """
    quantity = F.col("quantity")
    amount = F.col("total_amount")
    observations = sales.where(
        F.isnotnull("product_id") & (quantity > 0) & (amount > 0)
    ).select(
        "product_id",
        F.log(amount.cast("double") / quantity).alias("x"),
        F.log(quantity).alias("y"),
    )
    regressions = observations.groupBy("product_id").agg(
        F.count("*").alias("sales_rows"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r_squared"),
        ((F.min("y") < F.max("y")) & (F.stddev_pop("x") > min_stddev)).alias("varies"),
    )
    return regressions.where(F.col("varies") & (F.col("sales_rows") >= min_rows)).drop(
        "varies"
    )

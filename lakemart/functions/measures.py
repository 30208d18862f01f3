"""Exact sums of monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return to_money(F.sum(amount))


def integer_sum(col: Column | str) -> Column:
    """Sum integers, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def weighted_sum(measure: str) -> Column:
    """Sum a measure weighted by the `weight` column, returning null if there are no values."""
    return F.sum(F.col(measure) * F.col("weight"))

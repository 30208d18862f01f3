"""Date period operators: point-in-time joins and gap-based merging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def point_in_time_join(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    date_splits: Sequence[date] = (),
) -> DataFrame:
    """Left-join each row on `key` to the period that was valid on the row's date.

    A period runs from `valid_from` (inclusive) to `valid_until` (exclusive, or open-ended if null),
    and a key's periods must not overlap. `date_splits` defines date buckets that are added to the
    join key, so a row is compared only with periods in its bucket. It doesn't affect the result.
    """

    def get_bucket(date_expr: Column) -> Column:
        return sum(
            ((date_expr >= split).cast("int") for split in date_splits), F.lit(0)
        )

    first_day = F.col("valid_from")
    last_day = F.coalesce(F.date_sub("valid_until", 1), F.lit(date.max))
    periods = periods.withColumnRenamed(key, "_key").withColumn(
        "_era", F.explode(F.sequence(get_bucket(first_day), get_bucket(last_day)))
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (get_bucket(F.col(date_col)) == F.col("_era"))
        & F.col(date_col).between(first_day, last_day)
    )
    return df.join(periods, join_condition, "left").drop(
        "_key", "_era", "valid_from", "valid_until"
    )


def merge_close_periods(
    periods: DataFrame, key: str, max_gap_days: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's periods (`first_date` to `last_date`) that are at most `max_gap_days` apart.

    Pre-aggregate the input by key and day, so the number of days bounds each window partition.
    """
    window = Window.partitionBy(key).orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return (
        periods.withColumn(
            "_breaks", F.datediff("first_date", prev_max_end) > max_gap_days
        )
        .withColumn("_spell", F.count_if("_breaks").over(window))
        .groupBy(key, "_spell")
        .agg(*date_bounds, *agg_exprs)
        .drop("_spell")
    )

"""Data profiling with mergeable sketches: the data is scanned once and only sketches are shuffled.

Sketches are merged in two stages, first within each task group and then across groups, so that no
single task has to merge a sketch from every task of a large scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.functions.columns import column, quoted
from lakemart.functions.measures import integer_sum
from lakemart.functions.sketches import (
    distinct_sketch,
    quantile_sketch,
    quantiles,
    sketch_hash,
)
from lakemart.functions.times import micros_between, month_start
from lakemart.operators.marks import get_incremental_key

TASKS_PER_MERGE = 500
# The frequent-items sketch has a count error below 3.5 / _TRACKED_KEYS of the total row count.
_TRACKED_KEYS = 10_000


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's row count, null count, max length and approximate distinct count."""
    input_cols = []
    partial_aggs = [F.count("*").alias("rows")]
    profiles = []
    for index, field in enumerate(rows.schema):
        hash_col, length_col, non_null_col = (
            f"{metric}_{index}" for metric in ("hash", "length", "filled")
        )
        value = column(field.name)
        text = value if isinstance(field.dataType, StringType) else F.lit(None)
        # Compute hashes and lengths in a separate projection so that they benefit from codegen.
        input_cols += [
            sketch_hash(value).alias(hash_col),
            F.length(text).alias(length_col),
        ]
        partial_aggs += [
            distinct_sketch(F.col(hash_col)).alias(hash_col),
            F.max(length_col).alias(length_col),
            F.count(hash_col).alias(non_null_col),
        ]
        profile = F.struct(
            F.lit(field.name).alias("column_name"),
            integer_sum("rows").alias("row_count"),
            integer_sum(F.col("rows") - F.col(non_null_col)).alias("null_count"),
            F.max(length_col).alias("max_chars"),
            F.hll_sketch_estimate(F.hll_union_agg(hash_col)).alias("approx_distinct"),
        )
        profiles.append(profile)
    partial_stats = _group_by_task_group(rows.select(input_cols)).agg(*partial_aggs)
    return partial_stats.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def compute_landing_lag(
    rows: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate percentiles of the lag from sync time to landing time, per landing month."""
    lag = micros_between(F.col("_synced_at"), F.col("_landed_at"))
    with_month = rows.withColumn("month_start", month_start("_landed_at"))
    probabilities = {permille: permille / 1000 for permille in permilles}
    lag_quantiles = _compute_quantiles(with_month, lag, probabilities, "month_start")
    return lag_quantiles.toDF("month_start", "permille", "sales_rows", "lag_micros")


def compute_key_splits(rows: DataFrame, num_ranges: int = 32) -> DataFrame:
    """Return the keys that split a table into similarly sized ranges, or none if it has no key."""
    key = column(get_incremental_key(rows)).cast("bigint")
    probabilities = {split: split / num_ranges for split in range(1, num_ranges)}
    return _compute_quantiles(rows, key, probabilities).toDF(
        "split_no", "key_rows", "upper_key"
    )


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least `share` of the rows in any of `columns`.

    The columns must have the same type. The threshold is 25% below `share`, so that an
    underestimated count does not hide a hot key.
    """
    threshold = 0.75 * share
    max_candidates = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_KEYS, 20 * max_candidates)
    sketches = [
        F.expr(f"approx_top_k_accumulate({quoted(name)}, {max_tracked})")
        for name in columns
    ]
    sketches_by_column = F.map_from_arrays(F.lit(list(columns)), F.array(*sketches))
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_candidates})"
    )
    return (
        _group_by_task_group(rows)
        .agg(F.count("*").alias("rows"), sketches_by_column.alias("sketches"))
        .select("rows", F.explode("sketches").alias("column_name", "sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select(
            "rows", "column_name", F.inline("top").alias("key_value", "approx_rows")
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("rows") * threshold)
        )
        .drop("rows")
    )


def _group_by_task_group(rows: DataFrame, *keys: str) -> GroupedData:
    task_group = F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    return rows.withColumn("_task_group", task_group).groupBy("_task_group", *keys)


def _compute_quantiles(
    rows: DataFrame, value: Column, probabilities: dict[int, float], *keys: str
) -> DataFrame:
    """Return the label, value count and quantile per probability and group, ignoring nulls."""
    values = rows.select(*keys, value.alias("value")).dropna(subset="value")
    merged_sketches = (
        _group_by_task_group(values, *keys)
        .agg(
            F.count("*").alias("count"), quantile_sketch(F.col("value")).alias("sketch")
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )
    quantile_entries = F.explode(
        F.when(F.col("count") > 0, quantiles(F.col("sketch"), probabilities))
    )
    quantiles_df = merged_sketches.select("*", quantile_entries.alias("label", "value"))
    return quantiles_df.select(*keys, "label", "count", "value")

"""Skew-tolerant join and union helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import quoted
from lakemart.runtime import get_broadcast_threshold, fits_broadcast

SMALL_DIMENSION_BYTES = 64 << 20
# Hash table overhead per value, in addition to its string length.
_FIELD_BYTES = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    result, *remaining_dfs = dfs
    for df in remaining_dfs:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def union_with_source_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union tables with compatible schemas, prepending a `label` column with the table name."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def hashed(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a `table` with few rows per key, unless it can be broadcast.

    The probe side is then streamed without sorting, so a hot key there needs no extra memory.
    """
    return table if fits_broadcast(table) else table.hint("shuffle_hash")


def is_small_dimension(table: DataFrame) -> bool:
    """Return whether `table` should be broadcast.

    True if Spark would broadcast it, or if automatic broadcasting is enabled and its measured size
    is below `SMALL_DIMENSION_BYTES`.
    """
    if fits_broadcast(table):
        return True
    if get_broadcast_threshold(table.sparkSession) < 0:
        return False
    size_exprs = (
        f"zeroifnull(octet_length(string({quoted(name)})))" for name in table.columns
    )
    row_bytes = " + ".join(f"{size_expr} + {_FIELD_BYTES}" for size_expr in size_exprs)
    return (
        table.selectExpr(f"sum({row_bytes})").first()[0] or 0
    ) < SMALL_DIMENSION_BYTES


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` that has few rows per key.

    Spark broadcasts `table` if it is small, and otherwise splits the skewed partitions of `df`.
    This skew join optimisation doesn't apply when the join shares a shuffle with an upstream or
    downstream aggregation on the same keys. Joining on computed copies of the keys prevents
    that sharing and adds no cost to a broadcast join.
    """
    key_aliases = {quoted(key): f"_lookup_{i}" for i, key in enumerate(keys)}
    table = table.selectExpr(
        *(f"greatest({key}, {key}) AS {alias}" for key, alias in key_aliases.items()),
        *(quoted(name) for name in table.columns if name not in keys),
    )
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"greatest({k}, {k}) {operator} {alias}" for k, alias in key_aliases.items()
    )
    return df.join(table, F.expr(condition), how).drop(*key_aliases.values())


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join a fact table to `dimensions`, a mapping from join key to dimension table.

    Fact rows with null or unmatched keys are dropped, and duplicate dimension keys cause fan-out.
    """
    for key, dimension in dimensions.items():
        apply_hint = F.broadcast if is_small_dimension(dimension) else hashed
        fact = fact.join(apply_hint(dimension), key)
    return fact


def weighted_star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Star-join for aggregation, adding `weight`, the number of joined rows each row represents.

    Duplicate dimension rows are pre-aggregated, so they increase the weight instead of causing
    fan-out. Only a count grouped by the key alone could share its shuffle with the join, so only
    that case needs `lookup_join`.
    """
    count_columns = [f"_copies_{i}" for i in range(len(dimensions))]
    for (key, dimension), name in zip(dimensions.items(), count_columns):
        counts = (
            dimension.groupBy(*dimension.columns)
            .count()
            .withColumnRenamed("count", name)
        )
        if dimension.columns == [key]:
            fact = lookup_join(fact.where(F.isnotnull(key)), hashed(counts), [key])
        else:
            fact = fact.join(hashed(counts), key)
    return fact.withColumn("weight", F.expr(" * ".join(count_columns))).drop(
        *count_columns
    )


def count_matches(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add `<key>_matches` for each parent table: its number of matching rows, 0 for a null key."""
    for key, parent in parents.items():
        count_column = f"{key}_matches"
        counts = parent.groupBy(key).agg(F.count("*").alias(count_column))
        df = lookup_join(df, hashed(counts), [key], "left").fillna(0, [count_column])
    return df


def is_orphan(key: str) -> Column:
    """Return whether a row has a non-null foreign key with no parent. Use after `count_matches`."""
    return F.col(key).isNotNull() & (F.col(f"{key}_matches") == 0)

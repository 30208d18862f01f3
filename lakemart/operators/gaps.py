"""Find gaps in a table's integer key sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.ordered import Ordered, last_before

BLOCK_BITS = 14


def find_key_gaps(df: DataFrame, group_column: str, key: str) -> DataFrame:
    """Return one row per gap between adjacent distinct keys in each group.

    Keys are bucketed into blocks by their high bits, so a block has at most 2^BLOCK_BITS distinct
    keys regardless of skew. Gaps within a block are found from its sorted keys, and gaps between
    blocks from only their minimum and maximum keys.
    """
    lower, upper = F.col("lower"), F.col("upper")
    blocks = df.dropna(subset=key).groupBy(
        group_column, F.shiftright(key, BLOCK_BITS).alias("block")
    )
    sorted_keys = blocks.agg(F.sort_array(F.collect_set(key)).alias("keys"))
    adjacent_pairs = F.arrays_zip("keys", F.slice("keys", 2, 2**BLOCK_BITS))
    within_block_pairs = sorted_keys.select(
        group_column, F.inline(adjacent_pairs).alias("lower", "upper")
    )

    block_bounds = blocks.agg(F.min(key).alias("upper"), F.max(key).alias("greatest"))
    ordered_blocks = Ordered.split(block_bounds, [group_column], ["block"])
    cross_block_pairs = ordered_blocks.scan(
        lower=last_before(F.col("greatest"))
    ).rows.select(group_column, lower, upper)
    gaps = within_block_pairs.unionByName(cross_block_pairs).where(lower + 1 < upper)
    return gaps.select(
        group_column,
        (lower + 1).alias("gap_start"),
        (upper - 1).alias("gap_end"),
        F.try_subtract(upper - 1, lower).alias("missing_keys"),
    )

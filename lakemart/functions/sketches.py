"""Mergeable, bounded-size sketches for approximate distinct counts and quantiles."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 16 KB at most, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# About 100,000 retained values at most, with a rank error near 0.01%.
_KLL_SKETCH_K = 32_768


def sketch_hash(col: Column) -> Column:
    """Hash non-null values to bigint, as HLL sketches accept few types and ignore empty strings."""
    return F.when(col.isNotNull(), F.xxhash64(col))


def distinct_sketch(col: Column) -> Column:
    """Aggregate the non-null values of a bigint column into a HyperLogLog sketch."""
    return F.hll_sketch_agg(col, _HLL_LG_CONFIG_K)


def quantile_sketch(col: Column) -> Column:
    """Aggregate bigints into a KLL sketch. Unlike `percentile_approx`, it preserves all 64 bits."""
    return F.kll_sketch_agg_bigint(col, _KLL_SKETCH_K)


def quantiles(sketch: Column, probabilities: Mapping[int, float]) -> Column:
    """Map each label in `probabilities` to its quantile from a non-empty `quantile_sketch`."""
    values = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(probabilities.values()))
    )
    return F.map_from_arrays(F.lit(list(probabilities)), values)

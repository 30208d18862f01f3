"""A small, deterministic sample of the star schema for development."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import any_of
from lakemart.functions.measures import money_sum
from lakemart.operators.joins import count_matches, is_orphan, lookup_join
from lakemart.runtime import run_concurrently
from lakemart.sources.tables import TableFolder
from lakemart.star import DIMENSIONS, RAW_SALES, Dimension, Tables, get_raw_dimensions


def is_sampled(id_col: Column, fraction: float) -> Column:
    """Return whether an ID is sampled, by its hash alone. Larger samples contain smaller ones."""
    normalized_hash = F.xxhash64(id_col) / 2.0**64 + 0.5
    return id_col.isNotNull() & (normalized_hash <= fraction)


def sample_star(raw: Tables, output: TableFolder, fraction: float = 0.1) -> Tables:
    """Write all sales for a fraction of customers, plus every dimension row they reference."""
    sampled_df = raw[RAW_SALES].where(is_sampled(F.col("customer_id"), fraction))
    sales_df = output.table(RAW_SALES).replace(sampled_df)

    def sample_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        keys_df = sales_df.select(dimension.key).distinct()
        dimension_df = lookup_join(
            raw[dimension.raw_table], keys_df, [dimension.key], "semi"
        )
        return dimension.raw_table, output.table(dimension.raw_table).replace(
            dimension_df
        )

    dimensions = run_concurrently(
        output.spark, [partial(sample_dimension, dimension) for dimension in DIMENSIONS]
    )
    return {RAW_SALES: sales_df, **dict(dimensions)}


def compute_customer_metrics(raw: Tables) -> DataFrame:
    """Compute row count, amount and orphan count per customer. Sampling must preserve these."""
    sales_df = count_matches(raw[RAW_SALES], get_raw_dimensions(raw))
    return sales_df.groupBy("customer_id").agg(
        F.count("*").alias("sales_rows"),
        money_sum("total_amount").alias("total_amount"),
        F.count_if(any_of(is_orphan(d.key) for d in DIMENSIONS)).alias("orphan_rows"),
    )

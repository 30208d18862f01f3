"""Reconciliation metrics for replication completeness and lag."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.functions.columns import column
from lakemart.functions.measures import integer_sum
from lakemart.operators.marks import (
    max_key,
    has_incremental_key,
    compute_watermark,
    get_incremental_key,
    is_integral_type,
)
from lakemart.replication.inferred import HEADER_NAME
from lakemart.runtime import create_small_df

_COLUMN_METADATA_SCHEMA = "number int, column_name string, column_type string"


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return one row of control totals that match between a source and a lossless copy.

    Spark computes only the aggregates that the caller selects.
    """
    key = column(df.columns[0])
    watermark = max_key(df) if has_incremental_key(df) else F.lit(None)
    null_flags = [column(name).isNull().cast("int") for name in df.columns]
    string_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    return df.agg(
        F.count("*").alias("rows_written"),
        F.count_distinct(key).alias("distinct_keys"),
        watermark.alias("mark"),
        _sum_counts(null_flags).alias("null_cells"),
        _sum_counts([F.zeroifnull(F.length(col)) for col in string_cols]).alias(
            "text_chars"
        ),
    )


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, distinct count and sum.

    Supports numeric, boolean and string columns. In the sum, a true boolean counts as 1 and a
    string as its length. Duplicate values are pre-aggregated before the shuffle.
    """
    column_metadata, cell_structs = [], []
    for position, field in enumerate(df.schema):
        value = column(field.name)
        type_name = field.dataType.simpleString()
        column_metadata.append(
            (position, field.metadata.get(HEADER_NAME, field.name), type_name)
        )
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0 if type_name == "double" else value
        integral_value = {"string": F.length(value), "double": F.lit(0)}.get(
            type_name, value
        )
        cell_structs.append(
            F.struct(
                F.lit(position).alias("number"),
                value.cast("string").alias("value"),
                integral_value.cast("decimal(20,0)").alias("whole"),
                (value if type_name == "double" else F.lit(0.0)).alias("fraction"),
            )
        )
    value_counts = df.select(F.inline(F.array(*cell_structs)))
    value_counts = value_counts.groupBy(*value_counts.columns).count()
    metadata_df = create_small_df(
        df.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA
    )
    count, value = F.col("count"), F.col("value")
    value_sum = F.sum(F.col("whole") * count).cast("double") + F.sum(
        F.col("fraction") * count
    )
    totals = value_counts.groupBy("number").agg(
        F.sum(count).alias("table_rows"),
        F.sum(F.when(value.isNull(), count)).alias("null_values"),
        F.count(value).alias("distinct_values"),
        value_sum.alias("value_sum"),
    )
    return metadata_df.join(totals, "number", "left").drop("number").fillna(0)


def _sum_counts(counts: list[Column]) -> Column:
    return integer_sum(reduce(add, counts, F.lit(0).cast("bigint")))


def measure_backlog(upstream: DataFrame, downstream: DataFrame) -> DataFrame:
    """Return one row with both watermarks, a new-data flag and the number of rows pending load."""
    key, watermark = F.col("key"), F.col("mark")
    upstream_key = column(get_incremental_key(upstream))
    is_integral = is_integral_type(upstream.schema[0].dataType)
    keys = upstream.select(
        (upstream_key.cast("bigint") if is_integral else upstream_key).alias("key"),
        compute_watermark(downstream).scalar().alias("mark"),
    )
    metrics = keys.agg(
        F.max(key).alias("upstream_mark"),
        F.count_if(watermark.isNull() | (key > watermark)).alias("beyond"),
    )
    has_new_data = F.col("upstream_mark").isNotNull() & (F.col("beyond") > 0)
    return metrics.select(
        "upstream_mark",
        compute_watermark(downstream).scalar().alias("downstream_mark"),
        has_new_data.alias("has_new_data"),
        F.when(has_new_data, F.col("beyond")).otherwise(0).alias("pending_rows"),
    )

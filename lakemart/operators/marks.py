"""High watermarks for incremental loads: track a target's progress and select new rows.

Only null means "no watermark". Zero and negative values are valid watermarks.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
)

from lakemart.functions.columns import column
from lakemart.functions.times import timestamp_ntz_literal

INGESTION_TIME = "ingestion_time"

Watermark = int | Decimal | float


class NoIncrementalKeyError(TypeError):
    """Raised when a table's key is not numeric, so the table only supports full loads."""


def is_integral_type(data_type: DataType) -> bool:
    """Return whether the type is an integer type or a decimal with scale 0."""
    is_decimal = isinstance(data_type, DecimalType)
    return isinstance(data_type, IntegralType) or (is_decimal and data_type.scale == 0)


def has_incremental_key(df: DataFrame) -> bool:
    """Return whether the first column is numeric and can be used for incremental loads."""
    return isinstance(df.schema[0].dataType, NumericType)


def get_incremental_key(df: DataFrame, key: str | None = None) -> str:
    """Return the name of the numeric replication key: `key` if given, else the first column."""
    field = df.schema[key or 0]
    if not isinstance(field.dataType, NumericType):
        raise NoIncrementalKeyError(
            f"Key {field.simpleString()} is not a whole number or a fraction"
        )
    return field.name


def max_key(df: DataFrame, key: str | None = None) -> Column:
    """Return an aggregate for the maximum key, cast to bigint if integral and otherwise as is."""
    max_value = F.max(_key(df, key))
    data_type = df.schema[key or 0].dataType
    return max_value.cast("bigint") if is_integral_type(data_type) else max_value


def compute_watermark(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row whose `mark` is the maximum key, or null if there are no key values."""
    return df.agg(max_key(df, key).alias("mark"))


def parse_watermark(value: str | Watermark | None) -> Watermark | None:
    """Parse a watermark from its string form without losing precision."""
    if value is None:
        return None
    return int(value) if str(value).lstrip("-").isdigit() else Decimal(str(value))


def is_ahead(upstream: Watermark | None, downstream: Watermark | None) -> bool:
    """Return whether the upstream watermark is ahead of the downstream one. None sorts lowest."""
    if upstream is None or downstream is None:
        return upstream is not None
    return parse_watermark(upstream) > parse_watermark(downstream)


def is_above_watermark(
    df: DataFrame, watermark: Watermark, key: str | None = None
) -> Column:
    """Return whether a row's key is strictly above the watermark, or null for a null key."""
    data_type = df.schema[key or 0].dataType
    bound = (
        watermark
        if is_integral_type(data_type)
        else F.lit(str(watermark)).cast(data_type)
    )
    return _key(df, key) > bound


def filter_above_watermark(
    df: DataFrame, watermark: Watermark | None, key: str | None = None
) -> DataFrame:
    """Return rows strictly above the watermark, or all rows (including null keys) if it is None."""
    return df if watermark is None else df.where(is_above_watermark(df, watermark, key))


def _key(df: DataFrame, key: str | None) -> Column:
    """Return the key column with NaN mapped to null, since no value can exceed a NaN watermark."""
    value = column(get_incremental_key(df, key))
    is_floating = isinstance(df.schema[key or 0].dataType, FloatType | DoubleType)
    return F.when(~F.isnan(value), value) if is_floating else value


def get_time_watermark(df: DataFrame, time_column: str) -> Column | None:
    """Return the latest timestamp as a literal for predicate pushdown, or None if there is none."""
    watermark = df.agg(F.max(time_column).cast("string")).first()[0]
    return (
        None
        if watermark is None
        else F.lit(watermark).cast(df.schema[time_column].dataType)
    )


def filter_after_time(df: DataFrame, time_column: str, watermark: Column) -> DataFrame:
    """Return rows whose `time_column` is strictly after the watermark.

    Spark can't push TIMESTAMP_NTZ filters down to Parquet. For a multi-file table, that column is
    scanned first to find the oldest file with a matching row, so older files aren't read in full.
    """
    filtered_df = df.where(F.col(time_column) > watermark)
    if len(df.inputFiles()) < 2:
        return filtered_df
    try:
        modified_at = F.unix_micros(
            filtered_df.metadataColumn("_metadata")["file_modification_time"]
        )
    except AnalysisException:
        # File metadata is unavailable after a join or union.
        return filtered_df
    min_modified_at = filtered_df.agg(F.min(modified_at)).first()[0]
    return filtered_df.where(modified_at >= F.lit(min_modified_at))


def filter_newer_than_target(
    df: DataFrame, target: DataFrame, time_column: str
) -> DataFrame:
    """Return rows strictly after the target's maximum `time_column`, or all rows if it has none."""
    watermark = get_time_watermark(target, time_column)
    return df if watermark is None else filter_after_time(df, time_column, watermark)


def with_ingestion_time(df: DataFrame, run_at: datetime) -> DataFrame:
    """Set `ingestion_time` to `run_at` on every row, replacing any existing column of that name."""
    return df.withColumn(INGESTION_TIME, timestamp_ntz_literal(run_at))

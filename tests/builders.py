"""Helpers for building test DataFrames and inspecting results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tests.awkward import RAW_SCHEMAS

_DEFAULT_VALUES = {
    **dict.fromkeys(
        ["sales_id", "customer_id", "product_id", "salesperson_id", "quantity"], 1
    ),
    "date": date(2024, 1, 5),
    "total_amount": Decimal(10),
    "_synced_at": datetime(2024, 1, 1),
    "_landed_at": datetime(2024, 1, 1),
    "_deleted": False,
}


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, day_of_month)


def make_raw_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with a raw table's schema. Omitted columns get a default value or null."""
    schema = pa.schema(RAW_SCHEMAS[table].items())
    arrow_table = pa.Table.from_pylist([_DEFAULT_VALUES | row for row in rows], schema)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def make_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_raw_df(spark, "salesfact", *rows)


def make_valid_star_schema(spark: SparkSession) -> dict[str, DataFrame]:
    """Build single-row raw tables that pass every data quality check."""
    table_names = "salesfact dimcustomer dimproduct dimsalesperson dimdate country_currency".split()
    return {name: make_raw_df(spark, name, {}) for name in table_names}


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, optionally projected to the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted ascending with nulls first."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]


def inject_task_failure(df: DataFrame, column: str, value) -> DataFrame:
    """Return the same rows, but fail any task that evaluates one where `column` equals `value`."""
    failure_expr = F.when(F.col(column) == value, F.raise_error("stopped by the test"))
    return df.withColumn(column, failure_expr.otherwise(F.col(column)))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()

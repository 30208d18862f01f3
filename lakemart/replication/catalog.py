"""Plan replication from database catalogs that have one row per column."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import lookup_join
from lakemart.operators.marks import INGESTION_TIME
from lakemart.replication.endpoints import SYSTEM_TABLES


def filter_catalog(
    catalog: DataFrame, schema: str, exclude: Collection[str]
) -> DataFrame:
    """Filter the catalog to one schema's tables and views, omitting the excluded tables."""
    is_excluded = F.col("table_name").isin(list(exclude))
    return catalog.where((F.col("table_schema") == schema) & ~is_excluded)


def get_key_columns(catalog: DataFrame, *table_id_cols: str) -> DataFrame:
    """Return each table's key (assumed to be its first column), key type and column count."""
    first_column = F.min(F.struct("ordinal_position", "column_name", "data_type"))
    return catalog.groupBy(*table_id_cols).agg(
        first_column["column_name"].alias("key_column"),
        first_column["data_type"].alias("key_type"),
        F.count("*").alias("column_count"),
    )


def get_tables_to_replicate(
    catalog: DataFrame, schema: str, exclude: Collection[str] = SYSTEM_TABLES
) -> DataFrame:
    """Return the tables to replicate from one database, with their key columns."""
    return get_key_columns(filter_catalog(catalog, schema, exclude), "table_name")


def diff_schemas(
    source: DataFrame,
    target: DataFrame,
    schema: str,
    exclude: Collection[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Return the columns that differ between two catalogs, ignoring the ingestion timestamp."""

    def select_column_types(catalog: DataFrame, type_alias: str) -> DataFrame:
        columns = filter_catalog(catalog, schema, exclude).where(
            F.col("column_name") != INGESTION_TIME
        )
        return columns.select(
            "table_name", "column_name", F.col("data_type").alias(type_alias)
        )

    source_type = F.col("source_type")
    target_type = F.col("target_type")
    columns = select_column_types(source, "source_type").join(
        select_column_types(target, "target_type"),
        ["table_name", "column_name"],
        "full",
    )
    column_counts = columns.groupBy("table_name").agg(
        F.count(source_type).alias("source_columns"),
        F.count(target_type).alias("target_columns"),
    )
    issue = (
        F.when(F.col("target_columns") == 0, "missing_table")
        .when(F.col("source_columns") == 0, "extra_table")
        .when(target_type.isNull(), "missing_column")
        .when(source_type.isNull(), "extra_column")
        .otherwise("retyped")
    )
    mismatches = columns.where(~source_type.eqNullSafe(target_type))
    return lookup_join(mismatches, column_counts, ["table_name"]).select(
        *columns.columns, issue.alias("issue")
    )

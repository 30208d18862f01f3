"""Project raw tables to the warehouse columns. Staging never filters, casts or deduplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import quoted
from lakemart.operators.joins import union_with_source_label
from lakemart.star import DIMENSIONS, FACT, RAW_SALES, SALE_COLUMNS, Dimension, Tables

STAGED_COLUMNS = {
    RAW_SALES: SALE_COLUMNS,
    **{d.raw_table: d.columns for d in DIMENSIONS},
}


def stage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `_synced_at` as `synced_at`, then `columns`. Raise ValueError if any are missing."""
    missing = [name for name in ("_synced_at", *columns) if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return df.selectExpr("_synced_at AS synced_at", *map(quoted, columns))


def stage_star_schema(
    raw: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Tables:
    """Stage all raw sales and the given dimensions, keyed by warehouse table name."""
    staged_dimensions = {
        d.table: stage(raw[d.raw_table], d.columns) for d in dimensions
    }
    return {FACT: stage(raw[RAW_SALES], SALE_COLUMNS), **staged_dimensions}


def publish_view(df: DataFrame, name: str, sort_columns: Sequence[str]) -> DataFrame:
    """Register and return a temporary view, sorted ascending with nulls last."""
    df.orderBy(*map(F.asc_nulls_last, sort_columns)).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_staged_view(raw: Tables, table: str) -> DataFrame:
    """Publish `staged_<table>`, oldest sync first. Jobs call `stage` directly to skip the sort.

    Breaking ties by key lets Spark distribute the rows of one large sync across tasks.
    """
    columns = STAGED_COLUMNS[table]
    return publish_view(
        stage(raw[table], columns), f"staged_{table}", ["synced_at", columns[0]]
    )


def publish_staged_views(raw: Tables) -> dict[str, DataFrame]:
    """Publish staged views for sales and all four dimensions, and return them by name."""
    return {
        f"staged_{table}": publish_staged_view(raw, table) for table in STAGED_COLUMNS
    }


def publish_sync_timeline(raw: Tables) -> DataFrame:
    """Publish `sync_timeline`: the table and key of every raw row, oldest sync first."""
    keys_by_table = {
        table: raw[table].select(
            F.col("_synced_at").alias("synced_at"),
            F.col(key).cast("string").alias("key_value"),
        )
        for table, (key, *_) in STAGED_COLUMNS.items()
    }
    return publish_view(
        union_with_source_label(keys_by_table),
        "sync_timeline",
        ["synced_at", "table_name", "key_value"],
    )

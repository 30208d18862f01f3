"""Report or quarantine the raw rows and values that fail data quality checks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import any_of
from lakemart.operators.joins import union_all
from lakemart.operators.key_set import KeySet
from lakemart.quality.checks import NotNull, Relationship, Unique, with_failure_reasons
from lakemart.quality.rules import RAW_CHECKS
from lakemart.runtime import cached, checkpoint, run_concurrently
from lakemart.sources.tables import TableFolder
from lakemart.star import MEMBER_DIMENSIONS, RAW_SALES, SALE_COLUMNS, Tables
from lakemart.warehouse.staging import stage

CLEAN_SALES = "clean_sales"
QUARANTINED_SALES = "quarantined_sales"


def find_duplicate_keys(raw: Tables) -> DataFrame:
    """Return the duplicated key values in the sales and dimension tables."""
    return union_all(
        check.bad_values(raw).select(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("key_value"),
            "occurrences",
        )
        for check in RAW_CHECKS
        if isinstance(check, Unique)
    )


def null_values(raw: Tables) -> DataFrame:
    """Return one row per null in a required column, with columns that identify the source row."""
    id_cols = {
        d.raw_table: [F.col(d.name_column).alias("member_name")]
        for d in MEMBER_DIMENSIONS
    }
    id_cols[RAW_SALES] = [F.col("sales_id")]
    not_null_checks = [check for check in RAW_CHECKS if isinstance(check, NotNull)]

    def find_nulls(table: str) -> DataFrame:
        columns = [check.column for check in not_null_checks if check.table == table]
        null_col_names = [F.when(F.isnull(name), name) for name in columns]
        rows_with_nulls = raw[table].where(any_of(map(F.isnull, columns)))
        return rows_with_nulls.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(*null_col_names)).alias("column_name"),
            F.col("_synced_at").alias("synced_at"),
            *id_cols.get(table, []),
        )

    tables = dict.fromkeys(check.table for check in not_null_checks)
    return union_all(map(find_nulls, tables)).dropna(subset="column_name")


def find_orphans(raw: Tables) -> DataFrame:
    """Return one row per sale and foreign key that has no match in its dimension.

    Orphan keys are found from per-value counts, then one more scan fetches the affected sales.
    """
    checks = [c for c in RAW_CHECKS if isinstance(c, Relationship)]
    sales = raw[RAW_SALES]

    def find_orphan_keys(check: Relationship) -> KeySet:
        return KeySet(checkpoint(check.bad_values(raw)), check.column)

    orphan_key_sets = run_concurrently(
        sales.sparkSession, [partial(find_orphan_keys, c) for c in checks]
    )
    details_by_flag = {}
    for check, orphan_keys in zip(checks, orphan_key_sets):
        flag = f"lacks_{check.column}"
        sales = orphan_keys.flagged(sales, flag)
        details_by_flag[flag] = F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.parent_table).alias("parent_table"),
            F.col(check.column).cast("string").alias("missing_value"),
        )
    violations = F.array_compact(
        F.array(
            *(F.when(F.col(flag), details) for flag, details in details_by_flag.items())
        )
    )
    return sales.where(any_of(map(F.col, details_by_flag))).select(
        F.inline(violations), "sales_id", F.col("_synced_at").alias("synced_at")
    )


def route_sales(raw: Tables, output: TableFolder) -> DataFrame:
    """Split sales into clean and quarantine tables, overwriting both.

    Rows that fail any check are quarantined with their `reasons`, including all rows of a duplicated
    `sales_id`. Returns the union of both tables, labeled by `route`.
    """
    checked_df = with_failure_reasons(raw, RAW_SALES, RAW_CHECKS)
    with cached(stage(checked_df, [*SALE_COLUMNS, "reasons"])) as sales:
        is_clean = F.col("reasons") == ""
        writes = [
            partial(
                output.table(CLEAN_SALES).replace, sales.where(is_clean).drop("reasons")
            ),
            partial(output.table(QUARANTINED_SALES).replace, sales.where(~is_clean)),
        ]
        clean_df, quarantined_df = run_concurrently(output.spark, writes)
    return union_all(
        [
            clean_df.withColumns({"route": F.lit("clean"), "reasons": F.lit("")}),
            quarantined_df.withColumn("route", F.lit("quarantine")),
        ]
    )

"""The materialized customer mart, refreshed incrementally from the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import money_sum, integer_sum
from lakemart.functions.times import date_parts, month_start
from lakemart.operators.joins import union_all
from lakemart.runtime import checkpoint, estimate_num_partitions
from lakemart.sources.tables import Table, TableFolder
from lakemart.star import FACT, Tables
from lakemart.warehouse.fact import changes_since
from lakemart.warehouse.marts import (
    CUSTOMER_MART,
    PURCHASE_DIMENSIONS,
    PURCHASE_GRAIN,
    in_ranges,
    member_names,
    named_sales,
)

_GROUP_COLUMNS = ("customer_name", "product_name", "month_start")
_MONTH_FIRST_COLUMNS = ("month_start", "customer_name", "product_name")
# Merge key for the groups a batch affects. Groups whose hashes collide still aggregate separately.
_GROUP_HASH_COLUMN = "group_hash"
# Stored per group. The row counts identify empty groups and sums with no non-null inputs.
_COUNT_COLUMNS = ("sales_rows", "quantity_rows", "amount_rows", "quantity")


class StoredMart:
    """Additive totals per customer name, product name and month, partitioned by month."""

    def __init__(self, warehouse: TableFolder):
        self._table = warehouse.table(CUSTOMER_MART.name, split_by=["month_start"])

    def read(self) -> DataFrame:
        """Read the materialized mart with the same columns as the view."""
        totals_df = self._table.read().withColumns(date_parts("month_start"))
        return totals_df.select(
            *PURCHASE_GRAIN,
            F.when(F.col("quantity_rows") > 0, F.col("quantity")).alias(
                "total_quantity_purchased"
            ),
            F.when(F.col("amount_rows") > 0, F.col("total_amount")).alias(
                "total_spent"
            ),
        )

    def follow(self, fact: Table, dimensions: Tables) -> None:
        """Apply new fact rows and retract the previous contributions of corrected sales.

        The mart records the last fact version it processed, so it can catch up on any number of
        missed runs. A dimension change or a full refresh triggers a rebuild.
        """
        metadata = {
            "fact_version": fact.version.number,
            "dimensions": _compute_dimension_checksum(dimensions),
        }
        if all(self._table.note(name) == value for name, value in metadata.items()):
            return
        changes_df = None
        if self._table.note("dimensions") == metadata["dimensions"]:
            changes_df = changes_since(fact, self._table.note("fact_version"))
        if changes_df is None:
            fact_df = fact.read().withColumn("sign", F.lit(1))
            sales_df = in_ranges(
                _build_monthly_sales(fact_df, dimensions), fact_df, _MONTH_FIRST_COLUMNS
            )
            totals_df = _aggregate_totals(
                _compute_contributions(sales_df)
            ).sortWithinPartitions(*_MONTH_FIRST_COLUMNS)
            self._table.replace_arranged(totals_df, **metadata)
        else:
            sales_df = checkpoint(_build_monthly_sales(changes_df, dimensions))
            deltas_df = _compute_contributions(sales_df).withColumn(
                _GROUP_HASH_COLUMN, F.xxhash64(*_GROUP_COLUMNS)
            )
            self._table.merge(
                deltas_df, _GROUP_HASH_COLUMN, _apply_deltas, bulk=True, **metadata
            )


def _apply_deltas(stored: DataFrame, differences: DataFrame) -> DataFrame:
    """Return updated group totals. A single shuffle clusters rows by both month and group."""
    # Allow for one matching stored row per delta row.
    num_partitions = estimate_num_partitions(differences, growth=2)
    combined_df = stored.unionByName(differences).repartitionByRange(
        num_partitions, *_MONTH_FIRST_COLUMNS
    )
    return _aggregate_totals(combined_df).where(F.col("sales_rows") > 0)


def _build_monthly_sales(signed_sales_df: DataFrame, dimensions: Tables) -> DataFrame:
    sales_df = named_sales({**dimensions, FACT: signed_sales_df}, PURCHASE_DIMENSIONS)
    sales_df = sales_df.withColumn("month_start", month_start("date"))
    return sales_df.select(
        *_GROUP_COLUMNS, "sign", "weight", "quantity", "total_amount"
    )


def _compute_contributions(sales_df: DataFrame) -> DataFrame:
    return sales_df.selectExpr(
        *_GROUP_COLUMNS,
        "sign * weight AS sales_rows",
        "nvl2(quantity, sign * weight, 0) AS quantity_rows",
        "nvl2(total_amount, sign * weight, 0) AS amount_rows",
        "sign * weight * quantity AS quantity",
        "sign * weight * total_amount AS total_amount",
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_COLUMNS).agg(
        *(integer_sum(name).alias(name) for name in _COUNT_COLUMNS),
        money_sum("total_amount").alias("total_amount"),
        F.xxhash64(*_GROUP_COLUMNS).alias(_GROUP_HASH_COLUMN),
    )


def _compute_dimension_checksum(dimensions: Tables) -> str:
    """Compute a checksum of the dimension columns the mart reads, independent of row order."""
    hashes_df = union_all(
        names_df.select(F.xxhash64(F.lit(key), *names_df.columns).alias("hash"))
        for key, names_df in member_names(dimensions, PURCHASE_DIMENSIONS).items()
    )
    return str(hashes_df.agg(F.sum(F.col("hash").cast("decimal(28,0)"))).first()[0])

"""Streaming loads: lake file ingestion, sales deduplication and sales upserts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakemart.operators.joins import lookup_join
from lakemart.operators.key_set import KeySet
from lakemart.operators.marks import INGESTION_TIME
from lakemart.runtime import cached, run_concurrently
from lakemart.sources.csv_records import (
    bad_records,
    select_valid_rows,
    parse_typed_records,
)
from lakemart.sources.tables import TableFolder
from lakemart.star import SALE_COLUMNS
from lakemart.streaming.runner import MicroBatch, start
from lakemart.warehouse.fact import winning_deliveries
from lakemart.warehouse.staging import stage

DISTINCT_SALES = "distinct_sales"
CURRENT_SALES = "current_sales"


def load_files(
    files: DataFrame,
    output: TableFolder,
    table: str,
    schema: StructType,
    every: str | None = None,
) -> StreamingQuery:
    """Append a table's valid records as its files arrive, and quarantine the invalid ones.

    Progress is tracked by file rather than by key, so a late file with lower keys is still loaded.
    """
    target = output.table(table)
    quarantine = output.table(f"{table}_quarantine")
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())

    def process_batch(batch: MicroBatch) -> None:
        with cached(parse_typed_records(batch.rows, table, schema)) as records:
            valid_rows = select_valid_rows(records).withColumn(INGESTION_TIME, now)
            writes = [
                partial(batch.append_to, target, valid_rows),
                partial(batch.append_to, quarantine, bad_records(records)),
            ]
            run_concurrently(output.spark, writes)

    return start(table, files, output, process_batch, every)


def deduplicate_sales(
    sales: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Append each distinct staged row once, no matter how late its duplicates arrive.

    Each batch is compared only with existing rows that share its sales ids. Rows with a null id
    are stored in their own `has_id` partition and prefiltered by row hash before the comparison.
    """
    table = output.table(DISTINCT_SALES, split_by=["has_id"])

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        new_rows = batch.rows.distinct()
        if table.exists():
            row_hash = F.xxhash64(*new_rows.columns)
            hashes = batch.rows.where(F.isnull("sales_id")).select(
                row_hash.alias("hash")
            )
            without_id = KeySet(hashes, "hash", row_hash).matching(
                table.read().where("NOT has_id")
            )
            existing = table.rows_like(batch.rows, "sales_id").unionByName(without_id)
            new_rows = lookup_join(
                new_rows, existing, new_rows.columns, "anti", nulls_match=True
            )
        table.append(
            new_rows.withColumn("has_id", F.isnotnull("sales_id")), **batch.note
        )

    return start(
        DISTINCT_SALES, stage(sales, SALE_COLUMNS), output, process_batch, every
    )


def upsert_sales(
    sales: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert each sale's latest row with its delivery count, and quarantine rows with a null id."""
    fact = output.table(CURRENT_SALES, cluster_by="sales_id")
    quarantine = output.table(f"{CURRENT_SALES}_quarantine")
    has_id = F.col("sales_id").isNotNull()

    def merge_deliveries(df: DataFrame) -> DataFrame:
        return winning_deliveries(
            df,
            F.sum("deliveries").alias("deliveries"),
            F.min("first_landed_at").alias("first_landed_at"),
        )

    def process_batch(batch: MicroBatch) -> None:
        audit_columns = {"deliveries": F.lit(1), "first_landed_at": F.col("_landed_at")}
        deliveries = batch.rows.where(has_id).withColumns(audit_columns)
        writes = [
            partial(batch.fold_into, fact, deliveries, "sales_id", merge_deliveries),
            partial(batch.append_to, quarantine, batch.rows.where(~has_id)),
        ]
        run_concurrently(output.spark, writes)

    return start(
        CURRENT_SALES,
        stage(sales, [*SALE_COLUMNS, "_landed_at"]),
        output,
        process_batch,
        every,
    )

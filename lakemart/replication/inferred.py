"""Load delivered CSV files that have no declared schema, inferring column types from all files."""

from collections import defaultdict
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.marks import INGESTION_TIME, with_ingestion_time
from lakemart.replication.endpoints import Target
from lakemart.replication.report import EMPTY, WRITTEN, CopyResult, for_each_table
from lakemart.runtime import run_concurrently, new_scratch_path
from lakemart.sources.csv_records import split_records, filter_files_with_header
from lakemart.sources.tables import Table

# A column gets the first type whose pattern matches all its values, falling back to `string`.
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "True|False",
}
# Column metadata key that stores the original CSV header name.
HEADER_NAME = "header_name"


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode `split_records` output into `column_name` and `field` (null in malformed records)."""
    valid_fields = F.when(_is_complete(), F.col("fields")).otherwise(F.array())
    pairs = F.inline(F.arrays_zip("header", valid_fields)).alias("column_name", "field")
    return records.select("table_name", "file_path", pairs)


def inferred_type(if_empty: str) -> Column:
    """Build an aggregate over `explode_fields` that infers the type name from non-empty fields."""
    field = F.col("field")
    type_expr = F.when(F.count_if(field != "") == 0, if_empty)
    for type_name, pattern in _TYPE_PATTERNS.items():
        type_expr = type_expr.when(
            F.bool_and(field.rlike(rf"\A({pattern})?\z")), type_name
        )
    return type_expr.otherwise("string")


def load_inferred(
    files: DataFrame, target: Target, quarantine: Table, run_at: datetime
) -> DataFrame:
    """Overwrite each target table using the merged schema of its files. Returns a per-table report.

    Types are inferred from every field of every file, so conflicts widen a column instead of
    failing the load. Records whose field count differs from their header's overwrite `quarantine`.
    Files without a header are skipped, and header-only files produce an empty table.
    """
    spark = files.sparkSession
    malformed_record = F.when(~_is_complete(), F.col("record")).alias("record")
    parsed_df = split_records(filter_files_with_header(files))
    parsed_df = parsed_df.select(
        "table_name", "file_path", "header", "fields", malformed_record
    )
    staging_table = Table(spark, new_scratch_path(spark, "records"))
    records = staging_table.replace(parsed_df.sortWithinPartitions("table_name"))

    column_types = (
        explode_fields(records)
        .groupBy("table_name", "column_name")
        .agg(inferred_type("string"))
    )
    headers = records.select("table_name", "header").distinct()
    headers = headers.select(
        "table_name", F.posexplode("header").alias("place", "column_name")
    )
    column_positions = headers.groupBy("table_name", "column_name").agg(
        F.min("place").alias("place")
    )
    rejected_df = records.dropna(subset="record").select(
        "table_name", "file_path", "record"
    )
    schema_df = column_positions.join(column_types, ["table_name", "column_name"])
    schema_rows, _ = run_concurrently(
        spark, [schema_df.collect, partial(quarantine.replace, rejected_df)]
    )
    schemas = defaultdict(dict)
    for table, name, _, type_name in sorted(
        schema_rows, key=lambda row: (row.place, row.column_name)
    ):
        schemas[table][name] = type_name

    def load_table(table: str) -> CopyResult:
        valid_df = records.where((F.col("table_name") == table) & _is_complete())
        row_count = target.replace(
            table,
            with_ingestion_time(
                valid_df.select(*_build_typed_columns(schemas[table])), run_at
            ),
        )
        return CopyResult(WRITTEN if row_count else EMPTY, rows_written=row_count)

    return for_each_table(spark, sorted(schemas), load_table, run_at)


def _is_complete() -> Column:
    return F.array_size("fields") == F.array_size("header")


def _build_typed_columns(column_types: dict[str, str]) -> list[Column]:
    """Build typed columns by header name, adding underscores to empty or case-colliding names."""
    columns, used_names = [], {"", INGESTION_TIME}
    for name, type_name in column_types.items():
        if name == INGESTION_TIME:
            continue
        stored_name = name
        while stored_name.lower() in used_names:
            stored_name += "_"
        used_names.add(stored_name.lower())
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        value = F.when(field != "", field).cast(type_name)
        columns.append(value.alias(stored_name, metadata={HEADER_NAME: name}))
    return columns

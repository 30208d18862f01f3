"""Parse and validate CSV files from upstream systems, handling schema drift and invalid values.

The input is a DataFrame with one row per file: `file_path`, `modified_at` and `content`. Columns
in a table's declared schema are matched to each file by header name, and the first is the key.
For a table without a declared schema, only each file's first column is read, as a bigint key.
"""

import re
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakemart.functions import csv_text
from lakemart.functions.columns import all_of, built_once, evaluate_once
from lakemart.functions.paths import table_from_path
from lakemart.operators.key_set import filter_by_keys
from lakemart.runtime import repartition_if_small
from lakemart.sources.delivered_files import load_file_contents
from lakemart.sources.tables import Table

Schemas = Mapping[str, StructType]

FILE_IDENTITY = ["file_path", "modified_at"]
_LARGE_FILE_BYTES = 1 << 20
_SLICE_RECORDS = 2_000
_FALLBACK_SCHEMA = StructType([StructField("row_key", LongType())])


def with_table_name(files: DataFrame) -> DataFrame:
    """Add a `table_name` column derived from each file's path."""
    return files.withColumn("table_name", _table_name())


@built_once
def _table_name() -> Column:
    return table_from_path(F.col("file_path"))


def with_size(files: DataFrame) -> DataFrame:
    """Add a `size_bytes` column, unless the file listing already provides it."""
    if "size_bytes" in files.columns:
        return files
    return files.withColumn("size_bytes", F.expr("bigint(octet_length(content))"))


def filter_files_with_header(files: DataFrame) -> DataFrame:
    """Return the files that have a header, with a `table_name` column added."""
    return with_table_name(
        load_file_contents(files).where(csv_text.has_header(F.col("content")))
    )


def newest_path() -> Column:
    """Return an aggregate for the most recently modified path, breaking ties by greatest path."""
    return F.max_by("file_path", F.struct("modified_at", "file_path"))


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file with a header for each table.

    The latest file is selected from metadata alone. Older files are only read if it is blank.
    """

    def select_latest(candidates: DataFrame) -> DataFrame:
        paths = candidates.groupBy("table_name").agg(newest_path().alias("file_path"))
        return filter_by_keys(files, paths, "file_path")

    files = with_table_name(files)
    latest = load_file_contents(select_latest(files))
    blank = latest.where(~csv_text.has_header(F.col("content")))
    fallback = select_latest(
        filter_files_with_header(filter_by_keys(files, blank, "table_name"))
    )
    return filter_files_with_header(latest).unionByName(fallback)


def split_records(files: DataFrame, **per_file: Column) -> DataFrame:
    """Explode files into one row per data record, with `header`, `record` (raw text) and `fields`.

    A file with no data records yields one row with a null `record`. The `per_file` columns may
    reference `header` and are computed once per file. Large files on disk are read in parallel
    chunks, and the records of a large `content` value are rebalanced across tasks in slices.
    """
    files = with_size(load_file_contents(files))
    exprs = _build_split_expressions()
    small = repartition_if_small(files.where(~exprs.is_large), "file_path").withColumns(
        exprs.per_file
    )
    large = files.where(exprs.is_large).withColumns(exprs.per_file)
    slices = large.withColumn("records", exprs.slices).drop("content").hint("rebalance")
    return (
        slices.unionByName(small.drop("content"))
        .withColumns(per_file)
        .withColumn("record", F.explode_outer("records"))
        .drop("records")
        .withColumn("fields", exprs.fields)
    )


class _SplitExpressions(NamedTuple):
    is_large: Column
    per_file: dict[str, Column]
    slices: Column
    fields: Column


@built_once
def _build_split_expressions() -> _SplitExpressions:
    content = F.col("content")
    records = F.col("records")
    last_index = F.greatest(F.array_size(records), F.lit(1))
    starts = F.sequence(F.lit(1), last_index, F.lit(_SLICE_RECORDS))
    return _SplitExpressions(
        is_large=F.col("size_bytes") > _LARGE_FILE_BYTES,
        per_file={
            "header": csv_text.header(content),
            "records": csv_text.extract_data_records(content),
        },
        slices=F.explode(
            F.transform(starts, lambda start: F.slice(records, start, _SLICE_RECORDS))
        ),
        fields=evaluate_once(csv_text.fields(F.col("record"))),
    )


def validate_records(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Split the files of any number of tables into records and validate each record.

    Adds `table_name`, the file's `first_column`, `is_good`, `is_bad` (both false for the
    placeholder row of a file with no records) and `row_key`, the key of a valid record. A record
    is valid if its field count matches the header and every declared column parses as its type.
    Use `declared_columns` to select the parsed values.
    """
    exprs = _build_validation_expressions(tuple(schemas.items()))
    return (
        split_records(with_table_name(files), **exprs.per_file)
        .withColumns(exprs.values)
        .withColumn("is_good", exprs.is_good)
        .withColumns(exprs.verdict)
    )


def declared_columns(schema: StructType) -> list[Column]:
    """Return the schema's columns from `validate_records` output, null where a file lacks one."""
    return [F.col(slot).alias(field.name) for slot, field in _slots(schema).items()]


def value_columns(schemas: Schemas) -> list[str]:
    """List the `validate_records` columns that `declared_columns` reads, across all tables."""
    return list(_build_validation_expressions(tuple(schemas.items())).values)


def _slots(schema: StructType) -> dict[str, StructField]:
    """Assign each field a slot named by type and ordinal, e.g. `_date_2` for the second date.

    Slots are shared across tables, so a single pass over all files needs no more parsing
    expressions than the widest table. This keeps the expressions small enough for codegen.
    """
    type_counts, slots = Counter(), {}
    for field in schema:
        type_name = re.sub(r"\W", "_", field.dataType.simpleString())
        type_counts[type_name] += 1
        slots[f"_{type_name}_{type_counts[type_name]}"] = field
    return slots


class _ValidationExpressions(NamedTuple):
    per_file: dict[str, Column]
    values: dict[str, Column]
    is_good: Column
    verdict: dict[str, Column]


@built_once
def _build_validation_expressions(
    schemas: tuple[tuple[str, StructType], ...],
) -> _ValidationExpressions:
    table_slots = {table: _slots(schema) for table, schema in schemas}
    fallback_slots = _slots(_FALLBACK_SCHEMA)
    slot_types = {
        s: f.dataType
        for slots in (fallback_slots, *table_slots.values())
        for s, f in slots.items()
    }
    fallback_position = F.when(~F.col("table_name").isin(list(table_slots)), 0)

    key_position = _header_position(
        {table: schema[0].name for table, schema in schemas}
    )
    per_file = {
        "first_column": F.get("header", 0),
        "_width": F.array_size("header"),
        "_key_at": fallback_position.otherwise(key_position),
    }
    values = {}
    conditions = [F.array_size("fields").eqNullSafe(F.col("_width"))]
    for slot, data_type in slot_types.items():
        position = _header_position(
            {
                table: slots[slot].name
                for table, slots in table_slots.items()
                if slot in slots
            }
        )
        per_file[f"{slot}_at"] = (
            fallback_position.otherwise(position)
            if slot in fallback_slots
            else position
        )
        field = F.get("fields", F.col(f"{slot}_at"))
        values[slot] = csv_text.value(field, data_type)
        conditions.append(csv_text.is_valid_field(field, F.col(slot), data_type))

    key = csv_text.value(F.get("fields", F.col("_key_at")), LongType())
    is_record = F.isnotnull("record")
    is_valid = F.col("is_good")
    return _ValidationExpressions(
        per_file,
        values,
        is_good=evaluate_once(is_record & all_of(conditions)),
        verdict={"is_bad": is_record & ~is_valid, "row_key": F.when(is_valid, key)},
    )


def _header_position(column_by_table: Mapping[str, str]) -> Column:
    """Return the zero-based header index of each table's column, or null or -1 if not found."""
    column_map = F.create_map(
        *(F.lit(text) for entry in column_by_table.items() for text in entry)
    )
    column_name = column_map.cast("map<string, string>")[F.col("table_name")]
    return F.array_position("header", column_name).cast("int") - 1


def parse_typed_records(files: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Parse the records in one table's folder, keeping `file_path` and `modified_at`.

    Valid records have the declared columns. Bad records are flagged with `is_bad` and have their
    raw text in `record`.
    """
    table_files = files.where(F.col("file_path").startswith(f"{table}/"))
    records = validate_records(table_files, {table: schema}).where(
        F.col("record").isNotNull()
    )
    return records.select(*FILE_IDENTITY, "is_bad", "record", *declared_columns(schema))


def select_valid_rows(records: DataFrame) -> DataFrame:
    """Select the file path and declared columns of valid rows from `parse_typed_records`."""
    return records.where(~F.col("is_bad")).drop("modified_at", "is_bad", "record")


def bad_records(records: DataFrame) -> DataFrame:
    """Select the source file and raw text of bad records from `parse_typed_records`."""
    return records.where("is_bad").select(*FILE_IDENTITY, "record")


def read_table(
    files: DataFrame, table: str, schema: StructType, quarantine: Table
) -> DataFrame:
    """Return a table's valid rows and overwrite `quarantine` with its bad records."""
    records = parse_typed_records(files, table, schema)
    quarantine.replace(bad_records(records))
    return select_valid_rows(records)

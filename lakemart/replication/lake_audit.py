"""Audit reports for a lake of delivered CSV files: inventory, schema drift and skipped files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import csv_text
from lakemart.functions.paths import parse_batch_time, file_stem
from lakemart.functions.times import next_daily_run
from lakemart.operators.joins import lookup_join
from lakemart.operators.ordered import Ordered, last_before
from lakemart.replication.inferred import explode_fields, inferred_type
from lakemart.runtime import checkpoint
from lakemart.sources.csv_records import (
    Schemas,
    validate_records,
    get_latest_files,
    newest_path,
    split_records,
    filter_files_with_header,
)


def build_file_inventory(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Return one row per file with its path metadata, size, record counts and key range."""
    file_stats = (
        validate_records(files, schemas)
        .groupBy("file_path", "table_name", "size_bytes")
        .agg(
            F.count_if("is_good").alias("good_records"),
            F.count_if("is_bad").alias("bad_records"),
            F.min("row_key").alias("min_key"),
            F.max("row_key").alias("max_key"),
        )
    )
    table = F.col("table_name")
    stem = file_stem(F.col("file_path"))
    batch_at = parse_batch_time(table, stem)
    file_kind = F.when(stem == table, "snapshot").when(
        batch_at.isNotNull(), "increment"
    )
    return file_stats.select(
        "file_path",
        stem.alias("file_stem"),
        table,
        file_kind.otherwise("other").alias("file_kind"),
        batch_at.alias("batch_at"),
        "size_bytes",
        "good_records",
        "bad_records",
        "min_key",
        "max_key",
    )


def get_latest_file_keys(files: DataFrame, schemas: Schemas) -> DataFrame:
    """Return the keys and watermark of each table's latest file, without parsing older files."""
    valid_df = validate_records(get_latest_files(files), schemas).where("is_good")
    keys = checkpoint(
        valid_df.select("table_name", "file_path", "modified_at", "row_key")
    )
    watermarks = keys.groupBy("file_path").agg(F.max("row_key").alias("mark"))
    return lookup_join(keys, watermarks, ["file_path"])


def count_inferred_types(files: DataFrame) -> DataFrame:
    """Infer types per file, then count files and non-empty fields by table, column and type."""
    fields = explode_fields(split_records(filter_files_with_header(files)))
    types_per_file = fields.groupBy("table_name", "file_path", "column_name").agg(
        inferred_type(if_empty="empty").alias("inferred_type"),
        F.count_if(F.col("field") != "").alias("field_count"),
    )
    return types_per_file.groupBy("table_name", "column_name", "inferred_type").agg(
        F.count("*").alias("files"), F.sum("field_count").alias("field_count")
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report files that add, remove or reorder columns relative to the table's previous file."""
    headers = filter_files_with_header(files).withColumn(
        "header", csv_text.header(F.col("content"))
    )
    headers = checkpoint(headers.drop("content").distinct())
    ordered_headers = Ordered.split(
        headers, ["table_name"], ["modified_at", "file_path"]
    )
    header_pairs = ordered_headers.scan(
        previous=last_before(F.struct("file_path", "header"))
    ).rows
    current = F.col("header")
    previous = F.col("previous.header")

    def format_column_diff(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return header_pairs.where(current != previous).select(
        "file_path",
        "table_name",
        F.col("previous.file_path").alias("previous_path"),
        format_column_diff(current, previous).alias("added_columns"),
        format_column_diff(previous, current).alias("removed_columns"),
        (
            F.array_intersect(current, previous) != F.array_intersect(previous, current)
        ).alias("reordered"),
    )


def find_skipped_files(files: DataFrame, schemas: Schemas, run_hour: int) -> DataFrame:
    """Find the files that a daily latest-file-only load would skip, and count the lost keys.

    A key is lost if it appears in none of the files loaded for its table in any run.
    """
    run_cols = ["table_name", "run_at"]
    scheduled_files = filter_files_with_header(files).withColumn(
        "run_at", next_daily_run(F.col("modified_at"), run_hour)
    )
    latest_per_run = scheduled_files.groupBy(*run_cols).agg(
        newest_path().alias("read_instead")
    )
    keys = (
        validate_records(scheduled_files, schemas)
        .groupBy("file_path", *run_cols, "row_key")
        .agg(F.count_if("is_good").alias("good_records"))
    )
    keys = checkpoint(lookup_join(keys, latest_per_run, run_cols))
    was_read = F.col("file_path") == F.col("read_instead")
    loaded_keys = keys.where(was_read).select(
        "table_name", "row_key", F.lit(True).alias("loaded")
    )
    skipped_keys = lookup_join(
        keys.where(~was_read), loaded_keys.distinct(), ["table_name", "row_key"], "left"
    )
    return skipped_keys.groupBy("file_path", *run_cols, "read_instead").agg(
        F.sum("good_records").alias("good_records"),
        F.count_if(F.col("row_key").isNotNull() & F.col("loaded").isNull()).alias(
            "lost_keys"
        ),
    )

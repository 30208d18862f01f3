"""Load source backed by a data lake of CSV files from upstream systems."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.operators.joins import lookup_join
from lakemart.operators.marks import (
    INGESTION_TIME,
    NoIncrementalKeyError,
    filter_above_watermark,
    is_integral_type,
)
from lakemart.runtime import run_concurrently
from lakemart.sources.csv_records import (
    FILE_IDENTITY,
    Schemas,
    validate_records,
    declared_columns,
    value_columns,
    with_table_name,
)
from lakemart.sources.tables import Table, TableFolder

_FILE_COLUMNS = [*FILE_IDENTITY, "table_name", "first_column"]


class FileLake:
    """A load source backed by delivered CSV files.

    `screen` parses each file only once, into the typed `records` table under `location`.
    Everything else is derived from that table: the `quarantine` of bad records, the file `index`
    and the rows of every load. Changing a declared schema causes all files to be reparsed.
    """

    def __init__(self, files: DataFrame, schemas: Schemas, location: str):
        self.spark = files.sparkSession
        self._files = files
        self._schemas = schemas
        table_folder = TableFolder(self.spark, location)
        self.records = table_folder.table("parsed_records")
        self.quarantine = table_folder.table("quarantine")
        self.index = table_folder.table("file_index")
        self._summaries: dict[str, Row] = {}

    def tables(self) -> list[str]:
        """List the tables that have at least one file, using only the file paths."""
        names = with_table_name(self._files).select("table_name").distinct().collect()
        return sorted(name for (name,) in names)

    def screen(self) -> list[str]:
        """Parse and index new files, and quarantine their bad records.

        Returns the tables that have a file with a header, so that a blank upload cannot truncate
        a target table.
        """
        schema_signature = repr(
            sorted((table, s.simpleString()) for table, s in self._schemas.items())
        )
        self._catch_up()
        if self.records.note("declared") != schema_signature:
            self.records.replace(self._parsed(self._files), declared=schema_signature)
        elif (new_files := self._unseen_files()) is not None:
            self.records.append(self._parsed(new_files))
        self._catch_up()
        self._summaries = {row.table_name: row for row in self._summary().collect()}
        return sorted(
            table for table, summary in self._summaries.items() if summary.files_read
        )

    def summary(self) -> DataFrame:
        """Return the file counts, bad record count, watermark and key column per parsed table."""
        return self._summary().drop("files_gone", "newest_path")

    def mark(self, table: str) -> int | None:
        """Return a table's watermark, the maximum key of its valid records. Call `screen` first."""
        if table in self._schemas and not is_integral_type(
            self._schemas[table][0].dataType
        ):
            raise NoIncrementalKeyError(f"The key of {table} is not a whole number")
        return self._summaries[table].mark

    def read(
        self, table: str, above: int | None = None, latest_only: bool = False
    ) -> DataFrame:
        """Read a table's valid records, excluding those from deleted files. Call `screen` first."""
        summary = self._summaries[table]
        valid_records = self.records.read().where(
            (F.col("table_name") == table) & F.col("is_good")
        )
        if latest_only:
            valid_records = valid_records.where(
                F.col("file_path") == summary.newest_path
            )
        if summary.files_gone:
            deleted_files = self.index.read().join(self._files, FILE_IDENTITY, "anti")
            valid_records = lookup_join(
                valid_records,
                deleted_files.select(*FILE_IDENTITY),
                FILE_IDENTITY,
                "anti",
            )
        if table in self._schemas:
            return filter_above_watermark(
                valid_records.select(*declared_columns(self._schemas[table])), above
            )
        return filter_above_watermark(
            valid_records.select(F.col("row_key").alias(_infer_key_name(summary))),
            above,
        )

    def _summary(self) -> DataFrame:
        current_files = self._files.select(*FILE_IDENTITY, F.lit(True).alias("present"))
        indexed_files = self.index.read().join(current_files, FILE_IDENTITY, "left")
        is_present = F.col("present")
        has_header = F.isnotnull("first_column")
        sort_key = F.when(is_present & has_header, F.struct("modified_at", "file_path"))
        table_stats = indexed_files.groupBy("table_name").agg(
            F.count_if(is_present & has_header).alias("files_read"),
            F.count_if(is_present & ~has_header).alias("files_skipped"),
            F.sum(F.when(is_present, F.col("bad_records"))).alias("rows_rejected"),
            F.max(F.when(is_present, F.col("max_key"))).alias("mark"),
            F.min_by("first_column", sort_key).alias("first_column"),
            F.count_if(is_present.isNull()).alias("files_gone"),
            F.max_by("file_path", sort_key).alias("newest_path"),
        )
        return table_stats.where("files_read + files_skipped > 0")

    def _unseen_files(self) -> DataFrame | None:
        """Return unindexed files, if any, using metadata to skip files older than all of them."""
        new_files = self._files.join(self.index.read(), FILE_IDENTITY, "anti")
        min_mtime = new_files.agg(F.min("modified_at")).first()[0]
        return (
            new_files.where(F.col("modified_at") >= timestamp_ntz_literal(min_mtime))
            if min_mtime
            else None
        )

    def _parsed(self, files: DataFrame) -> DataFrame:
        """Parse records, keeping the raw text of bad ones, and sort each partition by table."""
        bad_record_text = F.when(F.col("is_bad"), F.col("record")).alias("record")
        columns = [
            *_FILE_COLUMNS,
            "is_good",
            "row_key",
            bad_record_text,
            *value_columns(self._schemas),
        ]
        validated = validate_records(files, self._schemas)
        return validated.select(*columns).sortWithinPartitions("table_name")

    def _catch_up(self) -> None:
        """Sync `quarantine` and `index` with `records`, including after an interrupted run."""
        records_version = self.records.version
        if records_version is None:
            return

        def sync_table(
            table: Table, transform: Callable[[DataFrame], DataFrame]
        ) -> None:
            notes = {"records_version": records_version.number, **records_version.notes}
            synced_version = table.note("records_version")
            if table.note("declared") != notes["declared"]:
                table.replace(transform(self.records.read()), **notes)
            elif synced_version != records_version.number:
                table.append(
                    transform(self.records.difference(synced_version).added), **notes
                )

        derived_tables = {
            self.quarantine: _select_bad_records,
            self.index: _build_file_index,
        }
        run_concurrently(
            self.spark, [partial(sync_table, *pair) for pair in derived_tables.items()]
        )


def _select_bad_records(records: DataFrame) -> DataFrame:
    return records.where(F.isnotnull("record")).select(
        *FILE_IDENTITY, "table_name", "record"
    )


def _build_file_index(records: DataFrame) -> DataFrame:
    aggregations = [
        F.count("record").alias("bad_records"),
        F.max("row_key").alias("max_key"),
    ]
    return records.groupBy(*_FILE_COLUMNS).agg(*aggregations)


def _infer_key_name(summary: Row) -> str:
    """Name an undeclared table's key after its oldest file's first column, if that is usable."""
    name = summary.first_column
    return name if name and name.lower() != INGESTION_TIME else "row_key"

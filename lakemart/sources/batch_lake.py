"""The CSV lake that the extract jobs write: `<table>/<table>_<yyyyMMddHHmmss>/part-*.csv`.

A batch is written to a hidden staging directory and committed by renaming it. A table consists of
its latest snapshot and subsequent incremental batches, so committing a snapshot also supersedes
all older batches. Files for large tables are gzipped and end in `.csv.gz`.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from lakemart.functions.times import to_naive_utc
from lakemart.operators.joins import union_all
from lakemart.operators.marks import (
    Watermark,
    NoIncrementalKeyError,
    filter_above_watermark,
    max_key,
    has_incremental_key,
    is_ahead,
    parse_watermark,
)
from lakemart.runtime import write_with_metrics
from lakemart.sources.csv_files import read_csv, write_csv
from lakemart.sources.files import Folder, encode_folder_name, name_of_folder

_SUMMARY_FILE = "_batch.json"


@dataclass(frozen=True)
class Batch:
    """Batch metadata, collected during the write and stored alongside the data files.

    `mark` is the table's watermark as of this batch, so finding it needs no older summary files.
    """

    label: str
    is_snapshot: bool
    schema: dict
    rows: int
    mark: Watermark | None


class BatchLake:
    """A lake of typed CSV batches. Watermarks and listings come from the batch summary files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def tables(self) -> list[str]:
        """List the tables that have a committed batch."""
        summary_paths = Folder(self.spark, self.location).paths_like(
            f"*/*/{_SUMMARY_FILE}"
        )
        return sorted(
            {name_of_folder(path.partition("/")[0]) for path in summary_paths}
        )

    def holds(self, table: str) -> bool:
        """Return whether the table has a committed batch."""
        return bool(self._labels(table))

    def batches(self, table: str) -> list[Batch]:
        """List the table's active batches, oldest first."""
        return list(self._newest_first(table))[::-1]

    def retired_folders(self, table: str) -> list[str]:
        """List batch directories superseded by a snapshot. They are unused and safe to expire."""
        active_labels = {batch.label for batch in self.batches(table)}
        return [
            self._path(table, label)
            for label in self._labels(table)
            if label not in active_labels
        ]

    def retired_batches(self) -> list[str]:
        """List the `retired_folders` of all tables, relative to the lake root."""
        paths = (
            path for table in self.tables() for path in self.retired_folders(table)
        )
        return [path.removeprefix(f"{self.location}/") for path in paths]

    def mark(self, table: str) -> Watermark | None:
        """Return the maximum key across the table's batches. Raises if the key isn't numeric."""
        latest_batch = next(self._newest_first(table), None)
        if latest_batch and not isinstance(
            StructType.fromJson(latest_batch.schema)[0].dataType, NumericType
        ):
            raise NoIncrementalKeyError(f"The key of {table} is not a number")
        return latest_batch and latest_batch.mark

    def screen(self) -> list[str]:
        """Return all tables. Batches are written from typed rows, so nothing needs quarantining."""
        return self.tables()

    def read(
        self, table: str, above: Watermark | None = None, latest_only: bool = False
    ) -> DataFrame:
        """Read a table, pruning older batches whose watermark is at or below `above`."""
        batches = self._newest_first(table)
        latest_batch = next(batches, None)
        if latest_batch is None:
            raise FileNotFoundError(f"No batch of {table} in {self.location}")
        older_batches = takewhile(
            lambda batch: above is None or is_ahead(batch.mark, above), batches
        )
        older_to_read = [] if latest_only else list(older_batches)[::-1]
        scans = []
        for schema, batch_group in groupby(
            [*older_to_read, latest_batch], lambda batch: batch.schema
        ):
            paths = [self._path(table, batch.label) for batch in batch_group]
            scans.append(read_csv(self.spark, paths, StructType.fromJson(schema)))
        return filter_above_watermark(union_all(scans), above)

    def write_snapshot(self, table: str, df: DataFrame, run_at: datetime) -> Batch:
        """Replace the table with a full snapshot. A retried run reuses its committed snapshot."""
        latest_batch = next(self._newest_first(table), None)
        if (
            latest_batch
            and latest_batch.is_snapshot
            and latest_batch.label == _format_batch_label(table, run_at)
        ):
            return latest_batch
        return self._write(table, df, run_at, is_snapshot=True)

    def write_increment(self, table: str, df: DataFrame, run_at: datetime) -> Batch:
        """Append an incremental batch, creating the table directory if it is missing."""
        return self._write(table, df, run_at, is_snapshot=False)

    def _write(
        self, table: str, df: DataFrame, run_at: datetime, is_snapshot: bool
    ) -> Batch:
        label = _format_batch_label(table, run_at)
        latest_label = max(self._labels(table), default="")
        if label <= latest_label:
            raise FileExistsError(
                f"Batch {label} must be later than the existing {latest_label}"
            )
        table_dir = self._folder(table)
        staging_subdir = f"_drafts/{uuid.uuid4().hex}"
        staging_dir = Folder(self.spark, f"{table_dir.path}/{staging_subdir}")
        watermark_expr = max_key(df) if has_incremental_key(df) else F.max(F.lit(None))
        write_fn = partial(write_csv, folder=staging_dir.path)
        metrics = write_with_metrics(
            df, write_fn, count=F.count("*"), mark=watermark_expr
        )
        watermark = parse_watermark(metrics["mark"])
        previous_watermark = None if is_snapshot else self.mark(table)
        watermark = (
            watermark if is_ahead(watermark, previous_watermark) else previous_watermark
        )
        schema = df.schema.toNullable().jsonValue()
        batch = Batch(label, is_snapshot, schema, metrics["count"], watermark)
        staging_dir.create_text(_SUMMARY_FILE, json.dumps(asdict(batch), default=str))
        table_dir.publish(staging_subdir, encode_folder_name(label))
        return batch

    def _newest_first(self, table: str) -> Iterator[Batch]:
        """Yield batches newest first, through the latest snapshot, reading summaries lazily."""
        for label in reversed(self._labels(table)):
            summary_json = Folder(self.spark, self._path(table, label)).read_text(
                _SUMMARY_FILE
            )
            summary = json.loads(summary_json)
            yield Batch(**summary | {"mark": parse_watermark(summary["mark"])})
            if summary["is_snapshot"]:
                return

    def _folder(self, table: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{encode_folder_name(table)}")

    def _labels(self, table: str) -> list[str]:
        names = self._folder(table).names()
        return [name_of_folder(name) for name in names if not name.endswith(".csv")]

    def _path(self, table: str, label: str) -> str:
        return (
            f"{self.location}/{encode_folder_name(table)}/{encode_folder_name(label)}"
        )


def _format_batch_label(table: str, run_at: datetime) -> str:
    return f"{table}_{to_naive_utc(run_at):%Y%m%d%H%M%S}"

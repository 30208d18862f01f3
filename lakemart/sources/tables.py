"""Versioned Parquet tables with atomic commits.

Overwriting plain Parquet deletes the old rows before the new ones exist. Instead, each change is
written to a new folder and committed with a small version file that lists the table's data paths.
If a job fails before committing, the previous version stays readable. Each table supports a
single writer.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from lakemart.functions.columns import quoted
from lakemart.operators.key_set import KeySet
from lakemart.operators.marks import (
    Watermark,
    filter_above_watermark,
    compute_watermark,
)
from lakemart.operators.upsert import validate_same_columns
from lakemart.runtime import checkpoint, write_with_metrics
from lakemart.sources.files import Folder, encode_folder_name, name_of_folder

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
Note = str | int

# Named like a partition so that partition discovery works across multiple write folders.
_WRITE_PREFIX = "write_id=w"
# Maximum rows per file in a clustered table, since a merge rewrites whole files.
CLUSTERED_FILE_ROWS = 1_000_000
# Every `COMPACT_EVERY` versions, a merge also compacts small files so they don't accumulate.
COMPACT_EVERY, _SMALL_FILE_BYTES = 64, 1 << 20


@dataclass(frozen=True)
class Version:
    """A table snapshot. `paths` are relative to the table root; `notes` track job progress."""

    number: int
    schema: dict
    split_by: list[str]
    paths: list[str]
    notes: dict[str, Note]


class TableDiff(NamedTuple):
    """Rows from the files added and removed between two versions. Rewritten rows are in both."""

    added: DataFrame
    removed: DataFrame


class Table:
    """A versioned Parquet table, optionally partitioned by the `split_by` columns.

    With `cluster_by`, every write produces bounded-size files sorted by those columns, so that
    later merges touch few files.

    Every write accepts `notes`, metadata that is committed atomically with the data. After a
    restart, a job uses it to determine which batches were already written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        split_by: Sequence[str] = (),
        cluster_by: str | Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._split_by = list(split_by)
        self._cluster_by = [cluster_by] if isinstance(cluster_by, str) else cluster_by
        self._versions = Folder(spark, f"{self.location}/_versions")
        self._known: Version | None = None

    @property
    def version(self) -> Version | None:
        """The current version, or None if the table was never written."""
        if self._known is None or self._versions.has(
            _version_file(self._known.number + 1)
        ):
            version_files = self._versions.names()
            self._known = self._load(version_files[-1]) if version_files else None
        return self._known

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version is not None

    def note(self, name: str) -> Note | None:
        """Return the latest committed value of a metadata entry, or None if it is unset."""
        version = self.version
        return version.notes.get(name) if version else None

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes don't affect it."""
        version = (
            self._current() if number is None else self._load(_version_file(number))
        )
        return self._scan(version, version.paths)

    def difference(self, number: int) -> TableDiff:
        """Return the changes since the given version, reading only the changed files."""
        versions = [self._current(), self._load(_version_file(number))]
        current_files, old_files = (
            set(map(_relative_path, self._scan(v, v.paths).inputFiles()))
            for v in versions
        )
        return TableDiff(
            *map(
                self._scan,
                versions,
                (current_files - old_files, old_files - current_files),
            )
        )

    def sql(self) -> str:
        """Return SQL that reads the current version from any session. Unpartitioned tables only."""
        folder = Folder(self.spark, self.location).qualified_path
        version = self._current()
        columns = ", ".join(map(quoted, StructType.fromJson(version.schema).names))
        path_glob = f"{folder}/{{{','.join(version.paths)}}}"
        return f"SELECT {columns} FROM parquet.{quoted(path_glob)}"

    def clustered(self, *columns: str) -> "Table":
        """Return a handle to the same table that clusters writes by `columns`."""
        return Table(self.spark, self.location, self._split_by, columns)

    def rows_like(self, batch: DataFrame, key: str) -> DataFrame:
        """Return the existing rows whose key appears in the batch."""
        return KeySet(batch, key).matching(self.read())

    def mark(self) -> Watermark | None:
        """Return the watermark, the maximum value of the first column.

        The latest write usually contains it. Earlier files are only scanned for greater values,
        so their Parquet statistics normally let Spark skip them without reading any rows.
        """
        version = self._current()
        *earlier_paths, latest_path = version.paths
        watermark = compute_watermark(self._scan(version, [latest_path])).first().mark
        if not earlier_paths:
            return watermark
        higher = (
            compute_watermark(
                filter_above_watermark(self._scan(version, earlier_paths), watermark)
            )
            .first()
            .mark
        )
        return watermark if higher is None else higher

    def replace(self, rows: DataFrame, **notes: Note) -> DataFrame:
        """Overwrite the table's schema and data, and return the rows as written."""
        repartitioned = (
            rows if self._cluster_by else _repartition_for_write(rows, self._split_by)
        )
        return self.replace_arranged(repartitioned, **notes)

    def replace_arranged(self, rows: DataFrame, **notes: Note) -> DataFrame:
        """Like `replace`, but skip the shuffle for rows that are already grouped by partition."""
        previous = self.version
        number, previous_notes = (
            (previous.number, previous.notes) if previous else (0, {})
        )
        base = Version(
            number, rows.schema.jsonValue(), self._split_by, [], previous_notes
        )
        paths = [self._write(base, rows)]
        self._commit(base, paths, notes)
        return self._scan(base, paths)

    def append(self, rows: DataFrame, **notes: Note) -> None:
        """Append rows, creating the table if it doesn't exist."""
        base = self.version
        if base is None:
            self.replace(rows, **notes)
        else:
            new_path = self._write(base, self._new_rows(rows, base))
            self._commit(base, [*base.paths, new_path], notes)

    def replace_where(self, condition: Column, rows: DataFrame, **notes: Note) -> None:
        """Delete the rows matching `condition` and insert `rows`, rewriting only affected files."""
        base = self.version
        if base is None:
            self.replace(rows, **notes)
            return
        rows = self._new_rows(rows, base)
        affected_files, unchanged_paths = self._files_holding(
            base, lambda df: df.where(condition)
        )
        retained_rows = self._scan(base, affected_files).where(
            ~condition.eqNullSafe(True)
        )
        self._commit(
            base,
            [*unchanged_paths, self._write(base, retained_rows.unionByName(rows))],
            notes,
        )

    def replace_keys(self, keys: KeySet, rows: DataFrame, **notes: Note) -> None:
        """Delete the rows matching `keys` and insert `rows`, rewriting only affected files."""
        base = self._current()
        new_path = self._write(base, self._new_rows(rows, base))
        self._commit(base, [*self._paths_without(base, keys), new_path], notes)

    def merge(
        self,
        batch: DataFrame,
        key: str,
        combine: MergeFn | None = None,
        bulk: bool = False,
        **notes: Note,
    ) -> None:
        """Upsert a batch by key, rewriting only the files that contain matching rows.

        Matched rows are replaced by the whole batch or, if given, by `combine(matched, batch)`.
        With `combine`, the batch is evaluated more than once and must be deterministic.

        Use `bulk` when combining a large batch. Matched rows are fetched only once, unmatched
        rows aren't sorted together with the batch, and `combine` must return its rows already
        grouped by partition.
        """
        base = self.version
        if base is None:
            self.replace(combine(batch.limit(0), batch) if combine else batch, **notes)
        elif combine:
            keys = KeySet(batch, key)
            paths = self._paths_without(
                base, keys, lambda matched: combine(matched, batch), bulk
            )
            self._commit(base, paths, notes)
        else:
            # Read the keys from the written batch, in case the source changes in the meantime.
            new_path = self._write(base, self._new_rows(batch, base))
            keys = KeySet(self._scan(base, [new_path]), key)
            self._commit(base, [*self._paths_without(base, keys), new_path], notes)

    def retired_files(self, keep_versions: int = 7) -> list[str]:
        """List old data files that can expire because no retained version references them."""
        versions = [self._load(name) for name in self._versions.names()]
        live_paths = {
            path for version in versions[-keep_versions:] for path in version.paths
        }
        folders = {
            _get_write_folder(path) for version in versions for path in version.paths
        } - live_paths
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = (
            set(map(_relative_path, reader.load(self.location).inputFiles()))
            - live_paths
        )
        return sorted(
            f"{self.location}/{file}"
            for file in files
            if _get_write_folder(file) in folders
        )

    def _current(self) -> Version:
        version = self.version
        if version is None:
            raise FileNotFoundError(f"No table at {self.location}")
        return version

    def _load(self, name: str) -> Version:
        return Version(**json.loads(self._versions.read_text(name)))

    def _scan(self, version: Version, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self._scan(version, version.paths[-1:]).where(F.lit(False))
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        locations = [f"{self.location}/{path}" for path in sorted(paths)]
        if not version.split_by:
            return reader.parquet(*locations)
        rows = reader.option("basePath", self.location).parquet(*locations)
        return rows.selectExpr(*map(quoted, schema.names))

    def _files_holding(
        self, version: Version, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple[set[str], list[str]]:
        """Return the files with rows matching `filter_fn`, and paths covering all other files."""
        df = self._scan(version, version.paths)
        with_metadata = df.selectExpr(
            "*", "_metadata.file_path _file", "_metadata.file_size _bytes"
        )
        matches = filter_fn(with_metadata).select("_file")
        files = {_relative_path(uri) for (uri,) in matches.distinct().collect()}
        folders = {_get_write_folder(file) for file in files}
        unchanged_paths = [
            path for path in version.paths if _get_write_folder(path) not in folders
        ]
        unmatched_files = set(map(_relative_path, df.inputFiles())) - files
        return files, unchanged_paths + sorted(
            file for file in unmatched_files if _get_write_folder(file) in folders
        )

    def _paths_without(
        self,
        base: Version,
        keys: KeySet,
        replace_fn: Callable[[DataFrame], DataFrame] | None = None,
        bulk: bool = False,
    ) -> list[str]:
        """Rewrite the files that contain any of `keys` and return the table's updated paths.

        Matched rows are deleted or, if `replace_fn` is given, replaced by its output.
        """
        keys = keys.narrowed_to(self._scan(base, base.paths))
        should_compact = base.number % COMPACT_EVERY == 0

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            if not should_compact:
                return keys.matching(df)
            return keys.matching(df).union(
                df.where(F.col("_bytes") < _SMALL_FILE_BYTES)
            )

        affected_files, unchanged_paths = self._files_holding(
            base, filter_affected_rows
        )
        if not affected_files and replace_fn is None:
            return unchanged_paths
        existing_rows = self._scan(base, affected_files)
        matched_rows = keys.matching(existing_rows) if replace_fn else None
        if bulk:
            matched_rows = checkpoint(matched_rows)
            # Keep only the matched keys, since the rewrite tasks don't need newly inserted ones.
            keys = keys.taken_from(matched_rows)
        rows = keys.others(existing_rows)
        if not keys.is_small and not self._cluster_by:
            # The join shuffles the rows. Restore their order so later merges touch few files.
            row_position = F.struct(
                F.xxhash64("_metadata.file_name"), "_metadata.row_index"
            )
            rows = keys.others(existing_rows.withColumn("_place", row_position))
            rows = rows.repartitionByRange(*base.split_by, "_place").drop("_place")
        # Broadcasting the keys preserves the order of the retained rows, which avoids a shuffle.
        is_sorted = keys.is_small and (bulk or not replace_fn) and not should_compact
        if replace_fn:
            new_rows = self._new_rows(replace_fn(matched_rows), base, arranged=bulk)
            rows = rows.unionByName(
                self._clustered(base, new_rows) if is_sorted else new_rows
            )
        return [*unchanged_paths, self._write(base, rows, is_sorted)]

    def _new_rows(
        self, rows: DataFrame, version: Version, arranged: bool = False
    ) -> DataFrame:
        """Prepare `rows` for writing. Raises if their columns don't match the table schema."""
        schema = StructType.fromJson(version.schema)
        validate_same_columns(schema, rows.schema)
        rows = rows.selectExpr(*map(quoted, schema.names))
        return (
            rows
            if arranged or self._cluster_by
            else _repartition_for_write(rows, version.split_by)
        )

    def _clustered(self, base: Version, rows: DataFrame) -> DataFrame:
        return (
            rows.orderBy(*base.split_by, *self._cluster_by)
            if self._cluster_by
            else rows
        )

    def _write(self, base: Version, rows: DataFrame, is_sorted: bool = False) -> str:
        """Write rows to a new folder, which stays invisible to readers until it is committed."""
        folder = _WRITE_PREFIX + uuid.uuid4().hex
        writer = rows.write
        if self._cluster_by:
            sorted_rows = rows if is_sorted else self._clustered(base, rows)
            writer = sorted_rows.write.option("maxRecordsPerFile", CLUSTERED_FILE_ROWS)
        writer.partitionBy(base.split_by).parquet(f"{self.location}/{folder}")
        return folder

    def _commit(self, base: Version, paths: list[str], notes: dict[str, Note]) -> None:
        """Commit the version after `base`. Fails if another writer has already committed it."""
        version = Version(
            base.number + 1, base.schema, base.split_by, paths, base.notes | notes
        )
        self._versions.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version


class TableFolder:
    """A folder of versioned tables, used as a warehouse or a replication target."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(
        self,
        name: str,
        split_by: Sequence[str] = (),
        cluster_by: str | Sequence[str] = (),
    ) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(
            self.spark,
            f"{self.location}/{encode_folder_name(name)}",
            split_by,
            cluster_by,
        )

    def tables(self) -> list[str]:
        """List the names of existing tables."""
        names = map(name_of_folder, Folder(self.spark, self.location).names())
        return [name for name in names if self.table(name).exists()]

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(table).read()

    def mark(self, table: str) -> Watermark | None:
        """Return a table's maximum key, or None if it doesn't exist. Raises if it is unreadable."""
        target = self.table(table)
        return target.mark() if target.exists() else None

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite a table's schema and data, and return the number of rows written."""
        return write_with_metrics(rows, self.table(table).replace, count=F.count("*"))[
            "count"
        ]

    def append(self, table: str, rows: DataFrame) -> int:
        """Append `rows` atomically and return the number of rows written."""
        return write_with_metrics(rows, self.table(table).append, count=F.count("*"))[
            "count"
        ]


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


def _relative_path(uri: str) -> str:
    return unquote(uri[uri.rindex(_WRITE_PREFIX) :])


def _get_write_folder(path: str) -> str:
    return path.partition("/")[0]


def _repartition_for_write(rows: DataFrame, split_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to limit file counts while splitting skewed partitions.

    Boolean columns are skipped: they only make each task write two files, which isn't worth a
    shuffle.
    """
    partition_columns = [
        name for name in split_by if rows.schema[name].dataType != BooleanType()
    ]
    return rows.hint("rebalance", *partition_columns) if partition_columns else rows

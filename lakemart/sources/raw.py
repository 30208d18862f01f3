"""Raw input tables: a folder with one `<name>.parquet` file or dataset per table."""

from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemart.functions.columns import quoted
from lakemart.functions.times import timestamp_ntz_sql
from lakemart.operators.marks import (
    Watermark,
    filter_above_watermark,
    compute_watermark,
)
from lakemart.sources.files import Folder

_SUFFIX = ".parquet"

# Schema inference triggers a separate Spark job, so cache the schemas of unchanged files.
_file_schemas: dict[tuple[str, int, int], StructType] = {}


class RawTables(Mapping[str, DataFrame]):
    """A mapping of a folder's table names to DataFrames, also usable as a replication source.

    `names` restricts which tables are listed. `landed_at` lists the candidate arrival timestamp
    columns, of which a table has at most one. `keys` overrides a table's key by moving the given
    column to the first position.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Sequence[str] | None = None,
        landed_at: Sequence[str] = ("_landed_at",),
        keys: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._names = names
        self._landed_at = landed_at
        self._keys = keys or {}
        self._landed_by: datetime | None = None
        self._schemas: dict[str, StructType] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables())

    def __len__(self) -> int:
        return len(self.tables())

    def as_of(self, timestamp: datetime) -> "RawTables":
        """Return a point-in-time view. Tables without an arrival timestamp are not filtered."""
        snapshot = copy(self)
        snapshot._landed_by = timestamp
        return snapshot

    def tables(self) -> list[str]:
        """Return the configured table names, defaulting to all tables in the folder."""
        if self._names is not None:
            return list(self._names)
        names = self._folder.names()
        return [name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)]

    def mark(self, table: str) -> Watermark | None:
        """Return a table's watermark, the maximum value of its first column."""
        return compute_watermark(self.read(table)).first().mark

    def read(self, table: str, above: Watermark | None = None) -> DataFrame:
        """Read a table, optionally keeping only rows whose key is above a watermark."""
        df = self._scan(table + _SUFFIX)
        if self._landed_by:
            df = df.where(self._has_landed(df))
        if table in self._keys:
            non_key_columns = [name for name in df.columns if name != self._keys[table]]
            df = df.selectExpr(*map(quoted, [self._keys[table], *non_key_columns]))
        return filter_above_watermark(df, above)

    def sql(self, table: str) -> str:
        """Return SQL equivalent to `read` that queries the files directly from any session."""
        df = self.read(table)
        path = f"{self._folder.qualified_path}/{table}{_SUFFIX}"
        columns = ", ".join(map(quoted, df.columns))
        return (
            f"SELECT {columns} FROM parquet.{quoted(path)} WHERE {self._has_landed(df)}"
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream. The table must be a folder of Parquet files."""
        reader = self.spark.readStream.schema(self.read(table).schema)
        return reader.parquet(f"{self._folder.path}/{table}{_SUFFIX}")

    def _has_landed(self, df: DataFrame) -> str:
        landed_at = next((name for name in self._landed_at if name in df.columns), None)
        if self._landed_by is None or landed_at is None:
            return "true"
        return f"{quoted(landed_at)} <= {timestamp_ntz_sql(self._landed_by)}"

    def _scan(self, name: str) -> DataFrame:
        path = f"{self._folder.path}/{name}"
        if name not in self._schemas:
            self._schemas[name] = self._infer_schema(name, path)
        return self.spark.read.schema(self._schemas[name]).parquet(path)

    def _infer_schema(self, name: str, path: str) -> StructType:
        if not self._folder.has(name):
            raise KeyError(f"No table at {path}")
        fingerprint = self._folder.file_stamp(name)
        if fingerprint is None:
            return self.spark.read.parquet(path).schema
        cache_key = (path, *fingerprint)
        if cache_key not in _file_schemas:
            _file_schemas[cache_key] = self.spark.read.parquet(path).schema
        return _file_schemas[cache_key]

"""Protocols for the sources, lakes and targets used by replication jobs.

A table's key is its first column. A numeric key is assumed to increase as rows are added, and its
watermark is the maximum key stored at an endpoint. Tables with a non-numeric key have no watermark
and are copied in full.
"""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.marks import Watermark

# Monitoring views that database extensions create alongside user tables.
SYSTEM_TABLES = ("pg_buffercache", "pg_stat_statements")


class Source(Protocol):
    """A replication source: a `Database` or `RawTables`."""

    def tables(self) -> list[str]:
        """Return the names of all tables."""

    def mark(self, table: str) -> Watermark | None:
        """Return the table's maximum key. Raises `NoIncrementalKeyError` if it is not numeric."""

    def read(self, table: str, above: Watermark | None = None) -> DataFrame:
        """Read a table, optionally only the rows with a key above a watermark."""


class Lake(Protocol):
    """A CSV staging area: a `BatchLake` or a `FileLake`. Call `screen` before reading from it."""

    spark: SparkSession

    def tables(self) -> list[str]:
        """Return the names of all tables that have at least one file."""

    def screen(self) -> list[str]:
        """Quarantine malformed records and return the tables that have readable data."""

    def mark(self, table: str) -> Watermark | None:
        """Return the maximum key among the table's valid records."""

    def read(
        self, table: str, above: Watermark | None = None, latest_only: bool = False
    ) -> DataFrame:
        """Read valid records, optionally only those above a watermark or in the latest batch."""


class Target(Protocol):
    """A replication target: a `Database` or a `TableFolder`."""

    def tables(self) -> list[str]:
        """Return the names of all tables."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def mark(self, table: str) -> Watermark | None:
        """Return the maximum key, or None if the table is missing. Raises if it is unreadable."""

    def replace(self, table: str, rows: DataFrame) -> int:
        """Atomically overwrite a table and return the number of rows written."""

    def append(self, table: str, rows: DataFrame) -> int:
        """Atomically append `rows` and return their count, creating the table if needed."""


def list_replicated_tables(source: Source, exclude: Collection[str]) -> list[str]:
    """List the source tables that are not excluded."""
    return [table for table in source.tables() if table not in exclude]

"""Shared CLI options and helpers that build sources and targets from the parsed arguments."""

import json
from argparse import Namespace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakemart.cli.named import named_queries
from lakemart.functions.times import to_naive_utc
from lakemart.quality.freshness import FreshnessThresholds, FreshnessRule
from lakemart.replication.endpoints import SYSTEM_TABLES, Source, Target
from lakemart.replication.schemas import get_declared_schemas
from lakemart.sources.csv_records import Schemas
from lakemart.sources.jdbc import Database
from lakemart.sources.raw import RawTables
from lakemart.sources.tables import TableFolder
from lakemart.star import (
    CURRENCY_LOOKUP,
    DELIVERED_TABLES,
    MEMBER_DIMENSIONS,
    RAW_STAR,
    Dimension,
    Tables,
)

_DIMENSIONS = {dimension.name: dimension for dimension in MEMBER_DIMENSIONS}


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parse_timestamp(text: str) -> datetime:
    return to_naive_utc(
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _read_rules_file(path: str) -> dict[str, FreshnessRule]:
    def build_rule(
        stamp: str = "_synced_at", warn_hours=None, error_hours=None
    ) -> FreshnessRule:
        thresholds = (
            None if hours is None else _parse_hours(hours)
            for hours in (warn_hours, error_hours)
        )
        return FreshnessRule(stamp, FreshnessThresholds(*thresholds))

    return {
        table: build_rule(**settings)
        for table, settings in _read_json_file(path).items()
    }


def _build_database_options(prefix: str, folder: str) -> dict[str, dict]:
    return {
        f"--{prefix}": {"required": True, "help": f"a JDBC URL or {folder}"},
        f"--{prefix}-schema": {
            "help": "the database schema, if not the connection's own"
        },
        f"--{prefix}-properties": {
            "type": _read_json_file,
            "help": "a JSON file of JDBC properties",
        },
        "--connections": {"type": int, "default": 8, "help": "per database table"},
    }


SOURCE = _build_database_options("source", "a folder of <table>.parquet")
TARGET = _build_database_options("target", "a folder for stored tables")
TARGET_FOLDER = {"--target": {"required": True, "help": "a folder for stored tables"}}
EXCLUDE = {
    "--exclude": {"nargs": "*", "default": SYSTEM_TABLES, "help": "tables to leave out"}
}
LAKE = {"--lake": {"required": True, "help": "the folder of the CSV lake"}}
RAW = SOURCE | {
    "--sync-column": {"default": "_synced_at", "help": "the replicator's stamp"}
}
DATA = {"--data": {"required": True, "help": "a folder of <table>.parquet"}}
WAREHOUSE = {
    "--warehouse": {"required": True, "help": "the folder of the stored tables"}
}
FULL = {
    "--full": {
        "action": "store_true",
        "help": "replace everything instead of adding to it",
    }
}
RUN_AT = {
    "--run-at": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "the run's time in UTC",
    }
}
LOOK_BACK = {
    "--look-back-hours": {
        "type": _parse_hours,
        "help": "also load unknown sales this late",
    }
}
FILES = {
    "--files": {"required": True, "help": "a folder of <table>/*.csv"},
    "--schemas": {
        "type": _read_json_file,
        "help": "a JSON file with each table's columns as DDL",
    },
}
TABLE = {"--table": {"required": True, "help": "one of the declared tables"}}
PARTITION_COLUMN = {
    "--month-of": {"required": True, "help": "the date or time column to split by"}
}
SCREENING = {
    "--screening": {"required": True, "help": "a folder for parsed and bad records"}
}
POLL_INTERVAL = {"--every": {"help": "keep polling, e.g. '5 minutes'"}}
DATE_RANGE = {
    name: {"type": date.fromisoformat, "help": "YYYY-MM-DD"}
    for name in ("first", "last")
}
DIMENSION = {"dimension": {"choices": list(_DIMENSIONS)}}
SAMPLE_FRACTION = {
    "--share": {"type": float, "default": 0.1, "help": "the share of customers to keep"}
}
FRESHNESS_THRESHOLDS = {
    "--warn-hours": {"type": _parse_hours, "default": "1"},
    "--error-hours": {"type": _parse_hours, "default": "24"},
}
FRESHNESS_RULES = {
    "--rules": {
        "required": True,
        "type": _read_rules_file,
        "help": "a JSON file with each table's stamp, warn_hours and error_hours",
    }
}
INFER_SCHEMA = {
    "--infer": {
        "action": "store_true",
        "help": "load all columns in full, inferring types",
    }
}
SCHEMA = {
    "--schema": {
        "required": True,
        "help": "the schema of Spark's catalog to publish in",
    }
}
QUERY_NAME = {"name": {"choices": sorted(named_queries()), "metavar": "NAME"}}
COMMON_OPTIONS = {
    "--master": {"help": "the Spark master, if spark-submit doesn't set it"},
    "--conf": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    "--output": {
        "help": "save the result as Parquet in this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 100, "help": "how many rows to show"},
}


def source(spark: SparkSession, args: Namespace) -> Source:
    """Return the JDBC database or folder specified by the `SOURCE` options."""
    if not args.source.startswith("jdbc:"):
        return RawTables(spark, args.source)
    return Database(
        spark, args.source, args.source_properties, args.source_schema, args.connections
    )


def target(spark: SparkSession, args: Namespace) -> Target:
    """Return the JDBC database or folder specified by the `TARGET` options."""
    if not args.target.startswith("jdbc:"):
        return TableFolder(spark, args.target)
    return Database(
        spark, args.target, args.target_properties, args.target_schema, args.connections
    )


def raw(spark: SparkSession, args: Namespace) -> Tables:
    """Read the raw star schema, change feeds and lookup, renaming the sync column to `_synced_at`."""
    raw_source = source(spark, args)
    table_names = {*RAW_STAR, *DELIVERED_TABLES, CURRENCY_LOOKUP}
    return {
        name: raw_source.read(name).withColumnRenamed(args.sync_column, "_synced_at")
        for name in table_names.intersection(raw_source.tables())
    }


def warehouse(spark: SparkSession, args: Namespace) -> TableFolder:
    """Return the table folder specified by the `WAREHOUSE` option."""
    return TableFolder(spark, args.warehouse)


def dimension(args: Namespace) -> Dimension:
    """Return the dimension specified by the `DIMENSION` argument."""
    return _DIMENSIONS[args.dimension]


def schemas(args: Namespace) -> Schemas:
    """Return the schemas from the `FILES` options, defaulting to the declared lake schemas."""
    if args.schemas is None:
        return get_declared_schemas()
    return {table: StructType.fromDDL(ddl) for table, ddl in args.schemas.items()}

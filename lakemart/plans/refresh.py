"""The daily warehouse build."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import quoted
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.operators.joins import union_all
from lakemart.quality.checks import run_checks
from lakemart.quality.rules import WAREHOUSE_CHECKS
from lakemart.runtime import run_concurrently
from lakemart.sources.tables import TableFolder
from lakemart.star import (
    CURRENCY_LOOKUP,
    DIMENSIONS,
    FACT,
    MEMBER_DIMENSIONS,
    RAW_SALES,
    STAR_TABLES,
    Dimension,
    Tables,
)
from lakemart.warehouse.deliveries import last_run, build_run_metadata
from lakemart.warehouse.dimensions import rebuild_dimension
from lakemart.warehouse.fact import upsert_fact
from lakemart.warehouse.histories import History
from lakemart.warehouse.marts import MARTS, Mart
from lakemart.warehouse.staging import publish_staged_views

CHECK_RESULTS = "check_results"


def refresh(
    raw: Tables,
    warehouse: TableFolder,
    run_at: datetime,
    full_refresh: bool = False,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Refresh the lookup, dimension, fact and history tables, run checks and publish the marts.

    A mart's view is published if all its input tables pass their checks, and dropped otherwise.
    Each step is idempotent and updates one table atomically, so an interrupted run can be rerun.
    `full_refresh` and `lookback` are passed to `upsert_fact`. Returns one row per warehouse object;
    row counts are evaluated lazily.
    """
    publish_staged_views(raw)
    upsert = partial(
        upsert_fact, warehouse.table(FACT), raw[RAW_SALES], full_refresh, lookback
    )
    steps = [
        partial(_build_checked_star, raw, warehouse, run_at, upsert),
        *(
            partial(_advance_history, raw, warehouse, d, run_at)
            for d in MEMBER_DIMENSIONS
        ),
    ]
    # If the source has no lookup table, it is maintained manually via `load_currency_lookup`.
    if CURRENCY_LOOKUP in raw:
        steps.append(
            partial(warehouse.table(CURRENCY_LOOKUP).replace, raw[CURRENCY_LOOKUP])
        )
    star_tables, *_ = run_concurrently(warehouse.spark, steps)

    failed_tables = _get_failed_tables(warehouse)
    published_marts = _publish_marts(star_tables, failed_tables)
    history_tables = [dimension.history_table for dimension in MEMBER_DIMENSIONS]
    report_rows = [
        _build_report_row(
            name, warehouse.read(name), failed_tables.count(name), published=True
        )
        for name in (CURRENCY_LOOKUP, *STAR_TABLES, *history_tables)
        if warehouse.table(name).exists()
    ]
    report_rows += [
        _build_report_row(
            mart.name, mart.build(star_tables), 0, mart in published_marts
        )
        for mart in MARTS
    ]
    return union_all(report_rows)


def open_warehouse(warehouse: TableFolder) -> None:
    """Register temp views for all warehouse tables and for marts whose inputs passed their checks.

    Marts read the most recently checked table versions, even if a later build is partly complete.
    """
    for name in warehouse.tables():
        warehouse.read(name).createOrReplaceTempView(quoted(name))
    results = warehouse.table(CHECK_RESULTS)
    if results.exists():
        checked_tables = {
            name: warehouse.table(name).read(results.note(name)) for name in STAR_TABLES
        }
        _publish_marts(checked_tables, _get_failed_tables(warehouse))


def _advance_history(
    raw: Tables, warehouse: TableFolder, dimension: Dimension, run_at: datetime
) -> None:
    """Snapshot a dimension from its change feed or, if it has none, from its raw table."""
    history = History(warehouse, dimension)
    feed = raw.get(dimension.feed)
    if feed is None:
        history.advance(raw[dimension.raw_table], run_at)
    else:
        history.advance_from_feed(feed, run_at)


def _build_checked_star(
    raw: Tables, warehouse: TableFolder, run_at: datetime, upsert: Callable[[], None]
) -> Tables:
    """Write the fact and dimension tables, then their check results, preserving earlier results."""
    rebuilds = [
        partial(rebuild_dimension, raw, warehouse, dimension)
        for dimension in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, [upsert, *rebuilds])
    star_tables = {name: warehouse.read(name) for name in STAR_TABLES}
    versions = {name: warehouse.table(name).version.number for name in star_tables}
    results = run_checks(star_tables, WAREHOUSE_CHECKS).withColumn(
        "run_at", timestamp_ntz_literal(run_at)
    )
    is_current_run = F.col("run_at") == timestamp_ntz_literal(run_at)
    warehouse.table(CHECK_RESULTS).replace_where(
        is_current_run, results, **build_run_metadata(run_at), **versions
    )
    return star_tables


def _get_failed_tables(warehouse: TableFolder) -> list[str]:
    """Return one table name per failed check in the latest run."""
    results = warehouse.table(CHECK_RESULTS)
    latest_df = results.read().where(
        F.col("run_at") == timestamp_ntz_literal(last_run(results))
    )
    return [check.table_name for check in latest_df.where("status = 'fail'").collect()]


def _publish_marts(star_tables: Tables, failed_tables: list[str]) -> list[Mart]:
    passing_marts = [
        mart for mart in MARTS if set(mart.inputs).isdisjoint(failed_tables)
    ]
    for mart in MARTS:
        if mart in passing_marts:
            mart.publish(star_tables)
        else:
            star_tables[FACT].sparkSession.catalog.dropTempView(mart.name)
    return passing_marts


def _build_report_row(
    name: str, df: DataFrame, failed_checks: int, published: bool
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS object_name",
        "count(*) AS row_count",
        f"{failed_checks} AS failed_checks",
        f"{published} AS published",
    )

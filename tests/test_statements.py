"""Test that queries with a SQL equivalent return exactly the same results as the SQL."""

from functools import partial
from importlib.resources import files

import pytest

from lakemart.cli import named_queries
from lakemart.runtime import run_concurrently
from lakemart.statements import statement
from lakemart.streaming.queries import stream_incremental_load
from tests.comparison import assert_same_rows, run_sql

QUERIES = named_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if files("lakemart").joinpath(package, "sql", f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def on_all_data(spark, small_data, awkward_data, empty_data):
    """Run a check concurrently on regular, edge-case and empty datasets in separate sessions."""
    sessions = {
        data_dir: spark.newSession()
        for data_dir in (small_data, awkward_data, empty_data)
    }
    sessions[awkward_data].conf.set("spark.sql.session.timeZone", "America/New_York")

    def run_check(check, data_dir):
        try:
            check(sessions[data_dir], data_dir)
        except Exception as exc:
            raise AssertionError(f"Failed on the tables in {data_dir}") from exc

    return lambda check: run_concurrently(
        spark, [partial(run_check, check, d) for d in sessions]
    )


def test_streamed_payments_match_sql_except_ingestion_time(on_all_data):
    def check(session, data_dir):
        actual = stream_incremental_load(session, data_dir).toArrow()
        assert actual["ingestion_time"].null_count == 0
        expected = run_sql(data_dir, statement("streaming", "loaded_payments"))
        assert_same_rows(actual.drop_columns("ingestion_time"), expected)

    on_all_data(check)


@pytest.mark.parametrize("name", ["sort_by_sync_time"])
def test_fully_ordered_views_match_sql_row_order(spark, awkward_data, name):
    expected = run_sql(awkward_data, statement("warehouse", name))
    assert (
        QUERIES[name](spark, awkward_data).toArrow().to_pylist() == expected.to_pylist()
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name.startswith("stage_")]
)
def test_staging_views_sort_by_synced_at_asc_nulls_last(spark, awkward_data, name):
    expected = run_sql(awkward_data, statement("warehouse", name))
    assert (
        QUERIES[name](spark, awkward_data)
        .toArrow()["synced_at"]
        .equals(expected["synced_at"])
    )

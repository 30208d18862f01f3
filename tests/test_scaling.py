"""Test the physical plan properties required to scale to large inputs."""

import os
import re
from types import SimpleNamespace

import pytest

from lakemart import runtime
from lakemart.cli import named_queries
from lakemart.operators import key_set
from lakemart.operators.joins import lookup_join, star_join, weighted_star_join
from lakemart.operators.marks import filter_newer_than_target
from lakemart.operators.periods import point_in_time_join
from lakemart.operators.upsert import upsert
from lakemart.plans.refresh import refresh
from lakemart.quality.checks import Relationship, Unique, run_checks
from lakemart.runtime import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from lakemart.sources.tables import Table, TableFolder
from tests.builders import (
    count_row_occurrences,
    make_valid_star_schema,
    day,
    get_final_plan,
    make_sales_df,
    values,
)

QUERIES = named_queries()


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast off and low skew thresholds to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_optimization_applies_between_two_aggregations(
    without_broadcasts, how
):
    ids_df = without_broadcasts.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = ids_df.selectExpr("id div 2 AS key").groupBy("key").count()
    aggregated_df = lookup_join(skewed_df, lookup_df, ["key"], how).groupBy("key").max()
    assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.parametrize("join", ["star", "weighted", "in force"])
def test_skew_join_optimization_applies_to_warehouse_joins(without_broadcasts, join):
    ids_df = without_broadcasts.range(60_000, numPartitions=8)
    fact_exprs = (
        "if(id % 3 = 0, 0, id) AS key",
        "xxhash64(id) AS payload",
        "current_date() AS day",
    )
    validity_exprs = ("DATE '2020-01-01' AS valid_from", "date(NULL) AS valid_until")
    fact_df = ids_df.selectExpr(*fact_exprs)
    dim_df = ids_df.selectExpr("id AS key", "id % 7 AS name")
    joined_df = {
        "star": lambda: star_join(fact_df, {"key": dim_df}),
        "weighted": lambda: weighted_star_join(fact_df, {"key": dim_df}),
        "in force": lambda: point_in_time_join(
            fact_df, dim_df.selectExpr("*", *validity_exprs), "key", "day"
        ),
    }[join]()
    assert "skew=true" in get_final_plan(joined_df)


def test_orphan_check_scans_sales_once_without_shuffling_them(
    without_broadcasts, small_data
):
    plan = get_final_plan(
        QUERIES["check_relationships"](without_broadcasts, small_data)
    )
    plan = plan.partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "SortMergeJoin" not in plan


def test_batch_keys_are_broadcast_only_below_size_threshold(
    without_broadcasts, monkeypatch
):
    target_df = without_broadcasts.range(1000)
    batch_df = without_broadcasts.range(100)
    assert "BroadcastHashJoin" in get_final_plan(upsert(target_df, batch_df, "id"))
    monkeypatch.setattr(key_set, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_final_plan(upsert(target_df, batch_df, "id"))


@pytest.mark.parametrize(
    "name",
    [
        "daily_sales_trend",
        "detect_new_data",
        "lake_scan",
        "payload_messages",
        "point_in_time_sales",
        "quality_report",
        "sales_cube",
    ],
)
def test_plans_have_no_cross_joins_python_udfs_or_broadcasts(
    without_broadcasts, small_data, name
):
    plan = get_final_plan(QUERIES[name](without_broadcasts, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas|Arrow|BroadcastExchange", plan
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("filter_new_keys", "GreaterThan(sales_id,"),
        ("filter_newly_synced", "GreaterThan(_synced_at,"),
        ("check_not_null", "Or(IsNull(sales_id),IsNull(customer_id))"),
        ("csv_scan", "StringStartsWith(file_path,tickets/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, name, pushed):
    assert pushed in get_final_plan(QUERIES[name](spark, small_data))


def test_timestamp_watermark_prunes_older_files(spark, tmp_path):
    for number, sync_days in enumerate([(1, 2), (2, 5), (1, None)]):
        batch_df = make_sales_df(
            spark,
            *({"_synced_at": sync_day and day(sync_day)} for sync_day in sync_days),
        )
        batch_df.coalesce(1).write.parquet(str(tmp_path / f"delivery={number}"))
    oldest_file, *_ = files = sorted(tmp_path.glob("*/*.parquet"))
    for number, file in enumerate(files, start=1):
        os.utime(file, (number, number))
    raw_df = spark.read.parquet(str(tmp_path))
    fact_df = make_sales_df(spark, {"_synced_at": day(2)})
    assert (
        filter_newer_than_target(raw_df.union(raw_df), fact_df, "_synced_at").count()
        == 2
    )
    assert filter_newer_than_target(raw_df, raw_df, "_synced_at").isEmpty()
    newer_df = filter_newer_than_target(raw_df, fact_df, "_synced_at")
    oldest_file.unlink()
    assert values(newer_df, "_synced_at") == [day(5)]


def test_top_n_applies_window_group_limit_before_shuffle(spark, small_data):
    plan = get_final_plan(QUERIES["top_products_by_region"](spark, small_data))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_scratch_path_is_under_configured_folder(spark):
    session = spark.newSession()
    configured_dir = session.conf.get(CHECKPOINT_SETTING, None) or get_shared_folder(
        session
    )
    assert new_scratch_path(session, "trial").startswith(
        f"{configured_dir.rstrip('/')}/trial-"
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def get_executed_plan(df) -> str:
    return get_final_plan(df).partition("Initial Plan")[0]


def assert_shuffle_before_sort_or_aggregate(plan: str) -> None:
    """Assert that no sort or aggregation runs in the same stage as the sales joins."""
    above_joins = plan[: plan.index("Join")]
    assert "SortMergeJoin" not in plan and above_joins.count("Exchange") == 1
    assert "Aggregate" not in above_joins.partition("Exchange")[2]


def test_refresh_report_does_not_sort_sales(without_broadcasts, tmp_path):
    warehouse = TableFolder(without_broadcasts, str(tmp_path))
    plan = get_executed_plan(
        refresh(make_valid_star_schema(without_broadcasts), warehouse, day(1))
    )
    assert "Sort" not in plan and plan.count("REPARTITION_BY_NUM") == 2


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame passed to each table write."""
    written_dfs, original_write = [], Table._write

    def write_spy(table, base, df, *args):
        written_dfs.append(df)
        return original_write(table, base, df, *args)

    monkeypatch.setattr(Table, "_write", write_spy)
    return written_dfs


def test_sales_cube_avoids_sort_merge_join(without_broadcasts, awkward_data):
    plan = get_executed_plan(QUERIES["sales_cube"](without_broadcasts, awkward_data))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_upsert_does_not_sort_target(without_broadcasts, monkeypatch):
    monkeypatch.setattr(key_set, "BROADCAST_BYTES", 100)
    target_df = without_broadcasts.range(1000).repartition(3)
    batch_df = without_broadcasts.range(100)
    assert "Sort" not in get_executed_plan(upsert(target_df, batch_df, "id"))


def test_no_struct_columns_are_projected_between_point_in_time_joins(
    without_broadcasts, awkward_data
):
    plan = get_executed_plan(
        QUERIES["point_in_time_sales"](without_broadcasts, awkward_data)
    )
    assert not re.search(r"Project \[sales_id.*state#", plan)


def test_mart_reconciliation_avoids_sort_merge_join(without_broadcasts, awkward_data):
    plan = get_executed_plan(
        QUERIES["mart_reconciliation"](without_broadcasts, awkward_data)
    )
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_unique_check_scales_partitions_with_row_count(spark, monkeypatch):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    keys_df = spark.range(10 * num_partitions).selectExpr(
        "if(id < 2, NULL, greatest(id, 4)) AS key"
    )
    duplicates_df = Unique("t", "key").bad_values({"t": keys_df})
    _, shuffle_subplan = get_executed_plan(duplicates_df).split("Exchange")
    assert f", {num_partitions}), REPARTITION_BY_NUM" in shuffle_subplan
    assert "Aggregate" not in shuffle_subplan and count_row_occurrences(
        duplicates_df
    ) == {(4, 3): 1}


def test_relationship_checks_with_small_parent_tables_share_one_scan(spark, table):
    child_rows = [
        (1, 1, "a"),
        (None, 7, "b"),
        (99, 7, None),
        (99, 7, None),
        (2, None, ""),
    ]
    tables = {
        "child": table.replace(
            runtime.create_small_df(spark, child_rows, "many int, few int, text string")
        ),
        "many": spark.range(20),
        "few": spark.sql("SELECT explode(array(1L, 1L, 2L, NULL)) AS id"),
        "text": spark.sql("SELECT 'a' AS id"),
        "empty": spark.range(0),
    }
    foreign_keys = {"many": "many", "few": "few", "text": "text", "empty": "few"}
    checks = [
        Relationship("child", key, parent, "id") for parent, key in foreign_keys.items()
    ]
    assert get_executed_plan(run_checks(tables, checks)).count("FileScan") == 2
    failures = count_row_occurrences(
        run_checks(tables, checks), "column_name", "failures"
    )
    assert sorted(failures.elements()) == [
        ("few", 3),
        ("few", 4),
        ("many", 2),
        ("text", 2),
    ]
    tables_with_empty_child = tables | {"child": tables["child"].limit(0)}
    assert values(run_checks(tables_with_empty_child, checks), "failures") == [0] * 4
    self_referencing_checks = [
        Relationship("child", key, "child", key) for key in ("many", "few", "text")
    ]
    assert "Expand" not in get_executed_plan(
        run_checks(tables, self_referencing_checks)
    )


def test_refresh_counts_stored_fact_table_once(spark, warehouse, monkeypatch):
    raw = make_valid_star_schema(spark)
    dataframe_cls = type(spark.range(0))
    counted_dfs = []
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls, "count", lambda df: counted_dfs.append(df) or original_count(df)
    )
    refresh(raw, warehouse, day(1))
    assert sum("/factsales/" in "".join(df.inputFiles()) for df in counted_dfs) == 1

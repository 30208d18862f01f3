from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lakemart.cli import main, named_queries
from lakemart.operators.marks import with_ingestion_time
from lakemart.sources.tables import TableFolder
from tests.awkward import write_tables
from tests.builders import day, make_raw_df, values


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    sale_date = date(2024, 1, 1)
    raw_dir.mkdir()
    return write_tables(
        raw_dir,
        salesfact=[(1, 1, 1, 1, sale_date, 2, Decimal("19.90"), None, day(1), day(1))],
        dimcustomer=[(1, "Acme", "North", day(1))],
        dimproduct=[(1, "bolt", "Fasteners", Decimal("9.95"), day(1))],
        dimsalesperson=[(1, "Sam", "East", day(1))],
        dimdate=[(sale_date, 2024, 1, 1, day(1))],
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(named_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_check_and_freshness_set_exit_code(raw, awkward_data):
    assert main(["check", "--source", raw]) == 0
    assert main(["check", "--source", awkward_data]) == 1
    assert (
        main(["freshness", "--source", raw, "--run-at", "2024-01-02T01:00+01:00"]) == 0
    )
    assert main(["freshness", "--source", raw, "--run-at", "2024-01-02T00:00:01"]) == 1


def test_sql_queries_refreshed_warehouse(raw, warehouse, capsys):
    assert main(["refresh", "--source", raw, "--warehouse", warehouse.location]) == 0
    query = "SELECT total_spent FROM customer_monthly_purchases"
    assert main(["sql", query, "--warehouse", warehouse.location]) == 0
    assert "19.90" in capsys.readouterr().out


def test_sync_after_full_load_preserves_rows(raw, warehouse, tmp_path):
    source_args = ["--source", raw]
    lake_args = ["--lake", str(tmp_path / "lake")]
    target_args = ["--target", warehouse.location]
    assert main(["extract", "--full", *source_args, *lake_args]) == 0
    assert (
        main(["load", "--full", *lake_args, *target_args, "--run-at", "2024-02-01"])
        == 0
    )
    assert main(["sync", *source_args, *lake_args, *target_args]) == 0
    assert values(warehouse.read("dimdate"), "ingestion_time") == [datetime(2024, 2, 1)]
    assert warehouse.read("salesfact").count() == 1


@pytest.mark.parametrize("whole_file_limit", [5, 1000], indirect=True)
def test_ingests_files_in_batch_and_streaming_modes(
    spark, warehouse, tmp_path, whole_file_limit
):
    (tmp_path / "in/coupons").mkdir(parents=True)
    (tmp_path / "in/coupons/a.csv").write_text("coupon_id,code\n1,007\n")
    file_args = ["--files", str(tmp_path / "in")]
    stream_target = TableFolder(spark, str(tmp_path / "live"))
    main(
        [
            "load-files",
            *file_args,
            "--screening",
            str(tmp_path / "s"),
            "--target",
            warehouse.location,
        ]
    )
    main(
        [
            "stream-files",
            *file_args,
            "--table",
            "coupons",
            "--warehouse",
            stream_target.location,
        ]
    )
    assert [
        values(target.read("coupons"), "code") for target in (warehouse, stream_target)
    ] == [["007"]] * 2


def test_query_writes_results_to_parquet(spark, raw, tmp_path):
    main(
        [
            "query",
            "product_abc_classes",
            "--data",
            raw,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "abc_class") == ["A"]


def test_seed_and_backfill_create_tables(raw, warehouse, tmp_path):
    seed_path = tmp_path / "seed.csv"
    warehouse_args = ["--warehouse", warehouse.location]
    seed_path.write_text("Country,Currency,Currency_Code\nNorth,Crown,NCR\n")
    assert main(["seed", str(seed_path), *warehouse_args]) == 0
    assert (
        main(["backfill", "2024-06-01", "2024-06-30", "--source", raw, *warehouse_args])
        == 0
    )
    assert [warehouse.read(table).count() for table in warehouse.tables()] == [1, 1]


@pytest.mark.parametrize(
    "command, table",
    [
        ("merge-sales --data {raw} --warehouse {stored}", "latest_sales"),
        ("quarantine --source {raw} --target {stored}", "clean_sales"),
        ("sample --share 1 --source {raw} --target {stored}", "dimproduct"),
        (
            "merge-changes customer --data {inbox} --warehouse {stored}",
            "customer_change_log",
        ),
        (
            "backfill-history customer --data {inbox} --warehouse {stored}",
            "customer_daily_history",
        ),
        (
            "stream-history customer --data {inbox} --warehouse {stored}",
            "customer_versions",
        ),
        (
            "stream-sales purchase_spells --data {inbox} --warehouse {stored}",
            "purchase_spells",
        ),
    ],
)
def test_job_writes_target_table(spark, raw, warehouse, tmp_path, command, table):
    landing_dir = tmp_path / "inbox"
    for name in ("salesfact", "customer_feed"):
        make_raw_df(spark, name, {"change_id": 1}).write.parquet(
            f"{landing_dir}/{name}.parquet"
        )
    paths = {"raw": raw, "inbox": landing_dir, "stored": warehouse.location}
    assert main([arg.format(**paths) for arg in command.split()]) == 0
    assert warehouse.read(table).count() == 1


def test_refresh_and_store_mart_succeed_without_lookup_table(
    spark, raw, warehouse, tmp_path
):
    Path(raw, "country_currency.parquet").unlink()
    warehouse_args = ["--warehouse", warehouse.location]
    marts_dir = str(tmp_path / "marts")
    assert (
        main(["refresh", "--source", raw, "--look-back-hours", "48", *warehouse_args])
        == 0
    )
    main(
        [
            "store-mart",
            *warehouse_args,
            "--target",
            marts_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "total_spent") == [
        Decimal("19.90")
    ]


def test_delivered_files_are_compacted(warehouse, tmp_path):
    (tmp_path / "in/payments").mkdir(parents=True)
    (tmp_path / "in/payments/a.csv").write_text(
        "payment_id,paid_on\n1,2024-01-05\n1,2024-01-05\n"
    )
    file_args = ["--files", str(tmp_path / "in"), "--table", "payments"]
    assert (
        main(
            [
                "compact",
                *file_args,
                "--month-of",
                "paid_on",
                "--target",
                warehouse.location,
            ]
        )
        == 0
    )
    assert values(warehouse.read("payments"), "month_start") == [date(2024, 1, 1)]


def test_repair_reconciles_drifted_target(spark, raw, warehouse, tmp_path):
    warehouse.replace(
        "dimcustomer",
        with_ingestion_time(make_raw_df(spark, "dimcustomer", {}), day(1)),
    )
    path_args = [
        "--source",
        raw,
        "--lake",
        str(tmp_path / "lake"),
        "--target",
        warehouse.location,
    ]
    assert main(["repair", *path_args]) == 0
    assert values(warehouse.read("dimcustomer"), "customer_name") == ["Acme"]


def test_schema_inference_preserves_all_columns(warehouse, tmp_path):
    (tmp_path / "in/t").mkdir(parents=True)
    (tmp_path / "in/t/a.csv").write_text("name,amount\nbolt,1.5\n")
    path_args = ["--files", str(tmp_path / "in"), "--screening", str(tmp_path / "s")]
    assert (
        main(["load-files", "--infer", *path_args, "--target", warehouse.location]) == 0
    )
    assert warehouse.read("t").select("name", "amount").collect() == [("bolt", 1.5)]


def test_published_mart_is_queryable_from_new_session(spark, raw, warehouse):
    path_args = ["--data", raw, "--warehouse", warehouse.location]
    assert main(["publish", *path_args, "--schema", "from_the_command_line"]) == 0
    mart_df = spark.newSession().table(
        "from_the_command_line.customer_monthly_purchases"
    )
    assert values(mart_df, "total_spent") == [Decimal("19.90")]


def test_grade_sets_exit_code_and_persists_freshness_results(raw, warehouse, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        '{"salesfact": {"stamp": "_landed_at", "error_hours": 48}, "dimdate": {}}'
    )
    grade_args = [
        "grade",
        "--data",
        raw,
        "--rules",
        str(rules_path),
        "--warehouse",
        warehouse.location,
    ]
    assert [
        main([*grade_args, "--run-at", f"2024-01-0{run_day}"]) for run_day in (3, 4, 4)
    ] == [0, 1, 1]
    assert values(warehouse.read("freshness_grades"), "status") == [
        "error",
        "pass",
        "pass",
        "pass",
    ]

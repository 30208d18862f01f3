import os
from pathlib import Path

import pytest

from lakemart.runtime import build_session
from lakemart.sources.files import Folder
from lakemart.sources.tables import Table, TableFolder
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def zone_with_summer_time(spark):
    """Use a time zone with DST instead of UTC, since no result may depend on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "ware house"))


@pytest.fixture
def table(warehouse):
    return warehouse.table("table")


@pytest.fixture
def whole_file_limit(spark, request):
    """Limit the file size that Spark's binaryFile source accepts to `request.param` bytes."""
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", request.param)
    yield
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a table's next commit fail after its data files are written."""

    def inject_commit_failure(table: Table) -> None:
        original_create_text = Folder.create_text

        def failing_create_text(folder, name, text):
            if folder.path.startswith(f"{table.location}/"):
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise InterruptedError("stopped by the test")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_commit_failure

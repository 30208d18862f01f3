import pytest

from lakemart.llm import execution


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with broadcast joins, and with the shuffle joins used for large inputs."""
    if request.param == "shuffle":
        monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

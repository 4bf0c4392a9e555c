import pytest
from pyspark.sql import functions as F


@pytest.fixture(params=["broadcast", "shuffled"])
def joins(request, spark, monkeypatch):
    """Run a test twice: once with broadcast joins enabled and once with them disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(F, "broadcast", lambda df: df)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

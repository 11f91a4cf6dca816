import pytest

from feedlake.llm import components, lookups
from feedlake.llm.vocabulary import load_vocabulary


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-scale code paths on small inputs: no broadcasts, many partitions and batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(components, "EDGES_PER_SHARE", 60)
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary("byte_bpe_50k.json")

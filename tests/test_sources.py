from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from feedlake.sources import scratch
from feedlake.sources.storage import StoragePath, bulk_listing
from feedlake.sources.versioned import VersionedTable
from tests.builders import assert_rows


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch._get_shared_root(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_shared_root(make_stub_session(master, {}))


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.inputFiles()
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_scratch_context_deletes_only_folders_created_within_it(spark):
    persistent_dir = scratch.create_scratch_folder(spark, "lasting")
    with scratch.passing_scratch(spark):
        temp_dir = scratch.create_scratch_folder(spark, "passing")
        assert StoragePath(spark, temp_dir).exists()
    assert (
        StoragePath(spark, persistent_dir).exists()
        and not StoragePath(spark, temp_dir).exists()
    )


def test_bulk_listing_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with bulk_listing(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_versioned_table_supports_self_overwrite_with_bounded_storage(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for _ in range(5):
        table.start_with(spark.range(1))
        table.commit(table.read().selectExpr("id + 1 AS id"))
    assert_rows(table.read(), [(5,)])
    assert len(list(tmp_path.iterdir())) == 3


def test_failed_commit_leaves_rows_and_processed_keys_unchanged(spark, output):
    table = VersionedTable(spark, output)
    table.commit(table.claim(spark.range(2), ["id"]))
    unprocessed_df = table.claim(spark.range(4), ["id"])
    with pytest.raises(PySparkException):
        table.commit(unprocessed_df.filter(assert_true(col("id") < 3).isNull()))
    assert_rows(table.read(), [(0,), (1,)])
    table.commit(table.claim(spark.range(3), ["id"]))
    assert_rows(table.read(), [(2,)])
    assert_rows(table.claim(spark.range(4), ["id"]), [(3,)])
    assert table.claim(spark.range(3), ["id"]) is None

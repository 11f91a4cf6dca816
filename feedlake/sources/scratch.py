"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.storage import StoragePath

_SCOPED_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def generate_unique_name(label: str) -> str:
    """Generate a folder, schema or view name that is unique across runs."""
    return f"feedlake_{label}_{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors, and return its path.

    It is deleted when the enclosing ``passing_scratch`` block exits, or else at application exit.
    """
    if parent := _SCOPED_SCRATCH_FOLDER.get():
        path = f"{parent}/{generate_unique_name(label)}"
        StoragePath(spark, path).create_folder()
    else:
        path = f"{_get_shared_root(spark).rstrip('/')}/{generate_unique_name(label)}"
        StoragePath(spark, path).create_temporary_folder()
    return path


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Streams need this for each batch."""
    folder = f"{_get_shared_root(spark).rstrip('/')}/{generate_unique_name('batch')}"
    token = _SCOPED_SCRATCH_FOLDER.set(folder)
    try:
        with StoragePath(spark, folder).passing_folder():
            yield
    finally:
        _SCOPED_SCRATCH_FOLDER.reset(token)


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics for choosing broadcast joins. The result belongs to ``reader_session``
    if given, and otherwise to the session of ``df``.
    """
    spark = reader_session or df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()

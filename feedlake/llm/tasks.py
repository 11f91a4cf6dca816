"""Process Arrow batches in Python within the limited memory outside the executor's JVM heap."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's batch size limit to ``BATCH_BYTES`` if unset.

    Several copies of a batch exist during transfer to Python, all of them off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS so reused workers don't retain each pool's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch

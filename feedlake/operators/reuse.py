"""Caching and pushdown barriers to avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

STORAGE_LEVELS = {
    "default": StorageLevel.MEMORY_AND_DISK_DESER,
    "disk_only": StorageLevel.DISK_ONLY,
}


@contextmanager
def kept(rows: DataFrame, level: str = "default") -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist(STORAGE_LEVELS[level])
    try:
        yield rows
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Pass the rows through a no-op generator to block predicate pushdown.

    A pushed-down filter inlines a column's expression at every reference to it. For parsed columns,
    that would parse each row again for every reference.
    """
    return rows.select(inline(array(struct("*"))))

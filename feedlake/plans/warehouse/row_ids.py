"""Contiguous ID ranges, generated once and persisted for repeated scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedlake.operators.reuse import STORAGE_LEVELS, kept
from feedlake.sources.datasets import create_inline_table

_PASS_STATS_SCHEMA = {
    "level": "STRING",
    "pass_no": "INT",
    "id_count": "BIGINT",
    "min_id": "BIGINT",
    "max_id": "BIGINT",
}


def scan_persisted_id_range(
    spark: SparkSession, size: int, passes: int = 2
) -> DataFrame:
    """Persist IDs 0 to ``size - 1`` at each storage level, and return statistics for each pass.

    The first pass populates the cache and later passes read from it. The IDs are then unpersisted.
    """
    pass_stats = []
    for level in STORAGE_LEVELS:
        with kept(spark.range(size), level) as ids:
            for pass_no in range(1, passes + 1):
                stats = ids.agg(count("id"), F.min("id"), F.max("id")).first()
                pass_stats.append((level, pass_no, *stats))
    return create_inline_table(spark, pass_stats, _PASS_STATS_SCHEMA)

"""Track a table's processed messages as offset ranges rather than individual offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, shiftright

from feedlake.schemas import to_ddl
from feedlake.sources.datasets import create_inline_table
from feedlake.sources.storage import StoragePath, escape_glob
from feedlake.sources.versioned import VersionedTable

# Ranges never cross offset block boundaries, so messages can be matched to them by an equi-join.
_BLOCK_BITS = 14
_BLOCK_KEY_COLUMNS = ["msg_partition", "block"]
_OFFSET_RANGE_SCHEMA = dict.fromkeys([*_BLOCK_KEY_COLUMNS, "first", "last"], "BIGINT")


def claim_offsets(messages: DataFrame, table: VersionedTable) -> DataFrame | None:
    """Return the messages not yet committed to the table, or None if there are none.

    Messages may arrive in any order. Their offsets are stored alongside the table's next version,
    so they are marked as processed atomically with its commit.
    """
    spark, version = table.spark, table.version()
    committed_ranges = create_inline_table(spark, [], _OFFSET_RANGE_SCHEMA)
    if StoragePath(spark, path := table.beside(version, "offsets")).exists():
        committed_ranges = spark.read.schema(to_ddl(_OFFSET_RANGE_SCHEMA)).parquet(
            escape_glob(path)
        )
    offset = col("msg_offset")
    ranges = committed_ranges.withColumnRenamed("msg_partition", "partition")
    same_block = (col("msg_partition") == col("partition")) & (
        _get_block_id(offset) == col("block")
    )
    in_range = offset.between(col("first"), col("last"))
    new_messages = messages.join(ranges, same_block & in_range, "anti")
    if new_messages.isEmpty():
        return None
    new_ranges = new_messages.select(
        "msg_partition", _get_block_id(offset), offset, offset
    ).toDF(*_OFFSET_RANGE_SCHEMA)
    _merge_ranges(new_ranges.union(committed_ranges)).write.parquet(
        table.beside(version + 1, "offsets"), "overwrite"
    )
    return new_messages


def _get_block_id(offset: Column) -> Column:
    return shiftright(offset, _BLOCK_BITS)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    block_window = Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("first")
    return (
        ranges.withColumn(
            "follows_gap", col("first") > lag("last").over(block_window) + 1
        )
        .withColumn("run", count_if("follows_gap").over(block_window))
        .groupBy(*_BLOCK_KEY_COLUMNS, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )

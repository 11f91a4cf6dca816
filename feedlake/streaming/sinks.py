"""Streaming sinks that can be restarted without losing or duplicating rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlake.sources.catalog import table_folder
from feedlake.sources.changelog import TAIL_GLOB, Changelog
from feedlake.sources.csv_files import EXPORT_OPTIONS
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.storage import StoragePath, escape_glob

EVERY_MINUTE = "1 minute"

# Glob patterns for detecting batches already written to an output folder.
BATCH_FOLDER_GLOB = "batch_id=*"
_FILE_SINK_BATCH_GLOB = "_spark_metadata/[0-9]*"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With ``every=None`` the query processes all available data and then stops. A checkpoint is
    tied to one output: to reprocess from scratch, use a new location for both.
    """

    checkpoint: str
    every: str | None = EVERY_MINUTE


def create_scratch_run(spark: SparkSession, purpose: str) -> tuple[str, StreamConfig]:
    """Return an output path and an ``availableNow`` stream config in a new scratch folder."""
    folder = create_scratch_folder(spark, purpose)
    return f"{folder}/output", StreamConfig(f"{folder}/checkpoint", every=None)


def write_to_parquet(
    stream_df: DataFrame,
    folder: str,
    config: StreamConfig,
    partition_by: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append the stream as Parquet files. Read from the root folder to see only committed files."""
    require_output_matches_checkpoint(
        stream_df.sparkSession, folder, _FILE_SINK_BATCH_GLOB, config
    )
    return _build_stream_writer(stream_df, config).start(
        folder, format="parquet", partitionBy=partition_by
    )


def write_to_csv(
    stream_df: DataFrame, folder: str, config: StreamConfig, partition_by: Sequence[str]
) -> StreamingQuery:
    """Append the stream as CSV files with a header row."""
    require_output_matches_checkpoint(
        stream_df.sparkSession, folder, _FILE_SINK_BATCH_GLOB, config
    )
    writer = _build_stream_writer(stream_df, config).options(**EXPORT_OPTIONS)
    return writer.start(folder, format="csv", partitionBy=partition_by)


def write_to_table(
    stream_df: DataFrame,
    table: str,
    config: StreamConfig,
    partition_by: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append to an existing Parquet table. From then on, this stream must be its only writer."""
    spark = stream_df.sparkSession
    require_output_matches_checkpoint(
        spark, table_folder(spark, table), _FILE_SINK_BATCH_GLOB, config
    )
    return _build_stream_writer(stream_df, config).toTable(
        table, format="parquet", partitionBy=partition_by
    )


def write_to_memory_table(
    agg_df: DataFrame, name: str, config: StreamConfig
) -> StreamingQuery:
    """Write a small streaming aggregate to an in-memory view that can be queried with SQL."""
    return _build_stream_writer(agg_df, config).start(
        format="memory", outputMode="complete", queryName=name
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    config: StreamConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch_id)`` per micro-batch. A restart may replay the last one."""
    return (
        _build_stream_writer(stream_df, config)
        .foreachBatch(batch_fn)
        .start(outputMode=mode)
    )


def write_to_changelog(
    agg_df: DataFrame, changelog: Changelog, config: StreamConfig
) -> StreamingQuery:
    """Write the aggregate rows updated by each micro-batch to a changelog.

    A file sink would emit a window only after the watermark closes it, and then drop late rows.
    The changelog exposes open windows immediately and treats a late row as another update.
    """
    require_output_matches_checkpoint(
        agg_df.sparkSession, changelog.folder, TAIL_GLOB, config
    )
    return for_each_batch(agg_df, changelog.log, config, mode="update")


def write_to_batch_folders(
    agg_df: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Write the rows emitted by a streaming aggregate to one subfolder per micro-batch."""
    require_output_matches_checkpoint(
        agg_df.sparkSession, folder, BATCH_FOLDER_GLOB, config
    )
    return for_each_batch(
        agg_df,
        lambda batch_df, batch_id: write_batch(batch_df, folder, batch_id),
        config,
        mode="update",
    )


def write_batch(batch_df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its subfolder, overwriting it so that replays are idempotent."""
    batch_df.write.parquet(f"{folder}/batch_id={batch_id}", mode="overwrite")


def require_output_matches_checkpoint(
    spark: SparkSession, folder: str, batch_glob: str, config: StreamConfig
) -> None:
    """Raise ``ValueError`` if the checkpoint is new but the output already contains batches.

    The new query would restart batch IDs at 0. A file sink treats those batches as committed and
    silently discards their rows, and a changelog would have its earliest batches overwritten.
    """

    def glob_exists(path: str, pattern: str) -> bool:
        return StoragePath(spark, f"{escape_glob(path)}/{pattern}").matches_anything()

    if not glob_exists(config.checkpoint, "offsets/[0-9]*") and glob_exists(
        folder, batch_glob
    ):
        raise ValueError(
            f"{folder} was written with another checkpoint than {config.checkpoint}"
        )


def _build_stream_writer(
    stream_df: DataFrame, config: StreamConfig
) -> DataStreamWriter:
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", config.checkpoint
    ).trigger(**trigger)

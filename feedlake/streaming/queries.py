"""Run each streaming job to completion over the ``feed_messages`` dataset in a data folder.

Outputs and checkpoints go to a new scratch folder, and the result is read back from there.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.reuse import kept
from feedlake.sources.datasets import dataset_path, read_dataset
from feedlake.sources.lake import read_lake
from feedlake.sources.scratch import materialize, generate_unique_name
from feedlake.sources.topics import FolderTopic
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming import (
    alerts,
    baseline,
    ingest,
    monitoring,
    reports,
    status,
    windows,
)
from feedlake.streaming.sinks import write_batch, create_scratch_run


def feed_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a Parquet lake of flat station readings."""
    lake, config = create_scratch_run(spark, "lake")
    ingest.ingest_readings(
        _read_feed_stream(spark, data_dir), lake, config
    ).awaitTermination()
    return read_lake(spark, lake)


def feed_shallow_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a Parquet folder with their records left as JSON text."""
    folder, config = create_scratch_run(spark, "top_level")
    ingest.ingest_top_level(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return spark.read.parquet(folder)


def feed_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every payload to unparsed text for inspection and reprocessing."""
    folder, config = create_scratch_run(spark, "payloads")
    ingest.archive_payloads(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return spark.read.parquet(folder)


def feed_live_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the in-memory table of messages, bytes and offsets consumed per topic partition."""
    table = generate_unique_name("progress")
    _, config = create_scratch_run(spark, "progress")
    monitoring.track_progress(
        _read_feed_stream(spark, data_dir), table, config
    ).awaitTermination()
    return spark.sql(f"SELECT * FROM {table}")


def feed_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the latest readings of each batch, and return them with their ``batch_id``."""
    folder, config = create_scratch_run(spark, "preview")

    def print_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with kept(batch_df):
            monitoring.print_batch(batch_df, batch_id)
            write_batch(batch_df, folder, batch_id)

    monitoring.preview_readings(
        _read_feed_stream(spark, data_dir), config, show=print_and_write
    ).awaitTermination()
    return spark.read.parquet(folder)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message and quarantine those that yield no readings."""
    folder, config = create_scratch_run(spark, "quarantine")
    monitoring.quarantine_messages(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    validation_results = monitoring.read_validation_results(spark, folder)
    return validation_results.select("msg_partition", "msg_offset", "status", "records")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings per minute."""
    folder, config = create_scratch_run(spark, "station_windows")
    windows.count_station_windows(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return windows.read_station_windows(spark, folder)


def stream_commune_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each commune's availability in 15-minute windows that slide every 5 minutes."""
    folder, config = create_scratch_run(spark, "commune_windows")
    windows.track_commune_availability(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return windows.read_commune_availability(spark, folder)


def stream_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings, splitting on gaps longer than 30 minutes."""
    folder, config = create_scratch_run(spark, "coverage")
    windows.track_coverage(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return windows.read_coverage(spark, folder)


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station reports across polls."""
    folder, config = create_scratch_run(spark, "reports")
    reports.append_new_reports(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return reports.read_reports(spark, folder)


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a status table from ``station_readings`` and upsert the feed into it."""
    path, config = create_scratch_run(spark, "status")
    status.initialize_status_table(
        read_dataset(spark, data_dir, "station_readings"), path
    )
    status.upsert_status(
        _read_feed_stream(spark, data_dir), path, config
    ).awaitTermination()
    return VersionedTable(spark, path).read()


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a station runs out of bikes and when it is refilled."""
    folder, config = create_scratch_run(spark, "alerts")
    alerts.raise_stockout_alerts(
        _read_feed_stream(spark, data_dir), folder, config
    ).awaitTermination()
    return alerts.read_alerts(spark, folder)


def stream_versus_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live reading with its station's mean at that hour in ``station_readings``."""
    folder, config = create_scratch_run(spark, "versus_usual")
    baseline_df = materialize(
        baseline.usual_bikes(read_dataset(spark, data_dir, "station_readings"))
    )
    baseline.compare_with_baseline(
        _read_feed_stream(spark, data_dir), baseline_df, folder, config
    ).awaitTermination()
    return baseline.read_comparisons(spark, folder)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(dataset_path(data_dir, "feed_messages")).stream(spark)

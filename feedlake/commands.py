"""Run the library's jobs against the given paths, topics and tables.

A topic is kafka://host:port/name or a folder of Parquet files, optionally followed by reader
options such as ?minPartitions=64. A table is schema.name, and its schema is created if missing.
Streams run until stopped, and --every sets the trigger interval (one minute by default). With
--every once, a stream stops when it has caught up. Streams always resume from their checkpoint.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake.plans.charts import files, intake
from feedlake.plans.feed import publishing
from feedlake.plans.warehouse import lake_upkeep, loading, tables
from feedlake.plans.warehouse.flow import run_pipeline
from feedlake.plans.warehouse.load_log import LoadLog
from feedlake.plans.warehouse.models import (
    build_models,
    merge_into_mart,
    initialize_mart,
)
from feedlake.plans.warehouse.notifications import DEFAULT_SCHEME
from feedlake.plans.warehouse.quality import validate_readings
from feedlake.plans.warehouse.repair import audit_loads, repair_table
from feedlake.schemas import NOTIFICATION_SCHEMA
from feedlake.sources.catalog import (
    create_schema,
    existing_folder,
    read_table,
    restore_schema,
    schema_folder,
)
from feedlake.sources.csv_files import read_numbered_lines
from feedlake.sources.lake import read_lake, read_parquet_stream, read_response_stream
from feedlake.sources.lake_files import LakeFiles
from feedlake.sources.storage import bulk_listing
from feedlake.sources.topics import open_topic
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming import monitoring
from feedlake.streaming.alerts import raise_stockout_alerts
from feedlake.streaming.ingest import ingest_readings, ingest_to_table, ingest_top_level
from feedlake.streaming.sinks import EVERY_MINUTE, StreamConfig, for_each_batch
from feedlake.streaming.status import upsert_status

Query = Callable[[SparkSession, str], DataFrame]

ONCE = "once"
_SCHEMA_DESCRIPTION = "Tables kept by feedlake"


def publish(spark: SparkSession, responses: str, topic: str, rejects: str) -> None:
    """Publish a Parquet table of API responses, writing invalid JSON to the rejects path."""
    publishing.publish_responses(
        spark.read.parquet(responses), open_topic(topic), rejects
    )


def replay(
    spark: SparkSession, lake: str, topic: str, max_records: int | None = None
) -> None:
    """Republish the lake's readings as snapshot messages.

    --max-records splits larger snapshots. About 2000 records fit a typical 1 MB broker limit.
    """
    readings = spark.read.parquet(lake).withColumn(
        "source_file", col("_metadata.file_path")
    )
    publishing.replay_readings(readings, open_topic(topic), max_records)


def ingest(
    spark: SparkSession,
    topic: str,
    lake: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
    top_level_only: bool = False,
) -> None:
    """Stream a topic into the lake, as flattened readings or with the records left as JSON."""
    ingest_fn = ingest_top_level if top_level_only else ingest_readings
    ingest_fn(
        open_topic(topic).stream(spark), lake, _run(checkpoint, every)
    ).awaitTermination()


def ingest_files(
    spark: SparkSession,
    folder: str,
    lake: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> None:
    """Stream JSON responses from a landing folder into the lake."""
    responses = read_response_stream(spark, folder)
    config = _run(checkpoint, every)
    with bulk_listing(spark):
        ingest_readings(responses, lake, config, ["response_id"]).awaitTermination()


def ingest_table(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> None:
    """Stream a topic directly into a readings table."""
    _ensure_table_schema(spark, table)
    messages = open_topic(topic).stream(spark)
    ingest_to_table(messages, table, _run(checkpoint, every)).awaitTermination()


def preview(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
    rows: int = 5,
) -> None:
    """Print the latest readings in each micro-batch."""
    messages = open_topic(topic).stream(spark)
    monitoring.preview_readings(
        messages, _run(checkpoint, every), rows
    ).awaitTermination()


def quarantine(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> None:
    """Quarantine messages that yield no readings, recording the reason."""
    messages = open_topic(topic).stream(spark)
    monitoring.quarantine_messages(
        messages, folder, _run(checkpoint, every)
    ).awaitTermination()


def status(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> None:
    """Upsert each station's current bike and dock counts."""
    messages = open_topic(topic).stream(spark)
    upsert_status(messages, folder, _run(checkpoint, every)).awaitTermination()


def alerts(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> None:
    """Log an alert when a station runs out of bikes or is restocked."""
    messages = open_topic(topic).stream(spark)
    raise_stockout_alerts(messages, folder, _run(checkpoint, every)).awaitTermination()


def replicate(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
) -> None:
    """Copy each new lake file into a warehouse table."""
    _ensure_table_schema(spark, table)
    loading.replicate_lake(
        spark, lake, table, _run(checkpoint, every)
    ).awaitTermination()


def load(
    spark: SparkSession,
    notifications: str,
    lake: str,
    table: str,
    checkpoint: str,
    every: str = EVERY_MINUTE,
    published_as: str | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> None:
    """Load lake files as their storage notifications arrive in a Parquet folder.

    --published-as is the lake URI used in the notifications, if it differs from the lake path.
    """
    _ensure_table_schema(spark, table)
    stream = read_parquet_stream(spark, notifications, NOTIFICATION_SCHEMA)
    config = _run(checkpoint, every)
    lake_files = LakeFiles(spark, lake, published_as)
    loading.follow_notifications(
        stream, lake_files, table, config, scheme
    ).awaitTermination()


def backfill(
    spark: SparkSession,
    lake: str,
    table: str,
    published_as: str | None = None,
    ingest_date: date | None = None,
) -> None:
    """Load lake files that are missing from the table. The ingest date defaults to today."""
    _ensure_table_schema(spark, table)
    load_date = ingest_date or datetime.now(UTC).date()
    loaded_count = loading.backfill(
        LakeFiles(spark, lake, published_as), table, load_date
    )
    print(f"Loaded {loaded_count} files into {table}")


def refusals(spark: SparkSession, table: str, output: str | None = None) -> None:
    """List the lake files rejected when loading a table, with their incompatible columns."""
    _ensure_table_schema(spark, table)
    _write_or_show(LoadLog(spark, table).states().filter("status = 'refused'"), output)


def audit(
    spark: SparkSession,
    lake: str,
    table: str,
    published_as: str | None = None,
    output: str | None = None,
) -> None:
    """Reconcile a table against the lake and list the files whose rows do not match."""
    _ensure_table_schema(spark, table)
    audit_df = audit_loads(
        read_table(spark, table), LakeFiles(spark, lake, published_as).read()
    )
    _write_or_show(audit_df.filter("status != 'whole'"), output)


def repair(
    spark: SparkSession,
    lake: str,
    table: str,
    published_as: str | None = None,
    ingest_date: date | None = None,
) -> None:
    """Reload partially loaded, duplicated or modified files. The ingest date defaults to today."""
    _ensure_table_schema(spark, table)
    load_date = ingest_date or datetime.now(UTC).date()
    reloaded_count = repair_table(
        LakeFiles(spark, lake, published_as).read(), table, load_date
    )
    print(f"Reloaded {reloaded_count} files into {table}")


def restore(spark: SparkSession, folder: str, schema: str | None = None) -> None:
    """Re-register a warehouse folder's tables and views in the catalog."""
    _write_or_show(
        spark.sql(
            "SHOW TABLES IN IDENTIFIER(?)", [restore_schema(spark, folder, schema)]
        )
    )


def models(spark: SparkSession, table: str) -> None:
    """Build the staging view and the station mart in the same schema as a readings table."""
    schema = _ensure_table_schema(spark, table)
    if existing_folder(spark, table):
        tables.create_readings_table(spark, table)
    _write_or_show(build_models(spark, table, schema))


def merge_mart(spark: SparkSession, lake: str, topic: str, folder: str) -> None:
    """Incrementally merge a topic's new messages into a station mart.

    The first run initializes the mart from the lake, which must not contain any of the topic's
    messages.
    """
    mart = VersionedTable(spark, folder)
    initialize_mart(read_lake(spark, lake), mart)
    messages = open_topic(topic).stream(spark)
    config = _run(f"{folder}/checkpoint", ONCE)
    for_each_batch(
        messages, lambda df, _: merge_into_mart(df, mart), config
    ).awaitTermination()
    _write_or_show(mart.read().groupBy("change").count().orderBy("change"))


def check(spark: SparkSession, lake: str, quarantined: str) -> None:
    """Run data quality checks on the lake and overwrite a table with the failing readings."""
    _ensure_table_schema(spark, quarantined)
    _write_or_show(validate_readings(read_lake(spark, lake), quarantined))


def flow(
    spark: SparkSession, topic: str, lake: str, schema: str, progress: str
) -> None:
    """Update the lake, warehouse table, staging view and mart from a topic."""
    _create_or_restore_schema(spark, schema)
    _write_or_show(run_pipeline(spark, open_topic(topic), lake, schema, progress))


def set_expiry(spark: SparkSession, table: str, expires_at: datetime) -> None:
    """Set a table's expiry timestamp, which drop-expired enforces."""
    _ensure_table_schema(spark, table)
    tables.set_expiry(spark, table, expires_at)


def drop_expired(
    spark: SparkSession, schema: str, as_of: datetime | None = None
) -> None:
    """Drop the expired tables in a schema."""
    _create_or_restore_schema(spark, schema)
    for table in tables.drop_expired_tables(spark, schema, as_of or datetime.now(UTC)):
        location = existing_folder(spark, table)
        print(
            f"Dropped {table}"
            + (f"; its files are left in {location}" if location else "")
        )


def compact(spark: SparkSession, lake: str, destination: str) -> None:
    """Deduplicate and compact the lake into a few files per day, overwriting the destination."""
    lake_upkeep.compact_lake(spark, lake, destination)


def enrich_charts(
    spark: SparkSession,
    folder: str,
    destination: str,
    single_file: bool = False,
    header: bool = False,
    sep: str = ",",
) -> None:
    """Enrich chart CSV files with energy class and weight, overwriting the destination."""
    files.export_enriched(spark, folder, destination, single_file, header, sep)


def normalize_charts(
    spark: SparkSession,
    folder: str,
    destination: str,
    checkpoint: str,
    files_per_batch: int = 2,
    header: bool = False,
    sep: str = ",",
) -> None:
    """Normalize column types in new chart CSV files and export each under its original name."""
    config = _run(checkpoint, ONCE)
    query = files.normalize_files(
        spark, folder, destination, config, files_per_batch, header, sep
    )
    query.awaitTermination()


def validate_charts(
    spark: SparkSession, folder: str, accepted: str, quarantined: str
) -> None:
    """Validate the lines of chart CSV files and overwrite the accepted and quarantined tables."""
    for table in (accepted, quarantined):
        _ensure_table_schema(spark, table)
    validation_df = intake.validate_lines(
        read_numbered_lines(spark, folder), accepted, quarantined
    )
    _write_or_show(validation_df.groupBy("status").count().orderBy("status"))


def merge_tracks(spark: SparkSession, entries: str, folder: str, tracks: str) -> None:
    """Merge new chart CSV files into a tracks table that is initialized from Parquet entries."""
    table = VersionedTable(spark, tracks)
    intake.initialize_track_table(spark.read.parquet(entries), table)
    intake.merge_track_files(read_numbered_lines(spark, folder), table)
    _write_or_show(table.read().groupBy("change").count().orderBy("change"))


def query_charts(
    spark: SparkSession,
    folder: str,
    statement: str,
    output: str | None = None,
    sep: str = ",",
) -> None:
    """Run SQL on a folder's CSV files, exposed as chart_files with columns _c0 to _c27."""
    _write_or_show(files.query_csv_files(spark, folder, statement, sep), output)


def report(
    spark: SparkSession, query: Query, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a folder of Parquet datasets. Show the first rows, or write them all."""
    _write_or_show(query(spark, data_dir), output)


def _run(checkpoint: str, every: str) -> StreamConfig:
    return StreamConfig(checkpoint, None if every == ONCE else every)


def _ensure_table_schema(spark: SparkSession, table: str) -> str:
    return _create_or_restore_schema(
        spark, table.rpartition(".")[0] or spark.catalog.currentDatabase()
    )


def _create_or_restore_schema(spark: SparkSession, schema: str) -> str:
    """Create the schema if missing, and re-register tables and views from earlier sessions."""
    create_schema(spark, schema, _SCHEMA_DESCRIPTION)
    return restore_schema(spark, schema_folder(spark, schema), schema)


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()

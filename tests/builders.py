"""Test data builders and helpers. All stations, tracks and payloads are synthetic."""

import base64
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.sources.datasets import DATASET_SCHEMAS, create_inline_table
from feedlake.sources.topics import FolderTopic

# A Wednesday.
START_TIME = datetime(2024, 5, 8, tzinfo=UTC)


def time_at(**offset) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(**offset)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def make_dataframe(spark: SparkSession, schema: schemas.Columns, rows) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    assert all(row.keys() <= schema.keys() for row in rows)
    return create_inline_table(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def make_reading(
    station="A", event_time=START_TIME, bikes=5, docks=5, **overrides
) -> dict:
    """Build a station reading whose default values pass all data quality rules."""
    return {
        "source_file": "gs://lake/a.parquet",
        "total_count": 3,
        "stationcode": station,
        "name": "Town hall",
        "is_installed": "OUI",
        "capacity": 20,
        "numdocksavailable": docks,
        "numbikesavailable": bikes,
        "is_renting": "OUI",
        "is_returning": "OUI",
        "duedate": "2024-05-08T00:00:00+00:00",
        "longitude": 2.0,
        "latitude": 48.0,
        "code_insee_commune": "1",
        "timestamp": event_time,
        **overrides,
    }


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, DATASET_SCHEMAS["station_readings"], rows)


def make_entries_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.CHART_ENTRY_SCHEMA, rows)


def make_record(station="A", bikes=5, **overrides) -> dict:
    return {"stationcode": station, "numbikesavailable": bikes, **overrides}


def make_snapshot(*records, total_count=3) -> bytes:
    return json.dumps({"total_count": total_count, "results": records}).encode()


def make_messages_df(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    """Build one message per payload, in a single topic partition with offsets starting at 0."""
    rows = [(0, offset, START_TIME, payload) for offset, payload in enumerate(payloads)]
    return create_inline_table(spark, rows, schemas.MESSAGE_SCHEMA)


def make_notification(
    notification_id: int, object_name, publish_time=START_TIME, bucket="lake"
) -> dict:
    data = base64.b64encode(
        json.dumps({"bucket": bucket, "name": object_name}).encode()
    ).decode()
    return {
        "notification_id": notification_id,
        "publish_time": publish_time,
        "data": data,
    }


def make_notifications_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.NOTIFICATION_SCHEMA, rows)


def make_chart_line(**fields: str) -> str:
    """Build a CSV line from the given fields without escaping them, leaving the rest empty."""
    assert fields.keys() <= schemas.CHART_FILE_SCHEMA.keys()
    return ",".join(fields.get(name, "") for name in schemas.CHART_FILE_SCHEMA)


class FakeTopic:
    """A file-backed topic that tests publish messages to between runs of a streaming query."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.spark = spark
        self.topic = FolderTopic(str(folder))
        self.sent = 0

    def send(self, *messages: tuple[datetime, bytes | None]) -> None:
        timestamps, payloads = zip(*messages)
        columns = {
            "msg_partition": [0] * len(timestamps),
            "msg_offset": range(self.sent, self.sent + len(timestamps)),
            "timestamp": timestamps,
            "value": pa.array(payloads, pa.binary()),
        }
        pq.write_table(pa.table(columns), f"{self.topic.path}/{self.sent}.parquet")
        self.sent += len(timestamps)

    def stream(self) -> DataFrame:
        return self.topic.stream(self.spark)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def uncoalesced(spark: SparkSession, partitions: int):
    """Temporarily set the shuffle partition count and disable AQE partition coalescing."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": partitions,
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

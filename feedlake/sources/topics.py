"""Message topics backed by Kafka or by a Parquet folder.

Both expose messages as ``msg_partition``, ``msg_offset``, ``timestamp`` and ``value``, so jobs
can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from feedlake.schemas import MESSAGE_SCHEMA, to_ddl
from feedlake.sources.lake import read_parquet_stream
from feedlake.sources.storage import StoragePath, isolated_staging

MESSAGES_PER_BATCH = 5_000_000

_KAFKA_SCHEME = "kafka://"

# Spark's Kafka writer sets each record's timestamp to the send time. This header preserves the
# original timestamp of a replayed message, as microseconds since the epoch.
_TIMESTAMP_HEADER = "made_at_micros"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector: security settings, ``maxOffsetsPerTrigger``,
    or ``minPartitions`` to split a hot partition across several tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset and skip offsets lost to retention."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        """Return options that cap the batch size, so a restart replays only one batch of a backlog."""
        return {
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
            **self.reader_options(),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return from_kafka(
            spark.readStream.load(format="kafka", **self.stream_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return from_kafka(spark.read.load(format="kafka", **self.reader_options()))

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with a ``timestamp`` and a ``value`` as unkeyed messages, at least once."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(messages).write.save(format="kafka", mode="append", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for archiving or for running without a broker.

    ``options`` are passed through to the file stream, for example ``maxBytesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the folder as a streaming DataFrame, starting from the earliest file."""
        return read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the folder's current messages, including any extra columns published with them."""
        return spark.read.parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append rows with a ``timestamp`` and a ``value``.

        Each task writes a new topic partition, so assigning offsets needs no shuffle. Concurrent
        publishers are not supported.
        """
        # The lower 33 bits of this ID are the row index within the task.
        row_index = monotonically_increasing_id() % (1 << 33)
        first_partition = self._next_partition(messages.sparkSession)
        position_columns = {
            "msg_partition": spark_partition_id().cast("long") + first_partition,
            "msg_offset": row_index,
        }
        with isolated_staging(messages.sparkSession):
            messages.withColumns(position_columns).write.mode("append").parquet(
                self.path
            )

    def _next_partition(self, spark: SparkSession) -> int:
        if not StoragePath(spark, self.path).exists():
            return 0
        existing_messages = spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)
        return existing_messages.agg(
            coalesce(F.max("msg_partition") + 1, lit(0))
        ).first()[0]


Topic = KafkaTopic | FolderTopic


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic.

    Both accept options as a URL query string: ``?minPartitions=64&failOnDataLoss=true``.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {address}")
    return KafkaTopic(servers, name, options)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    timestamp_header = get(
        F.filter("headers", lambda header: header["key"] == _TIMESTAMP_HEADER), 0
    )
    event_time = timestamp_micros(
        timestamp_header["value"].cast("string").try_cast("long")
    )
    return records.select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        coalesce(event_time, "timestamp").alias("timestamp"),
        "value",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records."""
    micros = unix_micros("timestamp").cast("string").cast("binary")
    timestamp_header = struct(
        lit(_TIMESTAMP_HEADER).alias("key"), micros.alias("value")
    )
    return messages.select("value", array(timestamp_header).alias("headers"))

"""Maintain a table of each station's current bike and dock availability from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.missing import all_not_null
from feedlake.operators.ranking import max_row_per_group
from feedlake.operators.snapshots import flatten_snapshots
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.sinks import StreamConfig, for_each_batch

# Order matters: a station's latest reading is chosen by timestamp, with the rest as tie-breakers.
_STATUS_COLUMNS = ["timestamp", "numbikesavailable", "numdocksavailable", "capacity"]


def initialize_status_table(readings: DataFrame, path: str) -> None:
    """Initialize the status table from historical readings, unless it already exists."""
    VersionedTable(readings.sparkSession, path).start_with(
        _get_latest_readings(readings)
    )


def upsert_status(
    messages: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert each micro-batch into the status table.

    The merge keeps the latest reading per station, so late, duplicate and replayed messages
    cannot overwrite newer data.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, path)
        table.commit(
            _get_latest_readings(
                table.read().unionByName(batch_df) if table.version() else batch_df
            )
        )

    return for_each_batch(
        flatten_snapshots(messages, ["stationcode", *_STATUS_COLUMNS]),
        upsert_batch,
        config,
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return max_row_per_group(
        readings.filter(all_not_null("stationcode")), ["stationcode"], _STATUS_COLUMNS
    )

"""Read named Parquet datasets from a data directory and build small tables from Python rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake import schemas

DATASET_SCHEMAS = {
    "api_responses": schemas.API_RESPONSE_SCHEMA,
    "feed_messages": schemas.MESSAGE_SCHEMA,
    "station_readings": {"source_file": "STRING", **schemas.READING_SCHEMA},
    "warehouse_readings": {
        "source_file": "STRING",
        **schemas.WAREHOUSE_READING_SCHEMA,
        "ingest_date": "DATE",
    },
    "object_notifications": schemas.NOTIFICATION_SCHEMA,
    "chart_entries": schemas.CHART_ENTRY_SCHEMA,
    "chart_lines": schemas.FILE_LINE_SCHEMA,
    "shop_users": schemas.SHOP_USER_SCHEMA,
    "shop_orders": schemas.SHOP_ORDER_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path under ``data_dir``. It may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schemas.to_ddl(DATASET_SCHEMAS[name])).parquet(
        dataset_path(data_dir, name)
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: schemas.Columns
) -> DataFrame:
    """Create a DataFrame from Python rows.

    Passing the rows through Arrow embeds them in the query plan, so the optimizer knows their
    size and scanning them does not require a Python worker.
    """
    schema = StructType.fromDDL(schemas.to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

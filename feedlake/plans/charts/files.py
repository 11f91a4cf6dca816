"""Jobs that enrich, normalize, query and sample chart data as folders of CSV files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.plans.charts.features import enrich
from feedlake.schemas import CHART_FILE_SCHEMA
from feedlake.sources.csv_files import (
    export_csv,
    read_csv,
    read_csv_cells,
    read_export,
    read_csv_stream,
)
from feedlake.sources.storage import require_disjoint_paths
from feedlake.streaming.sinks import StreamConfig, write_to_csv

FILES_VIEW = "chart_files"


def export_enriched(
    spark: SparkSession,
    source: str,
    destination: str,
    single_file: bool = False,
    header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Overwrite the destination with the enriched rows of the source folder, and read it back."""
    require_disjoint_paths(spark, source, destination)
    enriched_df = enrich(read_csv(spark, source, CHART_FILE_SCHEMA, header, sep))
    export_csv(enriched_df, destination, single_file)
    return read_export(spark, destination, dict(enriched_df.dtypes))


def normalize_files(
    spark: SparkSession,
    source: str,
    destination: str,
    stream_config: StreamConfig,
    files_per_batch: int = 2,
    header: bool = False,
    sep: str = ",",
    resolve_file_name: Callable[[Column], Column] = lambda name: name,
) -> StreamingQuery:
    """Cast each new file in the source folder to the chart schema and export it with a header.

    Each file goes to the partition ``source_file=<file name>``, so a large file is read and written
    in parallel. Files exported by an earlier run are skipped. For files delivered in multiple
    parts, ``resolve_file_name`` maps a part's name to the original file name.
    """
    lines_df = read_csv_stream(
        spark, source, CHART_FILE_SCHEMA, files_per_batch, header, sep
    )
    resolved_df = lines_df.withColumn(
        "source_file", resolve_file_name(lines_df["source_file"])
    )
    return write_to_csv(
        resolved_df, destination, stream_config, partition_by=["source_file"]
    )


def read_normalized(spark: SparkSession, destination: str) -> DataFrame:
    """Read the rows exported by ``normalize_files``, each with its ``source_file``."""
    lines_df = read_export(spark, destination, CHART_FILE_SCHEMA)
    # The column comes from partition discovery, so it is absent until a row has been exported.
    source_file_expr = (
        "source_file" if "source_file" in lines_df.columns else "string(NULL)"
    )
    return lines_df.selectExpr(f"{source_file_expr} AS source_file", *CHART_FILE_SCHEMA)


def query_csv_files(
    spark: SparkSession,
    source: str,
    query: str = f"SELECT * FROM {FILES_VIEW}",
    sep: str = ",",
) -> DataFrame:
    """Query CSV files in place via the ``chart_files`` view, with string columns ``_c0`` onward."""
    raw_schema = {
        f"_c{position}": "STRING" for position in range(len(CHART_FILE_SCHEMA))
    }
    read_csv_cells(spark, source, raw_schema, sep=sep).createOrReplaceTempView(
        FILES_VIEW
    )
    return spark.sql(query)


def export_sample(
    entries_df: DataFrame, destination: str, limit: int = 10_000
) -> DataFrame:
    """Overwrite the destination with one CSV file of ``limit`` arbitrary rows, and read it back."""
    export_csv(entries_df.limit(limit), destination, single_file=True)
    return read_export(
        entries_df.sparkSession, destination, dict(entries_df.dtypes), multi_line=True
    )

"""Read and write standard CSV: comma-separated, quotes escaped by doubling, literal backslashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from feedlake.functions.csv_cells import cell_count, cast_cells
from feedlake.operators.series import Series
from feedlake.schemas import FILE_LINE_SCHEMA, Columns, to_ddl
from feedlake.sources.lake import NO_FILE_AGE_LIMIT_OPTIONS
from feedlake.sources.storage import StoragePath, require_safe_overwrite

DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_OPTIONS = {**DIALECT_OPTIONS, "header": "true"}

# Recursive lookup stops Spark from inferring a partition from a subfolder named like "a=b".
_FILE_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
_UNREADABLE_NAMES_GLOB = "{.,[._]*.,*:*.}csv"

# from_csv treats U+FFFF as end of input, so it is escaped with U+FFFE.
_ESCAPES = [("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1")]


def read_csv_cells(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Read the folder's top-level ``*.csv`` files as string columns, skipping blank lines.

    Cells map to columns by position. Extra cells are dropped, and missing or empty ones are
    null. A file's first line is treated as data unless ``header`` is set.
    """
    is_top_level = _build_top_level_file_filter(spark, folder)
    reader = spark.read.schema(_to_string_schema(columns)).options(
        **DIALECT_OPTIONS, **_FILE_LISTING_OPTIONS
    )
    return reader.csv(folder, header=header, sep=sep).filter(is_top_level)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Read with ``read_csv_cells`` and cast to the declared types. Invalid values become null."""
    return read_csv_cells(spark, folder, columns, header, sep).withColumns(
        cast_cells(columns)
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    files_per_batch: int,
    header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Stream CSV files in micro-batches, parsing like ``read_csv`` and adding ``source_file``."""
    is_top_level = _build_top_level_file_filter(spark, folder)
    reader = spark.readStream.schema(_to_string_schema(columns)).options(
        **DIALECT_OPTIONS,
        **_FILE_LISTING_OPTIONS,
        **NO_FILE_AGE_LIMIT_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
    )
    raw_df = reader.csv(f"{folder}/*.csv", header=header, sep=sep).filter(is_top_level)
    return raw_df.select(_decode_file_name().alias("source_file"), "*").withColumns(
        cast_cells(columns)
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's top-level ``*.csv`` files as ``file_name``, ``line_no`` and raw ``line``.

    Large files are read in parallel blocks, and line numbering continues across block boundaries.
    """
    is_top_level = _build_top_level_file_filter(spark, folder)
    raw_df = (
        spark.read.options(**_FILE_LISTING_OPTIONS).text(folder).filter(is_top_level)
    )
    lines = raw_df.select(
        _decode_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_read"),
        col("value").alias("line"),
    )
    file_series = Series(["file_name"], "order_read", col("block"))
    return file_series.with_row_number(lines, "line_no").select(*FILE_LINE_SCHEMA)


def filter_csv_lines(lines: DataFrame) -> DataFrame:
    """Filter rows of ``file_name`` and ``line`` to the lines that ``read_csv`` would read."""
    file_name = col("file_name")
    return lines.filter(
        file_name.endswith(".csv") & ~file_name.contains("/") & col("line").rlike(r"\S")
    )


def parse_csv_cells(lines: DataFrame, columns: Columns) -> DataFrame:
    """Parse each ``line`` into the given columns as strings, adding its cell count as ``cells``."""
    options = {**DIALECT_OPTIONS, "columnNameOfCorruptRecord": "_ragged"}
    escaped_line = _apply_replacements(col("line"), _ESCAPES)
    record = from_csv(
        escaped_line, f"{_to_string_schema(columns)}, _ragged STRING", options
    )
    unescapes = [(escaped, plain) for plain, escaped in reversed(_ESCAPES)]
    unescaped_columns = {
        name: _apply_replacements(col(name), unescapes) for name in columns
    }
    # Lines with too few or too many cells go to the corrupt record column. Count only those.
    num_cells = when(col("_ragged").isNull(), len(columns)).otherwise(
        cell_count(col("_ragged"))
    )
    # The generator blocks predicate pushdown, which could otherwise parse the line once per cell.
    parsed_df = lines.select("*", inline(array(record)))
    return parsed_df.withColumns({**unescaped_columns, "cells": num_cells}).drop(
        "_ragged"
    )


def export_csv(df: DataFrame, destination: str, single_file: bool = False) -> None:
    """Write CSV files with headers to a new or empty folder, or overwrite a previous export.

    Use ``single_file`` only for results small enough for one task to write. Repartitioning keeps
    the upstream computation parallel, which ``coalesce`` would not.
    """
    require_safe_overwrite(df.sparkSession, destination, "part-*.csv")
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**EXPORT_OPTIONS).csv(destination, mode="overwrite")


def read_export(
    spark: SparkSession, folder: str, columns: Columns, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export. ``multi_line`` allows newlines in cells but makes files unsplittable."""
    # Nulls are written as empty fields and empty strings as "". Without a distinct nullValue,
    # the reader parses both as null.
    reader = spark.read.schema(to_ddl(columns)).options(
        **EXPORT_OPTIONS, nullValue="\0"
    )
    return reader.csv(folder, multiLine=multi_line)


def _to_string_schema(columns: Columns) -> str:
    return to_ddl(dict.fromkeys(columns, "STRING"))


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _build_top_level_file_filter(spark: SparkSession, folder: str) -> Column:
    """Build a predicate that excludes files in subfolders, so Spark prunes them before reading.

    Raise ``ValueError`` if the folder has files that Spark would silently skip or fail to open.
    """
    if unreadable := sorted(
        StoragePath(spark, folder).children_like(_UNREADABLE_NAMES_GLOB)
    ):
        raise ValueError(
            f"Spark cannot read {', '.join(unreadable)} in {folder}: rename them"
        )
    depth = len([part for part in StoragePath(spark, folder).uri().split("/") if part])
    return col("_metadata.file_path").rlike(f"^([^/]++/++){{{depth}}}[^/]++$")


def _decode_file_name() -> Column:
    # The name is percent-encoded. Escape plus signs so url_decode does not turn them into spaces.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))

"""Ingestion of raw chart lines with the columns ``file_name``, ``line_no`` and ``line``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from feedlake.functions.csv_cells import first_invalid_cell_position, cast_cells
from feedlake.functions.missing import all_not_null
from feedlake.operators.merging import merge_aggregates
from feedlake.operators.reuse import with_pushdown_barrier
from feedlake.schemas import CHART_FILE_SCHEMA
from feedlake.sources.catalog import replace_table
from feedlake.sources.csv_files import filter_csv_lines, parse_csv_cells
from feedlake.sources.scratch import materialize
from feedlake.sources.versioned import VersionedTable

_LINE_KEY_COLUMNS = ["file_name", "line_no"]
_VALIDATION_COLUMNS = ["cells", "status", "first_bad_cell"]


def parse_and_classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed columns and assign each line a validation ``status``.

    ``header``      a header row, at any position in the file
    ``cell_count``  too few or too many ``cells``
    ``bad_cell``    the cell at ``first_bad_cell`` cannot be cast to its column's type
    ``ok``          none of the above
    """
    is_header = expr("as_written.title = 'title' AND as_written.rank = 'rank'")
    status = (
        when(is_header, "header")
        .when(col("cells") != len(CHART_FILE_SCHEMA), "cell_count")
        .when(col("first_bad_cell").isNotNull(), "bad_cell")
        .otherwise("ok")
    )
    return with_pushdown_barrier(
        parse_csv_cells(filter_csv_lines(lines_df), CHART_FILE_SCHEMA)
        .withColumn("as_written", struct(*CHART_FILE_SCHEMA))
        .withColumns(cast_cells(CHART_FILE_SCHEMA))
        .withColumn(
            "first_bad_cell",
            first_invalid_cell_position(CHART_FILE_SCHEMA, "as_written"),
        )
        .withColumn("status", status)
        .withColumn(
            "first_bad_cell", expr("if(status = 'bad_cell', first_bad_cell, NULL)")
        )
        .drop("as_written")
    )


def validate_lines(
    lines_df: DataFrame, accepted_table: str, quarantine_table: str
) -> DataFrame:
    """Write valid lines to the accepted table as typed rows, and quarantine the rest as raw text.

    Both tables are overwritten. Returns each line's validation result, read back from the tables.
    """
    raw_line_if_invalid = expr("if(status = 'ok', NULL, line)")
    classified_df = materialize(
        parse_and_classify_lines(lines_df).withColumn("line", raw_line_if_invalid)
    )
    valid_df = classified_df.filter("status = 'ok'").select(
        *_LINE_KEY_COLUMNS, *CHART_FILE_SCHEMA
    )
    invalid_df = classified_df.filter("status != 'ok'").select(
        *_LINE_KEY_COLUMNS, *_VALIDATION_COLUMNS, "line"
    )
    accepted_df = replace_table(
        valid_df, accepted_table, "Chart lines that fit the schema"
    )
    quarantined_df = replace_table(
        invalid_df, quarantine_table, "Chart lines that do not"
    )
    accepted_status_df = accepted_df.select(
        *_LINE_KEY_COLUMNS, lit(len(CHART_FILE_SCHEMA)), lit("ok"), lit(None)
    )
    return quarantined_df.drop("line").union(accepted_status_df)


def aggregate_track_totals(entries_df: DataFrame) -> DataFrame:
    """Return the title, entry count, total streams and best rank of each ranked track."""
    return (
        entries_df.filter(all_not_null("track_id", "rank"))
        .groupBy("track_id")
        .agg(
            F.min("title").alias("title"),
            count("*").alias("entries"),
            F.sum(zeroifnull("streams")).alias("total_streams"),
            F.min("rank").alias("best_rank"),
        )
    )


def initialize_track_table(entries_df: DataFrame, track_table: VersionedTable) -> None:
    """Initialize the track table from historical entries, unless it already exists."""
    track_table.start_with(
        aggregate_track_totals(entries_df).withColumn("change", lit("unchanged"))
    )


def merge_track_files(lines_df: DataFrame, track_table: VersionedTable) -> None:
    """Merge unprocessed CSV files, identified by file name, into the track table."""
    new_lines_df = track_table.claim(lines_df, ["file_name"])
    if new_lines_df is None:
        return
    entries_df = parse_csv_cells(
        filter_csv_lines(new_lines_df), CHART_FILE_SCHEMA
    ).withColumns(cast_cells(CHART_FILE_SCHEMA))
    merge_functions = {
        "title": F.min,
        "entries": F.sum,
        "total_streams": F.sum,
        "best_rank": F.min,
    }
    track_table.commit(
        merge_aggregates(
            track_table.read(),
            aggregate_track_totals(entries_df),
            ["track_id"],
            merge_functions,
        )
    )

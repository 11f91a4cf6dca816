"""Reports on chart entries by region, track, artist and market."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    nanvl,
    regexp_extract_all,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    split,
    transform,
    trim,
    zeroifnull,
)

from feedlake.functions.missing import finite_or_null, all_not_null
from feedlake.operators.ranking import top_n_per_group
from feedlake.plans.charts.features import energy_class
from feedlake.schemas import CHART_ENTRY_SCHEMA

_FLOAT_FEATURES = [
    name for name, dtype in CHART_ENTRY_SCHEMA.items() if dtype == "FLOAT"
]
CORRELATION_COLUMNS = sorted(["popularity", *_FLOAT_FEATURES])


def compute_totals(entries_df: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct row count and danceability sum, in one scan."""
    danceability = nanvl(col("af_danceability").cast("double"), lit(None))
    return _deduplicate_with_counts(entries_df).agg(
        zeroifnull(F.sum("copies")).alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum(danceability * col("copies")).alias("danceability_sum"),
    )


def get_entries_by_artist_desc(entries_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` entries by artist, descending. Each task emits only its top N."""
    sort_order = [
        desc_nulls_last("artist"),
        asc_nulls_last("title"),
        asc_nulls_last("album"),
    ]
    return (
        entries_df.select("title", "album", "artist").orderBy(*sort_order).limit(limit)
    )


def aggregate_energy_classes_by_region(entries_df: DataFrame) -> DataFrame:
    """Aggregate distinct entries and their streams by region, chart and energy class."""
    class_totals_df = (
        _deduplicate_with_counts(entries_df)
        .groupBy("region", "chart", energy_class().alias("energy_class"))
        .agg(
            count("*").alias("entries"),
            F.sum(zeroifnull("streams")).alias("total_streams"),
        )
    )
    entries_per_chart = F.sum("entries").over(Window.partitionBy("region", "chart"))
    return class_totals_df.withColumn("entry_share", col("entries") / entries_per_chart)


def rank_top_tracks(entries_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` most streamed tracks in each region, after deduplicating entries."""
    track_totals_df = (
        _deduplicate_with_counts(
            entries_df.filter(all_not_null("region", "track_id", "streams"))
        )
        .groupBy("region", "track_id")
        .agg(
            F.min("title").alias("title"),
            F.sum("streams").alias("total_streams"),
            count("*").alias("entries"),
        )
    )
    top_tracks_df = top_n_per_group(
        track_totals_df, ["region"], [desc("total_streams"), "track_id"], top_n
    )
    return top_tracks_df.select(
        "region", "place", "track_id", "title", "total_streams", "entries"
    )


def aggregate_artist_streams(entries_df: DataFrame) -> DataFrame:
    """Aggregate distinct entries, tracks and streams per artist. Collaborators get full credit."""
    artist_names = array_distinct(
        transform(split("artist", ","), lambda name: trim(name))
    )
    return (
        _deduplicate_with_counts(entries_df)
        .withColumn("artist_name", explode(array_remove(artist_names, "")))
        .groupBy("artist_name")
        .agg(
            count("*").alias("entries"),
            count_distinct("track_id").alias("tracks"),
            F.sum(zeroifnull("streams")).alias("total_streams"),
            F.min("rank").alias("best_rank"),
        )
    )


def compute_market_reach(entries_df: DataFrame) -> DataFrame:
    """Compute the count and share of charting tracks available in each market.

    A track's entries repeat its market list, so the lists are deduplicated before being exploded.
    """
    track_entries_df = entries_df.filter(all_not_null("track_id"))
    market_codes = regexp_extract_all("available_markets", lit("'([A-Z]{2})(?=')"))
    total_tracks = track_entries_df.agg(count_distinct("track_id")).scalar()
    return (
        track_entries_df.select("track_id", "available_markets")
        .distinct()
        .select("track_id", explode(market_codes).alias("market"))
        .groupBy("market")
        .agg(count_distinct("track_id").alias("tracks"))
        .withColumn("reach", col("tracks") / total_tracks)
    )


def compute_feature_correlations(entries_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``CORRELATION_COLUMNS``.

    Each pair uses only the rows where both values are present and finite.
    """
    column_pairs = list(combinations(CORRELATION_COLUMNS, 2))
    numeric_df = entries_df.select(
        *(finite_or_null(name).alias(name) for name in CORRELATION_COLUMNS)
    )
    # An all-null row affects no statistic, but ensures every pair appears even for empty input.
    null_row_df = entries_df.sparkSession.range(1).select(
        *(lit(None) for _ in CORRELATION_COLUMNS)
    )
    stack_args = ", ".join(
        f"{index}, {a}, {b}" for index, (a, b) in enumerate(column_pairs)
    )
    not_null_filter = "FILTER (WHERE a IS NOT NULL AND b IS NOT NULL)"
    moments_df = (
        numeric_df.union(null_row_df)
        .selectExpr(f"stack({len(column_pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("pair")
        .agg(
            regr_count("a", "b").alias("pairs"),
            regr_sxy("a", "b").alias("joint"),
            (regr_sxx("a", "b") * regr_syy("a", "b")).alias("separate"),
            expr(
                f"min(a) {not_null_filter} < max(a) {not_null_filter} AND min(b) {not_null_filter} < max(b) {not_null_filter} AS both_vary"
            ),
        )
    )
    column_a_names, column_b_names = (lit(list(names)) for names in zip(*column_pairs))
    return moments_df.select(
        column_a_names[col("pair")].alias("column_a"),
        column_b_names[col("pair")].alias("column_b"),
        "pairs",
        expr("if(both_vary, try_divide(joint, sqrt(separate)), NULL) AS correlation"),
    )


def _deduplicate_with_counts(entries_df: DataFrame) -> DataFrame:
    """Return the distinct entries, each with its occurrence count in ``copies``."""
    return entries_df.groupBy(*entries_df.columns).agg(count("*").alias("copies"))

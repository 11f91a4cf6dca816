"""Chart jobs that run on the ``chart_entries`` and ``chart_lines`` datasets in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import profiling
from feedlake.plans.charts import features, files, intake, reports, sound
from feedlake.sources.datasets import read_dataset
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.versioned import VersionedTable


def chart_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric and string column, before and after filling missing numeric values."""
    return profiling.describe(_read_chart_entries(spark, data_dir))


def chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric column with exact moments and approximate quartiles."""
    return profiling.summarize(_read_chart_entries(spark, data_dir))


def chart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows, and sum danceability."""
    return reports.compute_totals(_read_chart_entries(spark, data_dir))


def chart_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the entries on all columns."""
    return _read_chart_entries(spark, data_dir).distinct()


def chart_frequent_titles(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Find the titles whose share of rows exceeds ``support`` (1% by default)."""
    return profiling.frequent_values(
        _read_chart_entries(spark, data_dir), "title", support
    )


def chart_high_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose energy is above 0.5."""
    return features.filter_high_energy(_read_chart_entries(spark, data_dir))


def chart_top_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 20 rows in descending order of artist."""
    return reports.get_entries_by_artist_desc(_read_chart_entries(spark, data_dir))


def chart_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a sample of 10,000 arbitrary rows as a single CSV file."""
    destination = f"{create_scratch_folder(spark, 'extract')}/extract"
    return files.export_sample(_read_chart_entries(spark, data_dir), destination)


def chart_track_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a track table from the entries, then upsert the newly landed CSV lines into it."""
    track_table = VersionedTable(spark, create_scratch_folder(spark, "tracks"))
    intake.initialize_track_table(_read_chart_entries(spark, data_dir), track_table)
    intake.merge_track_files(read_dataset(spark, data_dir, "chart_lines"), track_table)
    return track_table.read()


def chart_class_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's entries and streams by energy class."""
    return reports.aggregate_energy_classes_by_region(
        _read_chart_entries(spark, data_dir)
    )


def chart_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most streamed tracks in each region."""
    return reports.rank_top_tracks(_read_chart_entries(spark, data_dir))


def chart_artist_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries and streams per artist, including collaborations."""
    return reports.aggregate_artist_streams(_read_chart_entries(spark, data_dir))


def chart_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charting tracks available in each market."""
    return reports.compute_market_reach(_read_chart_entries(spark, data_dir))


def chart_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the audio features with each other and with popularity."""
    return reports.compute_feature_correlations(_read_chart_entries(spark, data_dir))


def chart_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a track popularity model on audio features, and test it on newer releases."""
    return sound.predict_popularity(_read_chart_entries(spark, data_dir))


def chart_sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tracks into six clusters by their audio features."""
    return sound.cluster_tracks(_read_chart_entries(spark, data_dir))


def chart_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbors by audio features."""
    return sound.find_similar_tracks(_read_chart_entries(spark, data_dir))


def _read_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "chart_entries")

"""Models built on audio features: popularity prediction, clustering and similarity search.

Entries are first aggregated to one row per track, so frequently charting tracks are not
overweighted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from feedlake.functions.missing import finite_or_null, all_not_null
from feedlake.operators.learning import fit_predictor, assign_clusters
from feedlake.operators.similarity import find_similar_vectors
from feedlake.schemas import CHART_ENTRY_SCHEMA
from feedlake.sources.scratch import materialize

AUDIO_FEATURES = [name for name in CHART_ENTRY_SCHEMA if name.startswith("af_")]

# These features all range from 0 to 1, so distances can be computed without rescaling.
SIMILARITY_FEATURES = [
    "af_danceability",
    "af_energy",
    "af_speechiness",
    "af_acousticness",
    "af_instrumentalness",
    "af_liveness",
    "af_valence",
]

TEST_SPLIT_DATE = date(2023, 1, 1)


def build_track_feature_vectors(entries_df: DataFrame) -> DataFrame:
    """Average each track's ``SIMILARITY_FEATURES`` into the feature vector ``sound``.

    Only rows with all of these features between 0 and 1 are used, and ``entries`` counts them.
    """
    has_valid_features = expr(
        " AND ".join(f"{name} BETWEEN 0 AND 1" for name in SIMILARITY_FEATURES)
    )
    return (
        entries_df.filter(col("track_id").isNotNull() & has_valid_features)
        .groupBy("track_id")
        .agg(
            count("*").alias("entries"),
            array(*map(avg, SIMILARITY_FEATURES)).alias("sound"),
        )
    )


def cluster_tracks(entries_df: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Assign each track a ``cluster`` by audio features, with its ``distance`` to the centroid."""
    return assign_clusters(
        build_track_feature_vectors(entries_df), "sound", num_clusters
    ).drop("sound")


def find_similar_tracks(entries_df: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Find each track's ``num_neighbors`` approximate nearest neighbors by audio features."""
    vectors_df = build_track_feature_vectors(entries_df).selectExpr(
        "track_id AS id", "sound AS vector"
    )
    return find_similar_vectors(vectors_df, num_neighbors).withColumnRenamed(
        "id", "track_id"
    )


def predict_popularity(
    entries_df: DataFrame, split_date: date = TEST_SPLIT_DATE
) -> DataFrame:
    """Return each track's ``actual`` mean popularity and that ``predicted`` from audio features.

    The model is a ridge regression fitted on the tracks released before ``split_date``, whose
    ``split`` is ``train``. Missing features are imputed with the training set mean.
    """
    tracks_df = materialize(
        entries_df.filter(all_not_null("track_id", "popularity", "release_date"))
        .groupBy("track_id")
        .agg(
            when(F.min("release_date") >= split_date, "test")
            .otherwise("train")
            .alias("split"),
            avg("popularity").alias("actual"),
            *(avg(finite_or_null(name)).alias(name) for name in AUDIO_FEATURES),
        )
    )
    train_df = tracks_df.filter("split = 'train'")
    train_means = train_df.agg(*map(avg, AUDIO_FEATURES)).first()
    features = [
        coalesce(name, lit(mean or 0.0))
        for name, mean in zip(AUDIO_FEATURES, train_means)
    ]
    prediction = fit_predictor(train_df, col("actual"), features, fallback=50)
    clipped_prediction = least(greatest(prediction, lit(0.0)), lit(100.0))
    return tracks_df.select(
        "track_id", "split", "actual", clipped_prediction.alias("predicted")
    )

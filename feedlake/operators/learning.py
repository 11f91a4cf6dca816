"""Column-based MLlib wrappers for k-means clustering and linear model scoring."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    exp,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from feedlake.operators.reuse import kept
from feedlake.sources.scratch import materialize


def assign_clusters(
    df: DataFrame, vector_col: str, num_clusters: int, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster`` label and each row's ``distance`` to its cluster centroid.

    ``vector_col`` names a column of double arrays. Fewer than ``num_clusters`` labels are used if
    there are not enough distinct vectors.
    """
    df = materialize(df)
    if num_clusters == 1 or df.isEmpty():
        labelled_df = df.withColumn("cluster", lit(0))
    else:
        features_df = df.withColumn("features", array_to_vector(col(vector_col)))
        # The block solver fails when there are fewer distinct vectors than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster"
        )
        labelled_df = kmeans.fit(features_df).transform(features_df)
    # Recompute the centroids, since the fitted ones lag behind the labels until convergence.
    centroids_df = (
        labelled_df.select("cluster", posexplode(vector_col))
        .groupBy("cluster", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    squared_diffs = zip_with(
        vector_col, "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # The centroids are safe to broadcast, as there is only one row per cluster.
    return labelled_df.join(broadcast(centroids_df), "cluster").select(
        *df.columns, "cluster", distance.alias("distance")
    )


def fit_predictor(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    fallback: float,
    probability: bool = False,
) -> Column:
    """Fit a linear regression (logistic if ``probability``) and return its prediction column.

    The prediction is a native expression over ``features``, so scoring runs in generated code.
    Features must be finite. A ridge penalty inversely proportional to the row count keeps fits on
    small datasets stable. If the training set is empty, the prediction is ``fallback``.
    """
    vector = array_to_vector(array(*features).cast("array<double>"))
    df = train_df.select(label.cast("double").alias("label"), vector.alias("features"))
    with kept(df):
        count, min_label, max_label = df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return lit(float(min_label if count else fallback))
        family = "binomial" if probability else "gaussian"
        regression = GeneralizedLinearRegression(
            family=family, regParam=1 / count, tol=1e-3
        )
        model = regression.fit(df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    score = reduce(add, terms, lit(model.intercept))
    return 1 / (1 + exp(-score)) if probability else score

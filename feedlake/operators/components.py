"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from feedlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges ``(one, other)``.

    The component id is an arbitrary member's id. Nodes with no edge to another node are omitted.

    Each round contracts every node into the member of its neighbourhood with the lowest hash.
    This shrinks any graph by a constant factor on average, so even a long chain converges in a
    logarithmic number of rounds. No round collects a neighbourhood or component in a single task.
    """
    rounds = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(rounds))
        rounds.append(leaders)
        contracted = _relabel(_relabel(edges, "one", leaders), "other", leaders)
        edges = materialize(_normalize_edges(contracted))
    labels = rounds.pop() if rounds else _elect_leaders(edges, seed=0)
    for leaders in reversed(rounds):
        final_leaders = labels.toDF("leader", "last_leader")
        labels = leaders.join(final_leaders, "leader", "left").select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
    ]
    return edges.filter(col("one") != col("other")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("one", "other")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "choice", explode(endpoints)
    )
    min_hash_node = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(min_hash_node.alias("leader"))


def _relabel(edges: DataFrame, endpoint_col: str, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders.withColumnRenamed("node", endpoint_col), endpoint_col)
    return joined.drop(endpoint_col).withColumnRenamed("leader", endpoint_col)

"""Connected components of sparse graphs, computed by iterative local contraction.

In each iteration, every task finds the local components within its chunk of edges and labels each
with its lowest-hash node (the ``piece`` column). Local components that share a node form the edges
of the next iteration. Chunk size is bounded, so the edges of a high-degree node are contracted by
many tasks in parallel, leaving one row per chunk for that node. The hash seed changes with each
iteration, so even a path graph shrinks by a constant factor each time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    size,
    xxhash64,
)

from feedlake.llm.tasks import batch_by_size, map_batches
from feedlake.operators.joins import salted_join
from feedlake.sources.scratch import materialize

EDGES_PER_SHARE = 250_000


def min_id_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its minimum reachable ID as ``component``.

    Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = materialize(edges.withColumn("smallest", least("one", "other")))
    schema = edges.toDF("node", "piece", "smallest").schema
    contract_edges = partial(_contract_edge_batches, share_edges=EDGES_PER_SHARE)
    iterations = []
    while edge_count := edges.count():
        seed = lit(len(iterations))
        hashed_edges = edges.coalesce(
            math.ceil(edge_count / EDGES_PER_SHARE)
        ).withColumns({f"{end}_hash": xxhash64(seed, end) for end in ("one", "other")})
        nodes = (
            map_batches(hashed_edges, contract_edges, schema)
            .groupBy("node")
            .agg(
                collect_set("piece").alias("pieces"),
                F.min("smallest").alias("smallest"),
                (F.min("smallest") < F.max("smallest")).alias("is_disputed"),
            )
        )
        iterations.append(materialize(nodes.withColumn("piece", array_min("pieces"))))
        edges = _boundary_edges(iterations[-1])
    if not iterations:
        return edges.select(
            col("one").alias("node"), col("smallest").alias("component")
        )

    labels = iterations.pop().select("node", col("smallest").alias("component"))
    for nodes in reversed(iterations):
        joined = salted_join(
            nodes, labels.toDF("piece", "later"), ["piece"], ["node"], "left"
        )
        labels = joined.select("node", coalesce("later", "smallest").alias("component"))
    return labels


def _boundary_edges(nodes: DataFrame) -> DataFrame:
    """Return the edges between local components that share a node.

    Local components from two chunks may have the same label but different minimum node IDs. A
    self-loop on that label propagates the lower ID to the next iteration.
    """
    needs_self_loop = (size("pieces") == 1) & col("is_disputed")
    neighbors = F.filter(
        "pieces", lambda label: (label != col("piece")) | needs_self_loop
    )
    return nodes.select(
        col("piece").alias("one"), explode(neighbors).alias("other"), "smallest"
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], share_edges: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batch_by_size(batches, len, share_edges):
        yield from _local_components(pa.concat_batches(chunk)).to_batches()


def _local_components(edges: pa.RecordBatch) -> pa.Table:
    """Return each node with its local component label and that component's minimum original ID."""
    hash_order = np.argsort(np.concatenate([edges["one_hash"], edges["other_hash"]]))
    encoded = (
        pa.concat_arrays([edges["one"], edges["other"]])
        .take(hash_order)
        .dictionary_encode()
    )
    endpoints = np.empty_like(hash_order)
    endpoints[hash_order] = encoded.indices
    endpoints = endpoints.reshape(2, -1)

    roots = np.arange(len(encoded.dictionary))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]

    per_edge = pa.table({"root": roots[endpoints[0]], "smallest": edges["smallest"]})
    per_root = (
        per_edge.group_by("root").aggregate([("smallest", "min")]).sort_by("root")
    )
    min_ids = per_root["smallest_min"].take(np.searchsorted(per_root["root"], roots))
    nodes = encoded.dictionary
    return pa.table({"node": nodes, "piece": nodes.take(roots), "smallest": min_ids})

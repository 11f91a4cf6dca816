"""Approximate k-nearest-neighbour search that scales linearly with the number of vectors.

The vectors are sorted along several randomly rotated and shifted Z-order curves, and compared only
within blocks of consecutive rows (based on Zhang, Li and Jestes, EDBT 2012). Block size does not
depend on the data distribution, so dense clusters and duplicates cannot overload a task. Neighbours
separated by a block boundary on one curve are likely to share a block on the others.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, posexplode, sort_array, struct

from feedlake.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# In seven dimensions, these defaults give about 97% recall on the five nearest neighbours.
NUM_CURVES = 6
BLOCK_ROWS = 1024

_BLOCKS_PER_TASK = 500
_Z_ORDER_SCHEMA = "id STRING, vector ARRAY<DOUBLE>, curve INT, z BINARY"
_CANDIDATE_SCHEMA = "id STRING, distance DOUBLE, neighbour STRING"


def find_similar_vectors(
    vectors_df: DataFrame,
    k: int,
    num_curves: int = NUM_CURVES,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` rows of ``(id, place, neighbour, distance)`` per vector, nearest first.

    ``vectors_df`` needs a unique string ``id`` and a ``vector`` of doubles between 0 and 1. The
    Euclidean distances are exact; only the selection of neighbours is approximate.
    """
    if block_rows <= k:
        raise ValueError("a block must hold more rows than the neighbours asked for")
    mapper = _make_z_order_mapper(num_curves, seed)
    indexed_df = materialize(
        vectors_df.select("id", "vector").mapInArrow(mapper, _Z_ORDER_SCHEMA)
    )
    num_blocks = indexed_df.count() // block_rows
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_blocks // 2, parallelism), num_blocks // _BLOCKS_PER_TASK
    )
    sort_keys = ["curve", "z", "id"]
    candidates_df = (
        indexed_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("z")
        .mapInArrow(_make_block_searcher(k, block_rows), _CANDIDATE_SCHEMA)
    )
    # The collected set is bounded, as each id has at most num_curves * k candidates.
    nearest = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, k)
    return (
        candidates_df.groupBy("id")
        .agg(nearest.alias("nearest"))
        .select("id", posexplode("nearest"))
        .select("id", (col("pos") + 1).alias("place"), "col.neighbour", "col.distance")
    )


def _make_z_order_mapper(num_curves: int, seed: int) -> Callable[[Batches], Batches]:
    """Build a mapper that emits each vector once per ``curve``, with its Z-order key ``z``."""

    def add_z_order_keys(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            points = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            num_rows, dim = points.shape
            for curve in range(num_curves):
                rng = np.random.default_rng([seed, curve])
                rotation, _ = np.linalg.qr(rng.normal(size=(dim, dim)))
                rotated = (points - 0.5) @ rotation / np.sqrt(dim) + 0.5
                grid = np.ascontiguousarray(
                    (rotated + rng.random(dim)) * 2**31, dtype=">u4"
                )
                bits = np.unpackbits(
                    grid.view(np.uint8).reshape(num_rows, dim, 4), axis=2
                )
                z = np.packbits(bits.transpose(0, 2, 1).reshape(num_rows, -1), axis=1)
                keys = pa.Array.from_buffers(
                    pa.binary(4 * dim), num_rows, [None, pa.py_buffer(z)]
                )
                curve_batch = batch.append_column(
                    "curve", pa.repeat(np.int32(curve), num_rows)
                )
                yield curve_batch.append_column("z", keys.cast(pa.binary()))

    return add_z_order_keys


def _make_block_searcher(k: int, block_rows: int) -> Callable[[Batches], Batches]:
    """Build a mapper that splits sorted rows into blocks and runs an exact k-NN search in each."""

    def split_into_blocks(batches: Batches) -> Batches:
        chunks = (
            (curve, batch.filter(batch["curve"].to_numpy() == curve))
            for batch in batches
            for curve in np.unique(batch["curve"])
        )
        for _, curve_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
            buffer = None
            for _, chunk in curve_chunks:
                buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
                # Merge the remainder into the last block so that no row has too few candidates.
                while len(buffer) >= 2 * block_rows:
                    yield buffer[:block_rows]
                    buffer = buffer[block_rows:]
            yield buffer

    def search_blocks(batches: Batches) -> Batches:
        for block in split_into_blocks(batches):
            points = block["vector"].flatten().to_numpy().reshape(len(block), -1)
            centred = points - points.mean(axis=0)
            # Squared distances, omitting a term that is constant within each row.
            scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
            np.fill_diagonal(scores, np.inf)
            for _ in range(min(k, len(block) - 1)):
                nearest = scores.argmin(axis=1)
                scores[np.arange(len(block)), nearest] = np.inf
                yield pa.record_batch(
                    {
                        "id": block["id"],
                        "distance": np.linalg.norm(points - points[nearest], axis=1),
                        "neighbour": block["id"].take(nearest),
                    }
                )

    return search_blocks

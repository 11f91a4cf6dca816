"""Exact top-k search by integer inner product, using a bit-sliced index.

Vectors are rows with a ``vec_id`` and an ``embedding``. Each component x is quantised to
``floor(scale * x)``, and shorter vectors are zero-padded. Rows are dropped if the id or vector is
null, or if any component is null or non-finite.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
)

from feedlake.llm.bit_slices import (
    to_bitmap,
    to_slices,
    top_k_rows,
    values_at,
    weighted_sums,
)
from feedlake.llm.tasks import batch_by_size, map_batches
from feedlake.operators.ranking import top_n_per_group
from feedlake.sources.scratch import materialize

SCALE = 1024
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024

_INDEX_SCHEMA = (
    "vec_ids ARRAY<BIGINT>, scale BIGINT, minima ARRAY<BIGINT>, slices BINARY"
)
_TILES_PER_TASK = 16
_MAX_TASKS = 100_000
# Score queries in batches whose bitmaps total about this many words, to fit in the CPU cache.
_WORDS_PER_BATCH = 1024
_MAX_MAGNITUDE = 2.0**62


def build_index(
    vectors: DataFrame, scale: int = SCALE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Index the vectors without a shuffle. The result can be persisted and searched repeatedly.

    Each row holds a block of vectors sorted by id: their ids, the per-dimension minima, and the
    bit slices of the values after subtracting those minima.
    """
    transform = partial(_index_batches, scale=scale, block_rows=block_rows)
    return map_batches(_filter_valid_vectors(vectors), transform, _INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id, and vectors with the query's id are excluded. Duplicate indexed
    vectors are separate candidates, while queries are deduplicated by id, keeping the smallest
    vector. A query with fewer than ``k`` candidates returns all of them, possibly none. Scores
    that exceed 62 bits raise an error.

    Query blocks are cross joined with index blocks, one tile per pair, so neither side has to fit
    in memory. Each tile emits up to ``k`` rows per query.
    """
    index = materialize(index)
    min_vector = F.min("embedding").alias("vector")
    queries = materialize(
        _filter_valid_vectors(queries).groupBy("vec_id").agg(min_vector)
    )
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_index_blocks = index.count()
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        min(num_index_blocks, parallelism),
        math.ceil(num_index_blocks / _TILES_PER_TASK),
    )

    replicated_queries = (
        queries.groupBy(
            pmod(F.hash("vec_id"), lit(num_query_blocks)).alias("query_block")
        )
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_shards - 1))))
    )
    replicated_index = index.withColumn(
        "lane", pmod(F.hash("vec_ids"), lit(num_shards))
    ).withColumn("query_block", explode(sequence(lit(0), lit(num_query_blocks - 1))))
    hits = (
        replicated_queries.unionByName(replicated_index, allowMissingColumns=True)
        .repartition(
            min(num_shards * num_query_blocks, _MAX_TASKS), "query_block", "lane"
        )
        .sortWithinPartitions("query_block", "lane", col("queries").isNull())
        .mapInArrow(
            partial(_search_batches, k=k),
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return typed.filter(col("vec_id").isNotNull() & is_finite)


def _quantize(vectors: pa.Array, scale: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(pc.list_flatten(vectors).to_numpy() * scale)
    if np.abs(values).max(initial=0) >= _MAX_MAGNITUDE:
        raise OverflowError("a quantised component does not fit into 62 bits")
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _index_batches(
    batches: Iterator[pa.RecordBatch], scale: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )
    for block_chunks in batch_by_size(chunks, len, block_rows):
        block = pa.concat_batches(block_chunks).sort_by("vec_id")
        matrix = _quantize(block["embedding"], scale)
        minima = matrix.min(axis=0)
        yield pa.record_batch(
            {
                "vec_ids": [block["vec_id"].to_numpy()],
                "scale": [scale],
                "minima": [minima],
                "slices": [to_slices((matrix - minima).T).tobytes()],
            }
        )


def _search_batches(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition sorted so that each query block precedes the index blocks it searches."""
    queries, current_query_block = None, None
    for row in (
        batch.slice(start, 1) for batch in batches for start in range(len(batch))
    ):
        query_block = row["query_block"][0].as_py()
        if row["queries"][0].is_valid:
            queries = row["queries"][0].values
            current_query_block = query_block
        elif query_block == current_query_block:
            yield from _search_block(row, queries, k)


def _search_block(
    block: pa.RecordBatch, queries: pa.Array, k: int
) -> Iterator[pa.RecordBatch]:
    vec_ids, minima = (
        block[name][0].values.to_numpy() for name in ("vec_ids", "minima")
    )
    num_words = math.ceil(len(vec_ids) / 64)
    bit_slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
        -1, len(minima), num_words
    )
    query_ids = queries.field("vec_id").to_numpy()
    weights = _quantize(queries.field("vector"), block["scale"][0].as_py())[
        :, : len(minima)
    ]
    weights = np.pad(weights, [(0, 0), (0, len(minima) - weights.shape[1])])
    if (
        np.abs(weights) @ (np.abs(minima) + 2.0 ** len(bit_slices))
    ).max() >= _MAX_MAGNITUDE:
        raise OverflowError("a score does not fit into 62 bits")

    batch_size = max(1, _WORDS_PER_BATCH // num_words)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_weights = weights[start : start + batch_size]
        sums, bias = weighted_sums(bit_slices, batch_weights)
        query_idx, rows = top_k_rows(sums, to_bitmap(vec_ids != batch_ids[:, None]), k)
        scores = (
            values_at(sums, query_idx, rows)
            + (batch_weights @ minima - bias)[query_idx]
        )
        yield pa.record_batch(
            {"query_id": batch_ids[query_idx], "vec_id": vec_ids[rows], "score": scores}
        )

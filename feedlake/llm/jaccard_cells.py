"""Candidate generation for the Jaccard join, using pigeonhole blocking on parity sketches.

1. Each document emits just enough sketch segments as blocking keys to guarantee a shared key with
   every similar document. It uses its rarest segments, so boilerplate seldom produces candidates.
2. Documents with identical shingle sets are deduplicated. The rest are recorded as copies.
3. All documents that share a blocking key join the *cell* of their leader, the one with the lowest
   rarity score. Every similar pair therefore shares a cell, without any pairs being enumerated.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, log2

from feedlake.llm.lookups import broadcast_if_small, drop_null_doc_ids
from feedlake.llm.occurrences import find_duplicate_occurrences
from feedlake.llm.parity_sketch import Similarity
from feedlake.llm.tasks import batch_by_size, map_batches
from feedlake.llm.texts import (
    as_bytes,
    lengths_to_offsets,
    lookup_sorted,
    split_batches,
)
from feedlake.operators.joins import salted_join
from feedlake.sources.scratch import materialize

MAX_COMMON_SEGMENTS = 1 << 20

_COUNTING_WINDOW_BYTES = 32 << 20
_EMPTY_SEGMENT_LEVEL = 64
_NO_KEYS = np.zeros(0, np.uint64)
_SKETCH_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, set_hash STRING, rarity INT, keys ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class CandidateCells:
    """Materialized outputs of candidate generation.

    ``sizes``    ``doc_id`` and ``n_shingles`` for every row with a non-null ID
    ``copies``   ``doc_id`` and ``original_id``, the minimum ID with the same shingle set
    ``members``  ``cell`` (the leader's ID), and each member's ``doc_id`` and ``n_shingles``
    ``sets``     ``doc_id`` and packed ``shingles`` for documents that belong to any cell
    """

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame
    sets: DataFrame


def build_candidate_cells(docs: DataFrame, similarity: Similarity) -> CandidateCells:
    """Build cells in three scans: count segments, emit blocking keys and shingle the candidates."""
    texts = drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"), as_bytes(col("text")).alias("text")
    )
    common = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_segments(texts, similarity)
    )
    compute_sketches = partial(_sketch_batches, similarity=similarity, common=common)
    sketches = materialize(map_batches(texts, compute_sketches, _SKETCH_SCHEMA))
    common.unpersist()

    duplicates = _find_duplicate_sets(sketches)
    members = _cell_members(sketches.join(duplicates, "doc_id", "anti"))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    sets = map_batches(
        texts.join(candidate_ids, "doc_id", "semi"),
        partial(_shingle_batches, similarity=similarity),
        "doc_id BIGINT, shingles BINARY",
    )
    return CandidateCells(
        sketches.select("doc_id", "n_shingles"), duplicates, members, materialize(sets)
    )


def select_blocking_keys(
    shingles: np.ndarray,
    similarity: Similarity,
    common_keys: np.ndarray,
    common_levels: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Return the keys of the set's rarest segments and a rarity score, lowest for typical texts."""
    selected_keys, rarity = [_NO_KEYS], 0
    for keys, is_empty, max_mismatches in similarity.segments(shingles):
        levels = is_empty * np.int8(_EMPTY_SEGMENT_LEVEL)
        is_common, indices = lookup_sorted(common_keys, keys)
        levels[is_common] = common_levels[indices]
        rarest = np.argsort(levels, kind="stable")[: max_mismatches + 1]
        selected_keys.append(keys[rarest])
        rarity = -100 * int(levels[rarest].sum()) // len(rarest)
    return np.concatenate(selected_keys), rarity


def _find_frequent_segments(
    texts: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent segment keys in ascending order, and the log2 of their counts.

    These only affect which blocking keys are selected. The join is exact with any frequency table.
    """
    count_repeats = partial(_count_repeated_segments, similarity=similarity)
    levels = materialize(
        map_batches(texts, count_repeats, "key BIGINT, count BIGINT")
        .groupBy("key")
        .agg(floor(log2(F.sum("count"))).cast("tinyint").alias("level"))
    )
    min_level = _EMPTY_SEGMENT_LEVEL
    remaining_capacity = MAX_COMMON_SEGMENTS
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        if (remaining_capacity := remaining_capacity - count) < 0:
            break
        min_level = level
    table = levels.filter(col("level") >= min_level).toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["level"].to_numpy()[order]


def _count_repeated_segments(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Count segments that repeat within a window of the task's input, to detect frequent ones."""
    sets = (
        shingles
        for batch in split_batches(batches)
        for shingles in similarity.shingle_sets(batch["text"])
    )
    nonempty_keys = (
        keys[~is_empty]
        for shingles in sets
        for keys, is_empty, _ in similarity.segments(shingles)
    )
    for window in batch_by_size(nonempty_keys, sys.getsizeof, _COUNTING_WINDOW_BYTES):
        keys = np.concatenate(window).view(np.int64)
        window.clear()
        keys.sort()
        repeated, counts = np.unique(
            keys[1:][keys[1:] == keys[:-1]], return_counts=True
        )
        yield pa.record_batch({"key": repeated, "count": counts + 1})


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = list(similarity.shingle_sets(batch["text"]))
        keys, rarities = zip(
            *(
                select_blocking_keys(shingles, similarity, *common.value)
                for shingles in sets
            )
        )
        key_offsets = lengths_to_offsets([len(doc_keys) for doc_keys in keys]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_hash": [
                    xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets
                ],
                "rarity": pa.array(rarities, pa.int32()),
                "keys": pa.ListArray.from_arrays(
                    key_offsets, np.concatenate(keys).view(np.int64)
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = [
            shingles.tobytes() for shingles in similarity.shingle_sets(batch["text"])
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to the minimum ID with the same shingle set."""
    hashes = sketches.filter(col("n_shingles") > 0).select("doc_id", "set_hash")
    canonical_ids = (
        hashes.groupBy("set_hash")
        .agg(F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id"))
        .filter(col("original_id") < col("last_id"))
    )
    joined = salted_join(hashes, canonical_ids, ["set_hash"], ["doc_id"])
    is_duplicate = col("doc_id") != col("original_id")
    # An ID with several distinct shingle sets must keep all of them for candidate generation.
    ids_with_multiple_sets = (
        hashes.distinct().groupBy("doc_id").count().filter(col("count") > 1)
    )
    duplicates = joined.filter(is_duplicate).join(
        ids_with_multiple_sets, "doc_id", "anti"
    )
    return broadcast_if_small(duplicates.select("doc_id", "original_id"))


def _cell_members(sketches: DataFrame) -> DataFrame:
    """Return ``cell`` (the leader's ID), ``doc_id`` and ``n_shingles`` for each cell member."""
    postings = sketches.select(explode("keys").alias("key"), "rarity", "doc_id")
    duplicate_postings = find_duplicate_occurrences(
        postings, ["key"], ["rarity", "doc_id"]
    )
    members = duplicate_postings.select(
        col("first_doc_id").alias("cell"),
        explode(array("first_doc_id", "doc_id")).alias("doc_id"),
    )
    sizes = sketches.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    return materialize(members.distinct().join(sizes, "doc_id"))

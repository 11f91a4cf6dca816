"""Pack tokenized documents into training sequences with bulk-synchronous best-fit bin packing.

Chunks are placed longest first, one length tier per superstep:

1. The tier's chunks and the gaps (free space in open sequences) are range-partitioned and sorted
   together by descending size.
2. In that order, gaps are pushed onto a stack and each chunk pops its best fit, the smallest free
   gap that can hold it. When chunks compete for a gap, the first by rank gets it and the next gets
   the one below. A chunk and its gap therefore have the same stack height, and the heights are
   prefix sums of counts.
3. Rows are partitioned into parallel sweeps by height. Each sweep gets the best-fit gaps for its
   own chunks and an even share of every size, and no gap is in two sweeps.
4. Each sweep places its chunks, shrinks the gaps, and opens a new sequence when no gap fits. The
   remaining gaps carry over to the next superstep.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftright,
    sort_array,
    struct,
    when,
)

from feedlake.llm.bpe import Encoder, prepare_for_encoding
from feedlake.llm.tasks import map_batches
from feedlake.llm.texts import lengths_to_offsets, offsets_to_parent_indices, unflatten
from feedlake.sources.datasets import create_inline_table
from feedlake.sources.scratch import materialize

ROWS_PER_SWEEP = 20_000
MAX_CAPACITY = 1 << 20

_CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
# A sweep returns placed chunks and gaps. A gap has a null piece_rank and starts at its offset.
_SWEEP_COLUMNS = ("piece_rank", "sequence_id", "offset")
_RUN_COLUMN_TYPES = {
    "part": "BIGINT",
    "size": "BIGINT",
    "is_gap": "BOOLEAN",
    "first_place": "BIGINT",
    "first_rank": "BIGINT",
    "first_height": "BIGINT",
}
# monotonically_increasing_id stores the partition id above this many low bits.
_ROW_NUMBER_BITS = 33


def tokenize_and_chunk(
    docs_df: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into chunks.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start``, ``length`` and ``ids``. Only
    documents longer than ``capacity`` tokens are split: the first chunk holds the remainder and the
    rest are full. A null or empty text produces one chunk containing only ``end_id``. Every row is
    a separate document, even if its id is null or duplicated.
    """
    chunk_fn = partial(
        _chunk_batches, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    return map_batches(prepare_for_encoding(docs_df), chunk_fn, _CHUNK_SCHEMA)


def pack_best_fit(
    chunks_df: DataFrame, capacity: int, rows_per_sweep: int = ROWS_PER_SWEEP
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``, packing contiguously from 0.

    Ties in ``length`` are broken by ``doc_id`` and ``piece``, so the result does not depend on the
    input partitioning. Duplicate rows are placed separately, a null length counts as 0, and empty
    input returns an empty result. A length above ``capacity`` raises an error.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be between 1 and {MAX_CAPACITY}")
    length = coalesce(col("length").cast("long"), lit(0))
    size = when(length.between(0, capacity), length).otherwise(
        raise_error(f"a piece's length is not between 0 and {capacity}")
    )
    sized_df = chunks_df.drop("sequence_id", "offset").select(
        size.alias("size"), lit(False).alias("is_gap"), struct("*").alias("row")
    )
    ranked_df, _ = _rank_by_size(materialize(sized_df), "row.doc_id", "row.piece")
    pending_df = ranked_df.select("size", "is_gap", col("rank").alias("id"))

    # Chunks over half the capacity cannot share a sequence. A sequence id is its first chunk's rank.
    is_large = col("size") > capacity // 2
    gaps_df = pending_df.filter(is_large).withColumns(
        {"size": capacity - col("size"), "is_gap": lit(True)}
    )
    is_usable = col("size") >= (ranked_df.agg(F.min("size")).first()[0] or 0)
    tier_placements = []
    for upper_bound, lower_bound in pairwise(
        [capacity // 2, capacity // 4, capacity // 8, -1]
    ):
        tier_df = pending_df.filter(col("size").between(lower_bound + 1, upper_bound))
        superstep_df = _run_superstep(
            tier_df.union(gaps_df.filter(is_usable)), capacity, rows_per_sweep
        )
        tier_placements.append(superstep_df.filter(col("piece_rank").isNotNull()))
        gaps_df = superstep_df.filter(col("piece_rank").isNull()).select(
            (capacity - col("offset")).alias("size"), lit(True), "sequence_id"
        )

    placements_df = reduce(DataFrame.union, tier_placements).withColumnRenamed(
        "piece_rank", "rank"
    )
    packed_df = (
        ranked_df.filter(~is_large)
        .join(placements_df, "rank")
        .select("row.*", "sequence_id", "offset")
    )
    return packed_df.union(ranked_df.filter(is_large).select("row.*", "rank", lit(0)))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    The number of chunks in a sequence is bounded by its capacity, so groups stay small.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, doc_offsets in Encoder(vocabulary).encode(batches):
        n_full_chunks, remainders = np.divmod(np.diff(doc_offsets), capacity)
        chunk_offsets = lengths_to_offsets(n_full_chunks + 1)
        doc_idx = offsets_to_parent_indices(chunk_offsets)
        chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
        lengths = np.where(chunk_idx == 0, remainders[doc_idx] + 1, capacity)
        token_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": token_offsets[:-1] - token_offsets[chunk_offsets[doc_idx]],
                "length": lengths,
                "ids": unflatten(
                    np.insert(token_ids, doc_offsets[1:], end_id), token_offsets
                ),
            }
        )


def _run_superstep(df: DataFrame, capacity: int, rows_per_sweep: int) -> DataFrame:
    ranked_df, n_rows = _rank_by_size(df, "id")
    n_sweeps = max(1, math.ceil(n_rows / rows_per_sweep))
    assigned_df = ranked_df.select(
        pmod("height", lit(n_sweeps)).alias("sweep"), "rank", *df.columns
    )
    schema = ", ".join(f"{name} BIGINT" for name in _SWEEP_COLUMNS)
    return materialize(
        assigned_df.groupBy("sweep").applyInArrow(
            lambda group: _run_sweep(group, capacity), schema
        )
    )


def _rank_by_size(df: DataFrame, *tiebreakers: str) -> tuple[DataFrame, int]:
    """Add ``rank`` (descending size, gaps first) and stack ``height``; also return the row count.

    Both columns are derived from the lengths of runs of equal ``size`` and ``is_gap``. There are at
    most two runs per size plus one per partition, so they can be summed on the driver and broadcast.
    """
    order_by = [desc("size"), desc("is_gap"), *tiebreakers]
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("part", shiftright("place", _ROW_NUMBER_BITS))
    run_keys = ["part", "size", "is_gap"]
    run_counts_df = indexed_df.groupBy(*run_keys).agg(
        F.min("place").alias("first"), F.count("*")
    )

    runs, rank, height = [], 0, 0
    for partition_id, size, is_gap, run_start, count in sorted(
        run_counts_df.collect(), key=lambda run: run.first
    ):
        runs.append(
            (
                partition_id,
                size,
                is_gap,
                run_start,
                rank,
                height + 1 if is_gap else height,
            )
        )
        rank += count
        height += count if is_gap else -count

    run_offset = col("place") - col("first_place")
    height_delta = when(col("is_gap"), run_offset).otherwise(-run_offset)
    joined_df = indexed_df.join(
        broadcast(create_inline_table(df.sparkSession, runs, _RUN_COLUMN_TYPES)),
        run_keys,
    )
    new_columns = {
        "rank": col("first_rank") + run_offset,
        "height": col("first_height") + height_delta,
    }
    return joined_df.withColumns(new_columns).select(*df.columns, *new_columns), rank


def _run_sweep(group: pa.Table, capacity: int) -> pa.Table:
    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    output_rows = []

    def add_gap(gap: int, sequence_id: int) -> None:
        if not sequences_by_gap[gap]:
            insort(gap_sizes, gap)
        sequences_by_gap[gap].append(sequence_id)

    columns = group.sort_by("rank").select(["size", "is_gap", "id"]).columns
    for size, is_gap, row_id in zip(
        *(column.to_numpy().tolist() for column in columns)
    ):
        if is_gap:
            add_gap(size, row_id)
            continue
        if not gap_sizes or gap_sizes[-1] < size:
            add_gap(capacity, row_id)
        best_fit_idx = bisect_left(gap_sizes, size)
        gap = gap_sizes[best_fit_idx]
        sequence_id = sequences_by_gap[gap].pop()
        if not sequences_by_gap[gap]:
            del gap_sizes[best_fit_idx]
        output_rows.append((row_id, sequence_id, capacity - gap))
        add_gap(gap - size, sequence_id)

    for gap in gap_sizes:
        output_rows += [
            (None, sequence_id, capacity - gap) for sequence_id in sequences_by_gap[gap]
        ]
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*output_rows)],
        list(_SWEEP_COLUMNS),
    )

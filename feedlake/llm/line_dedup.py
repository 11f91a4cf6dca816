"""Deduplicate lines across documents using hashes and bitmaps instead of the raw text.

Texts are split on ``\\n``; a null or empty text is one empty line. A line's dedup key is the line
with ASCII whitespace trimmed and A-Z lowercased. If the key meets the minimum length, all of its
occurrences are kept in the lowest-id document that contains it and removed from every other one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from feedlake.llm.lookups import broadcast_if_small, drop_null_doc_ids
from feedlake.llm.occurrences import find_duplicate_occurrences
from feedlake.llm.tasks import map_batches
from feedlake.llm.texts import offsets_to_parent_indices, split_batches
from feedlake.sources.scratch import materialize

MIN_KEY_CHARS = 10

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_HASHED_LINES_SCHEMA = """doc_id BIGINT, text_hash BIGINT, n_lines INT,
    lines ARRAY<STRUCT<high: BIGINT, low: BIGINT, position: INT>>"""
_RUN_BYTES = 32


def build_keep_bitmaps(
    docs_df: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep`` for each row.

    ``keep`` is a run-length encoded bitmap of the lines to keep: an array of zero-based ``start``
    and ``length`` structs. ``text_hash`` identifies the text it was built from. Keys are compared
    by their 128-bit hashes, and texts and lines are hashed without truncation.

    Rows that share an id count as one document and are not deduplicated against each other. Rows
    with a null id are dropped. Empty input returns an empty result.
    """
    hash_lines = partial(_hash_lines, min_key_chars=min_key_chars)
    hashed_df = materialize(
        map_batches(_texts(docs_df), hash_lines, _HASHED_LINES_SCHEMA)
    )
    lines_df = hashed_df.select(*_DOCUMENT_KEYS, inline("lines"))
    duplicates_df = (
        find_duplicate_occurrences(lines_df, ["high", "low"], ["doc_id", "position"])
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    dropped_positions = coalesce("dropped", array())
    return hashed_df.join(duplicates_df, _DOCUMENT_KEYS, "left").select(
        *_DOCUMENT_KEYS,
        col("n_lines").cast("long"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        _encode_keep_runs(dropped_positions, col("n_lines")).alias("keep"),
    )


def apply_keep_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    A text with no matching bitmap is unchanged. If all of its lines are dropped, it becomes empty.
    """
    changes_df = broadcast_if_small(
        bitmaps_df.filter(col("n_dropped") > 0)
        .select(*_DOCUMENT_KEYS, "n_dropped", "keep")
        .distinct(),
        variable_bytes=size("keep") * _RUN_BYTES,
    )
    line_runs = transform(
        "keep", lambda run: F.slice("lines", run["start"] + 1, run["length"])
    )
    return (
        _texts(docs_df)
        .join(changes_df, _DOCUMENT_KEYS, "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            size("lines").cast("long").alias("n_lines"),
            coalesce("n_dropped", lit(0)).alias("n_dropped"),
            coalesce(array_join(flatten(line_runs), "\n"), "text").alias("text"),
        )
    )


def _texts(docs_df: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return drop_null_doc_ids(docs_df).select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_key_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        offsets = lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_key_chars)
        key_bytes = (
            keys.take(eligible_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, key_bytes)), np.int64
        )
        positions = (
            eligible_idx - offsets[offsets_to_parent_indices(offsets)[eligible_idx]]
        ).astype(np.int32)
        hashes = pa.StructArray.from_arrays(
            [hash_halves[0::2], hash_halves[1::2], positions],
            ["high", "low", "position"],
        )
        hash_offsets = pa.array(np.searchsorted(eligible_idx, offsets), pa.int32())
        yield (
            batch.select(_DOCUMENT_KEYS)
            .append_column("n_lines", pa.array(np.diff(offsets), pa.int32()))
            .append_column("lines", pa.ListArray.from_arrays(hash_offsets, hashes))
        )


def _encode_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)

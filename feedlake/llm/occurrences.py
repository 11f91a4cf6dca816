"""Find the first document for each key by sorting, so a hot key need not fit in a single task."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, min_by, struct

from feedlake.sources.scratch import materialize


def find_duplicate_occurrences(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows whose key first occurs in another document, adding its id as ``first_doc_id``.

    All columns must be non-null integers, and ``order_by`` must include ``doc_id``. The input is
    read twice, so it should be materialized.

    Rows are range-partitioned on both ``keys`` and ``order_by``, which spreads a hot key over many
    partitions, and each partition is scanned once. Only a partition's last key can continue into
    the next, so one row per partition is enough to resolve keys that cross partition boundaries.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    schema = f"{df.schema.toDDL()}, first_doc_id BIGINT, is_seam BOOLEAN".replace(
        " NOT NULL", ""
    )
    scanned_df = materialize(
        sorted_df.mapInArrow(partial(_scan_sorted_partition, keys=keys), schema)
    )
    first_doc_id = min_by("doc_id", struct(*order_by)).alias("across_seam")
    boundaries_df = scanned_df.filter("is_seam").groupBy(*keys).agg(first_doc_id)
    return (
        scanned_df.filter(~col("is_seam"))
        .join(broadcast(boundaries_df), list(keys), "left")
        .select(
            *df.columns, coalesce("across_seam", "first_doc_id").alias("first_doc_id")
        )
        .filter(col("doc_id") != col("first_doc_id"))
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield cross-document duplicates, all rows of the first key, and the last key's first row."""
    carry_row, in_first_key = None, True
    for batch in batches:
        if carry_row is not None:
            batch = pa.concat_batches([carry_row, batch])
        is_group_start = np.zeros(len(batch), bool)
        for key in keys:
            is_group_start[1:] |= np.diff(batch[key].to_numpy()) != 0
        group_starts = np.maximum.accumulate(
            np.where(is_group_start, np.arange(len(batch)), 0)
        )
        doc_ids = batch["doc_id"].to_numpy()
        emit_mask = (doc_ids != doc_ids[group_starts]) | (
            in_first_key & (group_starts == 0)
        )
        emit_mask[0] = carry_row is None
        yield _tag_batch(
            batch.filter(emit_mask), doc_ids[group_starts[emit_mask]], is_seam=False
        )
        carry_row = batch.slice(group_starts[-1], 1)
        in_first_key = in_first_key and not is_group_start.any()
    if carry_row is not None:
        yield _tag_batch(carry_row, carry_row["doc_id"].to_numpy(), is_seam=True)


def _tag_batch(
    batch: pa.RecordBatch, first_doc_ids: np.ndarray, is_seam: bool
) -> pa.RecordBatch:
    batch = batch.append_column("first_doc_id", pa.array(first_doc_ids, pa.int64()))
    return batch.append_column("is_seam", pa.array(np.full(len(batch), is_seam)))

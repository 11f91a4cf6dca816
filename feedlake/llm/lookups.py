"""Helpers for joining results back to documents, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from feedlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 24


def broadcast_if_small(
    rows: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize ``rows`` and hint a broadcast join, or a sort-merge join if estimated too large.

    ``variable_bytes`` is the per-row size of any variable-width columns.
    """
    materialized_df = materialize(rows)
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns))
    if variable_bytes is not None:
        row_bytes += variable_bytes
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def drop_null_doc_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since there is no other key to reference them by."""
    return docs_df.filter(col("doc_id").isNotNull())

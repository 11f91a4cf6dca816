"""Incremental maintenance of aggregate tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit, when


def merge_aggregates(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Upsert incoming aggregates into existing ones, merging each column with ``agg_funcs``.

    ``change`` marks each row as ``inserted``, ``updated`` or ``unchanged``. Key matching is
    null-safe.
    """
    columns = [*keys, *agg_funcs]
    combined_df = existing_df.select(*columns, lit(False).alias("is_new")).unionByName(
        incoming_df.select(*columns, lit(True).alias("is_new"))
    )
    change_type = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("unchanged")
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return combined_df.groupBy(*keys).agg(*agg_exprs, change_type.alias("change"))

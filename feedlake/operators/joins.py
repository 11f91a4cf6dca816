"""Skew-aware joins of a fact table with a large dimension or a small lookup table."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from feedlake.operators.profiling import frequent_value_shares
from feedlake.schemas import Columns
from feedlake.sources.datasets import create_inline_table

HOT_KEY_SHARE = 0.005
MAX_BROADCAST_ROWS = 100_000

# Salt bucket size as a fraction of an average partition, so that hot keys are distributed evenly.
_SALT_BUCKET_SIZE = 0.25


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot values of the first join key to avoid skew.

    Fact rows with a hot key are salted by a hash of their ``spread_by`` columns. The number of salt
    buckets is proportional to the key's frequency, and its dimension rows are replicated to each
    bucket. The salt is deterministic, so a retried task sends every row to the same partition.
    """
    num_salts = _salts_per_value(fact_df, keys[0])
    fact_salt = pmod(F.hash(*spread_by), num_salts)
    dim_salt = explode(sequence(lit(0), num_salts - 1))
    return (
        fact_df.withColumn("_salt", fact_salt)
        .join(dim_df.withColumn("_salt", dim_salt), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    fact_df: DataFrame, rows: Collection[Sequence], columns: Columns, key: str
) -> DataFrame:
    """Inner-join inline rows, by broadcast up to ``MAX_BROADCAST_ROWS`` and sort-merge above it."""
    lookup_df = create_inline_table(fact_df.sparkSession, rows, columns)
    strategy = "broadcast" if len(rows) <= MAX_BROADCAST_ROWS else "merge"
    lookup_columns = [name for name in columns if name != key]
    return fact_df.join(lookup_df.hint(strategy), key).select(
        *fact_df.columns, *lookup_columns
    )


def _salts_per_value(df: DataFrame, key: str) -> Column:
    num_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / _SALT_BUCKET_SIZE
    )
    num_salts = when(lit(False), 1)
    for value, share in frequent_value_shares(df, key, HOT_KEY_SHARE).items():
        num_salts = num_salts.when(
            col(key).eqNullSafe(value), math.ceil(share * num_buckets)
        )
    return num_salts.otherwise(1)

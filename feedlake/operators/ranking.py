"""Top-N selection per group, with map-side reduction before the shuffle to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftleft, struct


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row, comparing ``columns`` in order. Nulls sort lowest."""
    max_df = df.groupBy(*keys).agg(F.max(struct(*columns)).alias("greatest"))
    return max_df.select(*keys, "greatest.*")


def packed_sort_key(primary: Column, secondary: Column) -> Column:
    """Pack two non-negative integers, of up to 32 and 31 bits, into one order-preserving long.

    Spark uses hash aggregation for the maximum of a number, but sort aggregation for a struct.
    """
    return shiftleft(primary.cast("long"), 31) + secondary


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark rewrites the filter as a window group limit applied in each map task, so each group
    shuffles at most ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)

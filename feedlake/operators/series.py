"""Skew-resistant window functions that never sort all rows of a key in one task.

A window partitioned by station puts the busiest station's entire history into one task. ``Series``
splits each key's rows into consecutive slices instead. Window functions run within each slice, and
a second step merges the results across slice boundaries using at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from feedlake.sources.scratch import materialize


@dataclass(frozen=True)
class Series:
    """Window operations over rows partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a key, and neither may be null. ``slice_number`` must be
    non-decreasing in ``order``, for example a timestamp truncated to the hour.
    """

    keys: Sequence[str]
    order: str
    slice_number: Column

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``, null for the first row."""
        return self._with_neighbour(df, "previous", columns, backwards=True)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``, a struct of the following row's ``columns``, null for the last row."""
        return self._with_neighbour(df, "next", columns, backwards=False)

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        carry_df = self._with_carry(df, count("*"), F.sum)
        row_number = coalesce("_carry", lit(0)) + F.row_number().over(
            self._within_slice()
        )
        return carry_df.withColumn(output_col, row_number).drop("_slice", "_carry")

    def with_earlier_max(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the maximum of ``column`` over each key's preceding rows, null for the first row."""
        carry_df = self._with_carry(df, F.max(column), F.max)
        preceding_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_max = greatest("_carry", F.max(column).over(preceding_window))
        return carry_df.withColumn(output_col, running_max).drop("_slice", "_carry")

    def runs(self, df: DataFrame, *columns: str) -> DataFrame:
        """Collapse consecutive rows with equal ``columns`` into one row per run (gaps and islands).

        Each run has the keys, the columns, its first ``order`` value, its ``length`` in rows, and
        ``next_start``, which is the start of the next run or null for a key's last run.
        """
        partial_runs_df = self._runs_within_slices(df, columns)
        # Only a slice's first and last runs can span slices, so interior runs stay partitioned.
        is_interior = ~col("_opens_slice") & col("next_start").isNotNull()
        merge_window = Window.partitionBy(*self.keys, "_apart").orderBy(self.order)
        equals_previous = lag("_value").over(merge_window).eqNullSafe(col("_value"))
        return (
            partial_runs_df.withColumn("_apart", when(is_interior, col("_slice")))
            .withColumns(
                {
                    "_starts_run": ~(col("_opens_slice") & equals_previous),
                    "next_start": coalesce(
                        "next_start", lead(self.order).over(merge_window)
                    ),
                }
            )
            .withColumn("_run", count_if("_starts_run").over(merge_window))
            .groupBy(*self.keys, "_apart", "_run", *columns)
            .agg(
                F.min(self.order).alias(self.order),
                F.sum("length").alias("length"),
                max_by("next_start", self.order).alias("next_start"),
            )
            .drop("_apart", "_run")
        )

    def _runs_within_slices(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        slice_window = self._within_slice()
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        flagged_df = df.withColumns(
            {"_slice": self.slice_number, "_value": struct(*columns)}
        ).withColumns(
            {
                "_position": F.row_number().over(slice_window),
                "_slice_rows": count("*").over(full_window),
                "_continues": lag("_value")
                .over(slice_window)
                .eqNullSafe(col("_value")),
            }
        )
        run_end = coalesce(lead("_position").over(slice_window), col("_slice_rows") + 1)
        return flagged_df.filter(~col("_continues")).withColumns(
            {
                "_opens_slice": col("_position") == 1,
                "length": run_end - col("_position"),
                "next_start": lead(self.order).over(slice_window),
            }
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, columns: Sequence[str], backwards: bool
    ) -> DataFrame:
        """Add the lag or lead of ``columns``, reading from the adjacent slice for boundary rows."""
        shift, near_edge, far_edge = (
            (lag, min_by, max_by) if backwards else (lead, max_by, min_by)
        )
        # Repartition once so that the window and the aggregation below share a shuffle.
        sliced_df = df.withColumn("_slice", self.slice_number).repartition(
            *self.keys, "_slice"
        )
        shifted_df = sliced_df.withColumn(
            output_col, shift(struct(*columns)).over(self._within_slice())
        )
        non_key_columns = [column for column in df.columns if column not in self.keys]
        edges_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *(
                near_edge(column, self.order).alias(column)
                for column in non_key_columns
            ),
            struct(
                *(far_edge(column, self.order).alias(column) for column in columns)
            ).alias(output_col),
        )
        boundary_df = edges_df.withColumn(
            output_col, shift(output_col).over(self._across_slices())
        )
        return (
            shifted_df.filter(col(output_col).isNotNull())
            .unionByName(boundary_df)
            .drop("_slice")
        )

    def _with_carry(
        self, df: DataFrame, slice_agg: Column, merge_func: Callable
    ) -> DataFrame:
        """Add ``_slice`` and ``_carry``, the cumulative aggregate of the key's preceding slices."""
        slice_keys = [*self.keys, "_slice"]
        sliced_df = df.withColumn("_slice", self.slice_number)
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = merge_func("_summary").over(preceding_window)
        summary_df = sliced_df.groupBy(*slice_keys).agg(slice_agg.alias("_summary"))
        return sliced_df.join(
            summary_df.select(*slice_keys, carry.alias("_carry")), slice_keys
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def range_partition_series(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> tuple[Series, DataFrame]:
    """Return a ``Series`` and its DataFrame, with bounded slice sizes regardless of row density.

    Each range partition is one slice, identified by the added ``_range`` column. Partition bounds
    are sampled, so the result is materialized to keep them stable across reads.
    """
    ranged_df = df.repartitionByRange(*keys, order_by).withColumn(
        "_range", spark_partition_id()
    )
    return Series(keys, order_by, col("_range")), materialize(ranged_df)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    series, ranged_df = range_partition_series(df, keys, order_by)
    return series.with_row_number(ranged_df, output_col).drop("_range")

"""Exact geospatial nearest-neighbour joins that avoid all-pairs comparisons in dense areas.

Targets are binned into grid cells, and each query point is joined to the targets in nearby cells.
Dense cells use a branch-and-bound search instead: they are subdivided level by level, and each
query point prunes the subcells that cannot improve on its best candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, nth_value, struct

from feedlake.functions import geo
from feedlake.operators.ranking import top_n_per_group
from feedlake.sources.scratch import materialize


@dataclass(frozen=True)
class NearestSearch:
    """Search for the ``count`` nearest targets within ``radius_m`` of each query point.

    Distances are in whole metres, and ties are broken by the lowest ``code``. The ``within``
    columns are additional equi-join keys. Targets are ranked separately for each combination of the
    ``per`` columns. A cell is dense if it contains more than ``cell_limit`` targets.
    """

    radius_m: int
    count: int = 1
    within: Sequence[str] = ()
    per: Sequence[str] = ()
    cell_limit: int = 256

    def join(
        self, query_df: DataFrame, query_keys: Sequence[str], targets_df: DataFrame
    ) -> DataFrame:
        """Return query rows with a ``target`` struct, ``distance_m`` and 1-based rank ``place``.

        Both sides need a ``point``, and targets need a ``code`` that is unique within their group.
        ``targets_df`` is scanned more than once, so it should be materialized.
        """
        side = 2.0 * (self.radius_m + 1)
        keys = [*self.within, *query_keys, *self.per]
        targets_df = targets_df.select(
            *self.within, *self.per, struct("*").alias("target")
        )
        probes_df = query_df.withColumn(
            "_cell", explode(geo.neighbouring_cells("point", side))
        )
        binned_df = targets_df.withColumn("_cell", geo.grid_cell("target.point", side))
        cell_keys = [*self.within, "_cell"]
        density_keys = [*cell_keys, *self.per]
        dense_cells_df = (
            binned_df.groupBy(*density_keys)
            .count()
            .filter(col("count") > self.cell_limit)
        )
        if dense_cells_df.isEmpty():
            candidate_dfs = [probes_df.join(binned_df, cell_keys)]
        else:
            dense_cells_df = materialize(dense_cells_df)
            sparse_df, dense_df = (
                binned_df.join(dense_cells_df, density_keys, how)
                for how in ("anti", "semi")
            )
            candidate_dfs = [probes_df.join(sparse_df, cell_keys)]
            candidate_dfs += self._search_crowds(probes_df, keys, dense_df, side)
        columns = [*query_df.columns, *self.per, "target"]
        pairs_df = reduce(
            DataFrame.unionByName, (df.select(*columns) for df in candidate_dfs)
        )
        distances_df = pairs_df.withColumn(
            "distance_m", geo.distance_metres("point", "target.point")
        )
        in_radius_df = distances_df.filter(col("distance_m") <= self.radius_m)
        return top_n_per_group(
            in_radius_df, keys, ["distance_m", "target.code"], self.count
        )

    def _search_crowds(
        self,
        probes_df: DataFrame,
        keys: Sequence[str],
        targets_df: DataFrame,
        side: float,
    ) -> Iterator[DataFrame]:
        """Subdivide dense cells, yielding candidate pairs from each level's unpruned leaf cells."""
        group_keys = [*self.within, *self.per]
        cell_keys = [*group_keys, "_cell"]
        query_columns = probes_df.drop("_cell").columns
        # Subdivision cannot separate co-located targets, but only their lowest codes can qualify.
        location_keys = [*group_keys, "target.point"]
        targets_df = top_n_per_group(
            targets_df, location_keys, ["target.code"], self.count
        ).drop("place")
        parent_keys = [*self.within, "_parent"]
        while True:
            targets_df = materialize(
                targets_df.withColumnRenamed("_cell", "_parent").withColumn(
                    "_cell", geo.grid_cell("target.point", side)
                )
            )
            cells_df = materialize(
                targets_df.groupBy(*cell_keys, "_parent").agg(*self._cell_summary())
            )
            frontier_df = probes_df.withColumnRenamed("_cell", "_parent").join(
                cells_df, parent_keys
            )
            frontier_df = materialize(
                self._promising(frontier_df, keys).select(
                    *query_columns, *self.per, "_cell", "_crowded", "_extent"
                )
            )
            yield frontier_df.filter(~col("_crowded")).join(targets_df, cell_keys)
            max_extent = frontier_df.filter("_crowded").agg(F.max("_extent")).first()[0]
            if max_extent is None:
                return
            probes_df = frontier_df.filter("_crowded").drop("_crowded", "_extent")
            targets_df = targets_df.drop("_parent").join(
                cells_df.filter("_crowded"), cell_keys, "left_semi"
            )
            parent_keys = [*group_keys, "_parent"]
            # Halving keeps child cells nested in their parents. Tight clusters skip several levels.
            while side >= max_extent / 2:
                side /= 2

    def _cell_summary(self) -> list[Column]:
        """Return cell aggregates: density flag, extent, bounding box and lowest-code target."""
        bbox_min, bbox_max = (
            struct(*(agg_func(f"target.point.{axis}").alias(axis) for axis in geo.AXES))
            for agg_func in (F.min, F.max)
        )
        return [
            (F.count("*") > max(self.cell_limit, self.count)).alias("_crowded"),
            greatest(*(bbox_max[axis] - bbox_min[axis] for axis in geo.AXES)).alias(
                "_extent"
            ),
            bbox_min.alias("_low"),
            bbox_max.alias("_high"),
            F.min(struct("target.code", "target.point")).alias("_first"),
        ]

    def _promising(self, frontier_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prune a cell for a query point if its lower bound is outside the radius or ranks behind
        the lowest-code targets of ``count`` other cells."""

        def make_sort_key(distance: Column) -> Column:
            return struct(distance.alias("distance"), col("_first.code").alias("code"))

        bounds_df = frontier_df.withColumns(
            {
                "_at_best": make_sort_key(
                    geo.distance_to_box_metres("point", "_low", "_high")
                ),
                "_for_sure": make_sort_key(
                    geo.distance_metres("point", "_first.point")
                ),
            }
        ).filter(col("_at_best.distance") <= self.radius_m)
        window = (
            Window.partitionBy(*keys)
            .orderBy("_for_sure")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        cutoff_df = bounds_df.withColumn(
            "_bar", nth_value("_for_sure", self.count).over(window)
        )
        return cutoff_df.filter(col("_bar").isNull() | (col("_at_best") <= col("_bar")))

"""Distributed greedy bipartite matching of places by distance.

The sequential algorithm visits all pairs within the radius, ordered by distance and then by the two
codes, and matches a pair if both places are still unmatched. Each distributed iteration finds, in
two steps, matches that the sequential algorithm is guaranteed to produce:

1. Match mutual nearest neighbours. This guarantees progress.
2. Partition space into tiles with a bounded number of places, and run the sequential algorithm in
   each tile for the pairs that no place outside it can affect. This resolves long dependency
   chains. The grid is offset on each iteration, so no place stays on a tile boundary.
"""

import random
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
)

from feedlake.functions.geo import AXES, EARTH_RADIUS_M
from feedlake.operators.ranking import top_n_per_group
from feedlake.operators.series import add_row_numbers
from feedlake.operators.spatial import NearestSearch
from feedlake.sources.scratch import materialize, create_scratch_folder

TILE_PLACES = 2048

# A tile is a cube whose side is a power of two, from 16 m to about 1,000 km.
_SMALLEST_SIDE, _LARGEST_SIDE = 2**4, 2**20
_LOCATION_KEYS = ["is_left", "point"]
_PAIR_SCHEMA = "left STRING, right STRING, distance_m INT"


def match_closest_first(
    places_df: DataFrame, radius_m: int, tile_places: int = TILE_PLACES
) -> DataFrame:
    """Match places greedily by distance and return ``(left, right, distance_m)`` pairs.

    ``places_df`` needs a unique ``code``, a ``point`` and an ``is_left`` flag. Distance ties are
    broken by the lowest left code, then by the lowest right code.
    """
    spark = places_df.sparkSession
    pairs_path = create_scratch_folder(spark, "pairs")
    pending_df = add_row_numbers(
        places_df.select("code", *_LOCATION_KEYS), _LOCATION_KEYS, "code", "turn"
    )
    for iteration in count():
        mutual_df = materialize(_match_mutual_nearest(pending_df, radius_m))
        unmatched_df = mutual_df.where(col("partner").isNull())
        tiled_df = _assign_tiles(unmatched_df, tile_places, random.Random(iteration))
        resolved_df = materialize(_settle_within_tiles(tiled_df, radius_m))
        matched_df = (
            mutual_df.select(*resolved_df.columns)
            .union(resolved_df)
            .where("is_left")
            .dropna()
        )
        pairs_df = matched_df.selectExpr(
            "code AS left", "partner AS right", "distance_m"
        )
        pairs_df.write.parquet(pairs_path, mode="append")
        pending_df = materialize(
            unmatched_df.join(resolved_df, "code", "anti").select(*pending_df.columns)
        )
        if pending_df.isEmpty():
            return spark.read.schema(_PAIR_SCHEMA).parquet(pairs_path)


def _match_mutual_nearest(pending_df: DataFrame, radius_m: int) -> DataFrame:
    """Set ``partner`` for mutual nearest neighbours and drop places with no candidate in range.

    Co-located places share a nearest neighbour and are matched in code order (``turn``), so the
    search runs per location. The places at two mutually nearest locations are paired by rank until
    the next code on the other side loses the tie-break to an equidistant location (``rival``).
    """
    candidates_df = pending_df.join(
        _find_nearest_by_location(pending_df, radius_m), _LOCATION_KEYS
    )
    is_left = col("is_left")
    window = Window.partitionBy(
        when(is_left, array("head", "choice")).otherwise(array("choice", "head")),
        col("turn") - col("head_turn"),
    )
    candidate = struct("is_left", "code", "rival")
    other = when(is_left, F.min(candidate).over(window)).otherwise(
        F.max(candidate).over(window)
    )
    is_mutual = expr(
        "other.is_left != is_left"
        " AND (rival IS NULL OR other.code < rival)"
        " AND (other.rival IS NULL OR code < other.rival)"
    )
    return candidates_df.withColumn("other", other).select(
        *pending_df.columns,
        when(is_mutual, col("other.code")).alias("partner"),
        "distance_m",
    )


def _find_nearest_by_location(pending_df: DataFrame, radius_m: int) -> DataFrame:
    """Find each location's nearest location on the opposite side (``choice``).

    ``rival`` is the second nearest, if equidistant. Locations are identified by their lowest code.
    """
    locations_df = pending_df.groupBy(*_LOCATION_KEYS).agg(
        F.min("code").alias("head"), F.min("turn").alias("head_turn")
    )
    locations_df = materialize(locations_df)
    targets_df = locations_df.select(
        (~col("is_left")).alias("is_left"), "point", col("head").alias("code")
    )
    nearest_df = NearestSearch(radius_m, count=2, within=["is_left"]).join(
        locations_df, ["head"], targets_df
    )
    is_tied = (F.count("*") == 2) & (F.min("distance_m") == F.max("distance_m"))
    return nearest_df.groupBy(*locations_df.columns).agg(
        F.min("distance_m").alias("distance_m"),
        min_by("target.code", "place").alias("choice"),
        when(is_tied, max_by("target.code", "place")).alias("rival"),
    )


def _assign_tiles(
    places_df: DataFrame, tile_places: int, rng: random.Random
) -> DataFrame:
    """Add each place's ``tile`` and the maximum distance at which it is ``safe`` to match locally.

    A tile is the largest enclosing grid cube with at most ``tile_places`` places. If even the
    smallest cube exceeds that limit, only its lowest codes are retained. These win every tie-break,
    so their closest pairs are still safe to match.
    """
    coords = [col(f"point.{axis}") + rng.uniform(0, _LARGEST_SIDE) for axis in AXES]
    side = col("side")
    cube = array(side, *(floor(coord / side) for coord in coords))
    sides = [
        2**bits
        for bits in range(_SMALLEST_SIDE.bit_length() - 1, _LARGEST_SIDE.bit_length())
    ]
    cubes_df = places_df.withColumn("side", explode(lit(sides))).select(
        "code", cube.alias("tile")
    )
    dense_df = cubes_df.groupBy("tile").count().where(col("count") > tile_places)
    min_dense_side = F.min("tile")[0].alias("crowd")
    dense_sides_df = (
        cubes_df.join(dense_df, "tile", "semi").groupBy("code").agg(min_dense_side)
    )

    boundary_dist = least(
        *(pmod(sign * coord, side) for coord in coords for sign in (1, -1))
    )
    nearest_dist = when(col("crowd") == _SMALLEST_SIDE, col("distance_m"))
    tile_side = greatest(shiftright("crowd", 1), lit(_SMALLEST_SIDE))
    tiled_df = (
        places_df.join(dense_sides_df, "code", "left")
        .withColumn(
            "side", when(col("crowd").isNull(), _LARGEST_SIDE).otherwise(tile_side)
        )
        .withColumns(
            {"tile": cube, "safe": least(floor(boundary_dist) - 1, nearest_dist)}
        )
    )
    return top_n_per_group(tiled_df, ["tile", "is_left"], ["code"], tile_places)


def _settle_within_tiles(tiles: DataFrame, radius_m: int) -> DataFrame:
    """Return the places resolved within their tile, with a null ``partner`` if unmatchable."""
    diameter = 2 * EARTH_RADIUS_M

    def match_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("code")
        codes, is_left, safe_radii = (
            pdf[name].tolist() for name in ("code", "is_left", "safe")
        )
        left_idx = np.flatnonzero(pdf["is_left"])
        right_idx = np.flatnonzero(~pdf["is_left"])
        coords = pdf[list(AXES)].to_numpy().T
        chords = np.sqrt(
            sum((coord[left_idx, None] - coord[right_idx]) ** 2 for coord in coords)
        )
        distance_matrix = np.floor(
            diameter * np.arcsin(np.minimum(chords / diameter, 1)) + 0.5
        )
        rows, columns = np.nonzero(distance_matrix <= radius_m)
        distances = distance_matrix[rows, columns].astype(int)
        order = np.argsort(distances, kind="stable")

        resolved = {}
        sorted_pairs = zip(
            left_idx[rows[order]], right_idx[columns[order]], distances[order]
        )
        for left, right, distance in sorted_pairs:
            if left in resolved or right in resolved:
                continue
            if distance <= min(safe_radii[left], safe_radii[right]):
                resolved[left], resolved[right] = (codes[right], distance), (
                    codes[left],
                    distance,
                )
            else:
                safe_radii[left] = safe_radii[right] = -1
        for idx, distance in enumerate(safe_radii):
            if distance >= radius_m:
                resolved.setdefault(idx, (None, None))
        records = [
            (codes[idx], is_left[idx], *result) for idx, result in resolved.items()
        ]
        return pd.DataFrame(
            records, columns=["code", "is_left", "partner", "distance_m"]
        )

    by_tile = tiles.select("tile", "code", "is_left", "safe", "point.*").groupBy("tile")
    return by_tile.applyInPandas(
        match_tile, "code STRING, is_left BOOLEAN, partner STRING, distance_m INT"
    )

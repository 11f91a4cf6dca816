"""Spatial station reports: nearest neighbours, alternatives, walkable clusters and rebalancing.

Distances are great-circle distances in whole metres.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor

from feedlake.functions import geo
from feedlake.functions.readings import has_valid_bike_count, is_set
from feedlake.functions.times import hour_start
from feedlake.operators.components import connected_components
from feedlake.operators.joins import salted_join
from feedlake.operators.matching import match_closest_first
from feedlake.operators.ranking import max_row_per_group, top_n_per_group
from feedlake.operators.spatial import NearestSearch
from feedlake.sources.scratch import materialize

_COORDINATE_COLUMNS = ["longitude", "latitude"]


def find_nearest_neighbours(
    readings: DataFrame, k: int = 3, radius_m: int = 1000
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius_m``."""
    stations = materialize(_get_latest_positions(readings))
    # Request one extra neighbour because each station also matches itself.
    matches = NearestSearch(radius_m, k + 1).join(stations, ["code"], stations)
    neighbours = matches.filter("code != target.code")
    return top_n_per_group(neighbours, ["code"], ["place"], k).selectExpr(
        "code AS stationcode", "place", "target.code AS neighbour", "distance_m"
    )


def find_alternatives_when_empty(readings: DataFrame, radius_m: int = 500) -> DataFrame:
    """Find the nearest station with bikes for each empty one, using the last reading of each hour.

    Only readings taken while renting are considered. ``alternative``, ``distance_m`` and
    ``alternative_bikes`` are null if there is no match within ``radius_m``.
    """
    renting_readings = readings.filter(
        has_valid_bike_count() & is_set("is_renting") & geo.has_valid_coordinates()
    )
    latest = max_row_per_group(
        renting_readings.withColumn("hour_start", hour_start("timestamp")),
        ["stationcode", "hour_start"],
        ["timestamp", "numbikesavailable", *_COORDINATE_COLUMNS],
    )
    hourly_snapshots = materialize(latest.drop("timestamp")).select(
        col("stationcode").alias("code"),
        "hour_start",
        col("numbikesavailable").alias("bikes"),
        geo.point().alias("point"),
    )
    empty = hourly_snapshots.filter("bikes = 0")
    non_empty = hourly_snapshots.filter("bikes > 0")
    matches = NearestSearch(radius_m, within=["hour_start"]).join(
        empty, ["code"], non_empty
    )
    return empty.join(matches, ["code", "hour_start"], "left").selectExpr(
        "code AS stationcode",
        "hour_start",
        "target.code AS alternative",
        "distance_m",
        "target.bikes AS alternative_bikes",
    )


def find_walk_clusters(readings: DataFrame, max_hop_m: int = 300) -> DataFrame:
    """Cluster stations into connected components, linking those at most ``max_hop_m`` apart.

    The cluster ID is its lowest station code. A block is a grid cell with a diagonal of
    ``max_hop_m``, so all of its stations are connected. The graph therefore uses blocks as nodes,
    and a station needs only its nearest neighbour in each nearby block, regardless of density.
    """
    block = geo.grid_cell("point", max_hop_m / math.sqrt(3)).cast("string")
    stations = materialize(_get_latest_positions(readings).withColumn("block", block))
    edges = NearestSearch(max_hop_m, per=["block"]).join(
        stations.withColumnRenamed("block", "own_block"), ["code"], stations
    )
    components = connected_components(
        edges.selectExpr("own_block AS one", "block AS other")
    )
    members = materialize(
        stations.join(components, col("block") == col("node"), "left").select(
            col("code").alias("stationcode"),
            coalesce("component", "block").alias("area"),
        )
    )
    clusters = members.groupBy("area").agg(
        F.min("stationcode").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["area"], spread_by=["stationcode"]).drop(
        "area"
    )


def plan_rebalancing_moves(
    readings: DataFrame,
    radius_m: int = 1000,
    min_donor_fill: float = 0.75,
    max_receiver_fill: float = 0.25,
) -> DataFrame:
    """Greedily match nearly full stations one-to-one with nearly empty ones, closest pair first.

    ``bikes_to_move`` is capped so that neither station crosses half of its capacity.
    """
    valid_readings = readings.filter(
        has_valid_bike_count() & (col("capacity") > 0) & geo.has_valid_coordinates()
    )
    latest = max_row_per_group(
        valid_readings,
        ["stationcode"],
        ["timestamp", "numbikesavailable", "capacity", *_COORDINATE_COLUMNS],
    )
    bikes = col("numbikesavailable")
    capacity = col("capacity")
    is_donor = bikes >= min_donor_fill * capacity
    stations = materialize(
        latest.filter(is_donor | (bikes <= max_receiver_fill * capacity)).select(
            col("stationcode").alias("code"),
            geo.point().alias("point"),
            is_donor.alias("is_left"),
            F.abs(bikes - floor(capacity / 2)).cast("int").alias("off_half"),
        )
    )
    pairs = match_closest_first(stations, radius_m).toDF(
        "donor", "receiver", "distance_m"
    )
    return (
        pairs.join(stations.selectExpr("code AS donor", "off_half AS surplus"), "donor")
        .join(
            stations.selectExpr("code AS receiver", "off_half AS shortfall"), "receiver"
        )
        .selectExpr(
            "donor",
            "receiver",
            "distance_m",
            "least(surplus, shortfall) AS bikes_to_move",
        )
    )


def _get_latest_positions(readings: DataFrame) -> DataFrame:
    """Return each station's ``code`` and ``point`` from its latest valid coordinates."""
    valid_readings = readings.filter(
        col("stationcode").isNotNull() & geo.has_valid_coordinates()
    )
    # Comparing whole rows requires a sort, so hash-aggregate to one row per position first.
    positions = valid_readings.groupBy("stationcode", *_COORDINATE_COLUMNS).agg(
        F.max("timestamp").alias("seen")
    )
    latest = max_row_per_group(
        positions, ["stationcode"], ["seen", *_COORDINATE_COLUMNS]
    )
    return latest.select(col("stationcode").alias("code"), geo.point().alias("point"))

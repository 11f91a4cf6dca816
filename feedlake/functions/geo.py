"""Positions and distances on a spherical Earth.

A *point* is a struct of ``x``, ``y`` and ``z`` in metres from the Earth's centre, and a *cell* is
a cube in a grid over that space. Unlike a latitude/longitude grid, this one is continuous at the
antimeridian and does not narrow towards the poles. Columns are passed by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``longitude`` and ``latitude`` are in range and not the placeholder (0, 0)."""
    return expr(
        "(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
        " AND NOT (longitude = 0 AND latitude = 0)) IS TRUE"
    )


def point(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Convert longitude and latitude in degrees to a Cartesian point."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return expr(
        f"struct({xy_radius} * cos(radians({longitude})) AS x, {xy_radius} * sin(radians({longitude})) AS y,"
        f" {EARTH_RADIUS_M} * sin(radians({latitude})) AS z)"
    )


def distance_metres(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    return _arc_metres([f"{point_a}.{axis} - {point_b}.{axis}" for axis in AXES])


def distance_to_box_metres(origin: str, box_min: str, box_max: str) -> Column:
    """Return a lower bound on ``distance_metres`` from the origin to any point in the box."""
    return _arc_metres(
        [
            f"greatest({box_min}.{a} - {origin}.{a}, {origin}.{a} - {box_max}.{a}, 0D)"
            for a in AXES
        ]
    )


def grid_cell(point_col: str, cell_size: float) -> Column:
    """Return the grid cell containing the point. ``cell_size`` is the side length in metres."""
    indices = ", ".join(
        f"floor({point_col}.{axis} / {cell_size}D) AS {axis}" for axis in AXES
    )
    return expr(f"struct({indices})")


def neighbouring_cells(point_col: str, cell_size: float) -> Column:
    """Return the eight cells that cover everything within ``cell_size / 2`` of the point."""
    x, y, z = (f"floor({point_col}.{axis} / {cell_size}D - 0.5D)" for axis in AXES)
    cells = ", ".join(
        f"struct({x} + {i} AS x, {y} + {j} AS y, {z} + {k} AS z)"
        for i in (0, 1)
        for j in (0, 1)
        for k in (0, 1)
    )
    return expr(f"array({cells})")


def _arc_metres(offsets: list[str]) -> Column:
    chord = "sqrt(" + " + ".join(f"({offset}) * ({offset})" for offset in offsets) + ")"
    diameter = 2 * EARTH_RADIUS_M
    return expr(
        f"CAST(floor({diameter} * asin(least({chord} / {diameter}, 1D)) + 0.5D) AS INT)"
    )

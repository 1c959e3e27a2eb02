"""Geographic points and great-circle radius filters.

Distances are compared as chord lengths between unit vectors. Chord length increases with great-circle distance,
requires no per-pair trigonometry, and needs no special handling at the poles or the antimeridian.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    create_map,
    get,
    lit,
    radians,
    sin,
    split,
    struct,
    try_element_at,
    when,
)

from termloom.functions.expressions import let
from termloom.functions.values import NUMERAL_PATTERN

# The mean radius of the Earth.
EARTH_RADIUS_M = 6_371_008.8

# The length of each radius unit in metres.
METRES_PER_UNIT = {"m": 1.0, "km": 1000.0, "mi": 1609.344, "ft": 0.3048}


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Check that the longitude is in [-180, 180] and the latitude in [-90, 90]. NaN is invalid."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def parse_point(text: Column) -> Column:
    """Parse ``"lon,lat"`` into ``struct<lon, lat>`` in degrees. Return null if it is malformed or out of range."""

    def to_valid_point(coords: Column) -> Column:
        lon, lat = get(coords, 0), get(coords, 1)
        return when(
            is_valid_lon_lat(lon, lat), struct(lon.alias("lon"), lat.alias("lat"))
        )

    is_well_formed = text.rlike(rf"\A *+{NUMERAL_PATTERN} *+, *+{NUMERAL_PATTERN} *+\z")
    return when(
        is_well_formed, let(split(text, ",").try_cast("array<double>"), to_valid_point)
    )


def radius_in_metres(radius: Column, unit: Column) -> Column:
    """Convert a radius to metres. A null or empty unit defaults to metres; an unknown unit returns null."""
    factors = {"": 1.0, **METRES_PER_UNIT}
    factor_map = create_map(*(lit(part) for entry in factors.items() for part in entry))
    return radius * try_element_at(factor_map, coalesce(unit, lit("")))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Return the x, y and z coordinates of a point on the unit sphere."""
    lon, lat = radians(lon), radians(lat)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def squared_chord(metres: Column) -> Column:
    """Return the squared distance between the unit vectors of two points ``metres`` apart on the Earth.

    Distances of half the circumference or more return infinity, so rounding errors cannot exclude the antipode.
    """
    angle = metres / EARTH_RADIUS_M
    return when(angle >= math.pi, math.inf).otherwise(F.pow(sin(angle / 2) * 2, 2))


def in_circle(point: Column, circle: Column | Mapping[str, Column]) -> Column:
    """Check whether a point is within ``metres`` of a circle's ``lon`` and ``lat``, boundary included."""
    point_xyz = unit_vector(point["lon"], point["lat"])
    centre_xyz = unit_vector(circle["lon"], circle["lat"])
    dx, dy, dz = (a - b for a, b in zip(point_xyz, centre_xyz))
    return dx * dx + dy * dy + dz * dz <= squared_chord(circle["metres"])


def within(point: Column, lon: float, lat: float, metres: float) -> Column:
    """Apply ``in_circle`` to a single constant circle.

    The latitude filter is logically redundant, but unlike the distance check it can be pushed down to a Parquet scan.
    """
    lat_delta = math.degrees(metres / EARTH_RADIUS_M) + 1e-9
    is_in_circle = in_circle(
        point, {"lon": lit(lon), "lat": lit(lat), "metres": lit(metres)}
    )
    return point["lat"].between(lat - lat_delta, lat + lat_delta) & is_in_circle

"""Z-order (Morton) encoding of points, and the Z-order ranges that cover a circle.

Points are represented as unit vectors. The globe's bounding box is recursively bisected along each axis, as in an
octree, and a cube's code is its path from the root. A cube of any size therefore maps to one contiguous range of leaf
codes, and the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from termloom.functions.geo import squared_chord, unit_vector

# Leaf cubes are 97 m wide. Their codes have 51 bits, so a double represents them exactly.
_BITS_PER_AXIS = 17
_AXES = "xyz"
_ROUNDING_TOLERANCE = 1e-9


def z_order(point: Column) -> Column:
    """Return the Z-order code of the leaf cube containing a ``struct<lon, lat>``, or null for a null point."""
    grid_coords = [
        _quantize_coordinate(axis, lit(_BITS_PER_AXIS))
        for axis in unit_vector(point["lon"], point["lat"])
    ]
    return when(point.isNotNull(), _interleave_bits(grid_coords))


def covering_cubes(circles: DataFrame) -> DataFrame:
    """Explode each valid ``lon, lat, metres`` circle into roughly ten covering cubes, each about as wide as its radius.

    A point is in a cube if its ``z_order``, shifted right by ``shift`` bits, equals ``cube``.
    """
    centre = dict(zip(_AXES, unit_vector(col("lon"), col("lat"))))
    chord = least(sqrt(squared_chord(col("metres"))), lit(2.0)) + _ROUNDING_TOLERANCE
    df = circles.withColumns(
        {"_chord": chord, **{f"_{axis}": value for axis, value in centre.items()}}
    )
    df = df.withColumn(
        "_level",
        expr(f"int(least(greatest(floor(log2(2 / _chord)), 0), {_BITS_PER_AXIS}))"),
    )
    for axis in _AXES:
        grid_range = (
            _quantize_coordinate(expr(f"_{axis} {sign} _chord"), col("_level"))
            for sign in "-+"
        )
        df = df.withColumn(f"_slab_{axis}", explode_outer(sequence(*grid_range)))

    bounds = {
        a: [f"((_slab_{a} + {end}) * 2 / shiftleft(1L, _level) - 1)" for end in (0, 1)]
        for a in _AXES
    }
    centre_dist_sq = " + ".join(
        f"pow(greatest({low} - _{a}, _{a} - {high}, 0d), 2)"
        for a, (low, high) in bounds.items()
    )
    min_norm_sq = " + ".join(
        f"pow(greatest({low}, -{high}, 0d), 2)" for low, high in bounds.values()
    )
    max_norm_sq = " + ".join(
        f"pow(greatest(-{low}, {high}), 2)" for low, high in bounds.values()
    )
    intersects_surface = f"{min_norm_sq} <= 1 + {_ROUNDING_TOLERANCE} AND {max_norm_sq} >= 1 - {_ROUNDING_TOLERANCE}"
    return df.filter(
        f"{centre_dist_sq} <= _chord * _chord AND {intersects_surface}"
    ).select(
        *circles.columns,
        expr(f"3 * ({_BITS_PER_AXIS} - _level) AS shift"),
        _interleave_bits([col(f"_slab_{axis}") for axis in _AXES]).alias("cube"),
    )


def z_order_ranges(circles: DataFrame) -> DataFrame:
    """Return ``low, high`` ranges that cover the ``z_order`` of every point in the given valid circles."""
    return covering_cubes(circles).selectExpr(
        "shiftleft(cube, shift) AS low", "shiftleft(cube + 1, shift) AS high"
    )


def _quantize_coordinate(coordinate: Column, level: Column) -> Column:
    """Return the bin index of a coordinate when [-1, 1] is split into ``2 ** level`` equal bins."""
    n_bins = F.pow(lit(2), level).cast("long")
    return least(greatest(floor((coordinate + 1) / 2 * n_bins), lit(0)), n_bins - 1)


def _interleave_bits(grid_coords: list[Column]) -> Column:
    # Parsing a binary string as octal inserts two zero bits before each bit.
    x, y, z = (conv(F.bin(coord), 8, 10).cast("long") for coord in grid_coords)
    return 4 * x + 2 * y + z

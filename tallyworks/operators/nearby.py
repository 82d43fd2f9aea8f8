"""Exact sum of weights within a radius of each point on a sphere, without generating a row per pair.

Points are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the antimeridian,
and bucketed into grid cubes as wide as the radius. Each cube's points are split into compact tiles of bounded
size. Bounding boxes show that most tile pairs from neighbouring cubes are fully in range or fully out of range.
Only the pairs that straddle the radius are compared point by point.
"""

import math
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    struct,
    transform,
    when,
    zip_with,
)

from tallyworks import settings
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordered import SlicedOrder, with_running_totals
from tallyworks.plans.lineage import materialize

EARTH_RADIUS_KM = 6371.0
TILE_POINTS = 64

_AXES = ("x", "y", "z")
_CURVE_BITS = 12
_SLICE_BITS = 6


def with_nearby_weight(
    places: DataFrame, distance_km: float, points_per_tile: int = TILE_POINTS
) -> DataFrame:
    """Add ``nearby_weight``, the total ``weight`` within great-circle ``distance_km``, including the place itself.

    ``places`` must have a unique ``name``, ``longitude`` and ``latitude`` in degrees and a bigint ``weight``,
    all non-null.
    """
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    tiles = materialize(_build_tiles(places, chord_km, points_per_tile))
    pairs = materialize(_find_candidate_tile_pairs(tiles.drop("points"), chord_km))

    full_tile_totals = (
        pairs.filter("wholly").groupBy("tile").agg(F.sum("weight").alias("found"))
    )
    full_weights = tiles.join(full_tile_totals, "tile").select(
        explode("points.place").alias("place"), "found"
    )

    def add_if_in_range(acc: Column, other: Column) -> Column:
        distance_sq = _squared_norm(col("point")[axis] - other[axis] for axis in _AXES)
        return when(distance_sq <= chord_km**2, acc + other["weight"]).otherwise(acc)

    points_lookup = Lookup(tiles.select("tile", "points"), ["tile"], stored=True)
    # Rows are tiny until the points are joined, so set the partition count explicitly to prevent AQE coalescing.
    partial_pairs = pairs.filter(~col("wholly")).repartition(
        settings.get_shuffle_partitions(places.sparkSession), "tile"
    )
    partial_weights = (
        points_lookup.attach_each(partial_pairs, {"": ["tile"], "other_": ["other"]})
        .withColumn("point", explode("points"))
        .select(
            "point.place",
            aggregate("other_points", lit(0).cast("bigint"), add_if_in_range).alias(
                "found"
            ),
        )
    )
    totals = (
        full_weights.unionByName(partial_weights)
        .groupBy("place")
        .agg(F.sum("found").alias("nearby_weight"))
    )
    return totals.select("place.*", "nearby_weight")


def _squared_norm(components) -> Column:
    return reduce(add, (component * component for component in components))


def _build_tiles(
    places: DataFrame, cube_size_km: float, points_per_tile: int
) -> DataFrame:
    """Split each ``cube`` into tiles of Z-ordered ``points``, with their bounding ``box`` and total ``weight``."""
    longitude = radians("longitude")
    latitude = radians("latitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    position = [
        (EARTH_RADIUS_KM * component).alias(axis)
        for axis, component in zip(_AXES, unit_vector)
    ]
    points = places.select(struct("*").alias("place"), "name", "weight", *position)

    quantized_coords = [
        floor(col(axis) / cube_size_km * 2**_CURVE_BITS) for axis in _AXES
    ]
    interleaved_bits = (
        shiftleft(coord.bitwiseAND(1 << bit), 2 * bit + axis_index)
        for axis_index, coord in enumerate(quantized_coords)
        for bit in range(_CURVE_BITS)
    )
    cube = array(*(shiftright(coord, _CURVE_BITS) for coord in quantized_coords))
    indexed_df = points.withColumns(
        {"cube": cube, "curve": reduce(add, interleaved_bits)}
    )
    sliced_df = materialize(
        indexed_df.withColumn(
            "slice", shiftright("curve", len(_AXES) * (_CURVE_BITS - _SLICE_BITS))
        )
    )
    numbered_df = with_running_totals(
        sliced_df, SlicedOrder(["cube"], "slice", ["curve", "name"]), {"points": lit(1)}
    )

    bbox = struct(
        *(
            struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(axis)
            for axis in _AXES
        )
    )
    tile_points = collect_list(struct(*_AXES, "weight", "place"))
    tile = struct(
        "cube", ceil(col("points_so_far") / points_per_tile).alias("run")
    ).alias("tile")
    return numbered_df.groupBy(tile).agg(
        bbox.alias("box"), F.sum("weight").alias("weight"), tile_points.alias("points")
    )


def _find_candidate_tile_pairs(tiles: DataFrame, chord_km: float) -> DataFrame:
    """Pair each ``tile`` with every ``other`` tile that may be in range.

    ``weight`` is the other tile's weight, and ``wholly`` flags pairs that are fully in range.
    """
    offsets = lit([list(offset) for offset in product((-1, 0, 1), repeat=len(_AXES))])
    neighbour_cube = explode(
        transform(
            offsets, lambda offset: zip_with("tile.cube", offset, lambda x, dx: x + dx)
        )
    )
    neighbours = tiles.select(neighbour_cube, "tile", "box", "weight").toDF(
        "cube", "other", "other_box", "weight"
    )
    pairs = tiles.select("tile.cube", "tile", "box").join(neighbours, "cube")

    extents = [(col("box")[axis], col("other_box")[axis]) for axis in _AXES]
    min_dist_sq = _squared_norm(
        greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))
        for a, b in extents
    )
    max_dist_sq = _squared_norm(
        greatest(a["high"] - b["low"], b["high"] - a["low"]) for a, b in extents
    )
    return pairs.filter(min_dist_sq <= chord_km**2).select(
        "tile", "other", "weight", (max_dist_sq <= chord_km**2).alias("wholly")
    )

"""Exact geospatial k-nearest-neighbour search using a density-adaptive grid.

A fixed grid sized to the search radius compares all pairs within that radius, which is quadratic in
point density. Instead, each position gets its own radius, guaranteed to contain enough neighbours,
and searches the grid level whose cell size matches that radius. The finest cells are four metres wide
because distances rounded to metres tie below that; distinct positions that close are compared pairwise.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.operators.ranking import top_per_group
from sensorweave.operators.skew import salted_join
from sensorweave.workspace import materialize

EARTH_RADIUS_M = 6_371_000

_POSITION = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CELL = ["level", "cell_x", "cell_y", "cell_z"]
# Cells at level n are cubes with an edge length of 4^n metres.
_LEVEL_RATIO = 4


def nearest_neighbours(points: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``max_distance_m``, excluding the point itself.

    ``points`` must have a unique ``id`` and non-null ``latitude`` and ``longitude`` in degrees. Returns
    ``id``, ``place`` (the rank), ``neighbour_id`` and the great-circle ``distance_m`` rounded to metres.
    Neighbours are ranked by that distance, with ties broken by ID.
    """
    # Co-located points share one search, and only their k + 1 lowest IDs can be selected as neighbours.
    candidate_limit = k + 1
    eligible = top_per_group(points, _POSITION, ["id"], candidate_limit).withColumn(
        "here", _to_cartesian()
    )
    eligible = materialize(
        _with_search_radius(eligible, k, max_distance_m), "positions"
    )

    candidates = (
        _searched_cells(
            eligible.where("place = 1").select(*_POSITION, "here", "radius")
        )
        .join(_occupied_cells(eligible, max_distance_m), _CELL)
        .select(
            *_POSITION,
            "neighbour_id",
            _distance_m(F.col("here"), F.col("there")).alias("distance_m"),
        )
        .where(F.col("distance_m") <= max_distance_m)
    )
    nearest = (
        top_per_group(
            candidates, _POSITION, ["distance_m", "neighbour_id"], candidate_limit
        )
        .groupBy(*_POSITION)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance_m, neighbour_id))) AS nearest"
            )
        )
    )
    neighbours_sql = (
        f"slice(filter(nearest, other -> other.neighbour_id <> id), 1, {k:d})"
    )
    return (
        salted_join(points, nearest, _POSITION)
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (rank, other)")
        .selectExpr("id", "rank + 1 AS place", "other.neighbour_id", "other.distance_m")
    )


def _to_cartesian() -> Column:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding edge cases at the poles and antimeridian."""
    return F.expr(f"""struct(
            {EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude)) AS x,
            {EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude)) AS y,
            {EARTH_RADIUS_M} * sin(radians(latitude)) AS z)""")


def _chord_length(point_a: Column, point_b: Column) -> Column:
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in _AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _distance_m(point_a: Column, point_b: Column) -> Column:
    diameter = 2 * EARTH_RADIUS_M
    return F.floor(
        F.asin(F.least(_chord_length(point_a, point_b) / diameter, F.lit(1.0)))
        * diameter
        + 0.5
    )


def _with_search_radius(points: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Add a search ``radius`` that covers the ``k`` nearest neighbours, including ties.

    Any ``k`` other points give an upper bound. Adjacent points on a Z-order curve give a tight
    bound, and range partitioning the curve does not affect correctness.
    """
    z_order = F.expr(
        f"2 * {_spread_bits_sql('latitude')} + {_spread_bits_sql('longitude')}"
    )
    window = Window.partitionBy("_range").orderBy("_curve", "id")
    adjacent_points = [
        F.lag("here", offset).over(window) for offset in range(-k, k + 1) if offset
    ]
    chord_lengths = F.transform(
        F.array_compact("_nearby"), lambda point: _chord_length(F.col("here"), point)
    )
    # The extra metre covers points that are further away but round to the same distance.
    radius = (
        F.least(F.get(F.sort_array(chord_lengths), k - 1), F.lit(max_distance_m))
        + 1.001
    )
    return (
        points.withColumn("_curve", z_order)
        .repartitionByRange("_curve")
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_nearby", F.array(*adjacent_points))
        .select(*points.columns, radius.alias("radius"))
    )


def _spread_bits_sql(degrees: str) -> str:
    """Build SQL that quantizes an angle to 30 bits and interleaves zeros by parsing the bits as base-4 digits."""
    return f"bigint(conv(bin(floor(pmod({degrees}, 360) / 360 * {2**30})), 4, 10))"


def _searched_cells(positions: DataFrame) -> DataFrame:
    """Explode each position into the cells covering its radius, at the finest level with cell size >= radius."""
    cells = positions.selectExpr(
        "*", f"int(ceil(log({_LEVEL_RATIO}, radius))) AS level"
    )
    for axis in _AXES:
        min_index, max_index = (
            _cell_index_sql(f"here.{axis} {sign} radius") for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS cell_{axis}"
        )
    return cells


def _occupied_cells(points: DataFrame, max_distance_m: int) -> DataFrame:
    """Assign each point to its containing cell at every grid level."""
    max_level = math.ceil(math.log(max_distance_m + 2, _LEVEL_RATIO))
    levels = points.selectExpr(
        "id AS neighbour_id",
        "here AS there",
        f"explode(sequence(1, {max_level})) AS level",
    )
    return levels.selectExpr(
        "*", *(f"{_cell_index_sql(f'there.{axis}')} AS cell_{axis}" for axis in _AXES)
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"int(floor(({coordinate}) / pow({_LEVEL_RATIO}, level)))"

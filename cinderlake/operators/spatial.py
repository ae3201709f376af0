"""Point-in-polygon and nearest-neighbour lookups, implemented as equi-joins on grid cells."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_in_polygon,
    has_valid_coordinates,
    grid_cell,
    polygon_edges,
)
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.semantic import aggregate
from cinderlake.storage.scratch import materialize

_CELL_KEY = ("cell_lat", "cell_lon")
# The nearest-site search runs coarse to fine, ending at quarter-degree cells. The coarser levels
# use cells 2 ** 8, 2 ** 4 and 2 ** 2 times as wide.
_FINEST_DEGREES = 0.25
_GRID_LEVELS = (8, 4, 2, 0)


def with_containing_area(
    points: DataFrame,
    areas: DataFrame,
    label_cols: Sequence[str],
    cell_degrees: float = 0.5,
) -> DataFrame:
    """Return the distinct points with the ``label_cols`` of the area whose ``outline`` contains them, or nulls.

    Coordinates are treated as planar and containment follows the even-odd rule. Where areas overlap,
    the smallest labels are used. An outline needs at least three vertices, all with valid coordinates.
    """
    polygon_index = _index_polygons(
        areas.select(F.struct(*label_cols).alias("_area"), "outline"), cell_degrees
    )
    in_bbox = F.expr(
        "latitude BETWEEN _south AND _north AND longitude BETWEEN _west AND _east"
    )
    in_polygon = is_in_polygon("_edges", "latitude", "longitude")
    matched = null_safe_join(
        points.withColumns(grid_cell(cell_degrees)),
        polygon_index,
        _CELL_KEY,
        "left",
        in_bbox & in_polygon,
    )
    return aggregate(matched, points.columns, {"_area": F.min("_area")}).select(
        *points.columns, "_area.*"
    )


def with_nearest_site(points: DataFrame, sites: DataFrame, label_col: str) -> DataFrame:
    """Add the nearest site's ``label_col`` and ``distance_km`` to each point, with no distance limit.

    Ties are broken by the smallest label. Each point is compared only with the few candidate sites
    that could be nearest to some location in its cell, found by pruning on progressively finer
    grids. The number of cells is bounded by the global grid, regardless of the number of points.
    """
    cell_points = points.withColumns(grid_cell(_FINEST_DEGREES))
    distinct_sites = aggregate(
        sites.filter(has_valid_coordinates()),
        ["latitude", "longitude"],
        {"label": F.min(label_col)},
    )
    candidates = _candidate_sites(
        materialize(cell_points.select(*_CELL_KEY).distinct()), distinct_sites
    )

    def compute_site_distance(site: Column) -> Column:
        distance = distance_km(
            "latitude", "longitude", site["latitude"], site["longitude"]
        )
        return F.struct(distance.alias("distance_km"), site["label"].alias(label_col))

    nearest = F.array_min(F.transform("_sites", compute_site_distance))
    matched = null_safe_join(cell_points, candidates, _CELL_KEY, "left").withColumn(
        "_nearest", nearest
    )
    return matched.select(
        *points.columns, f"_nearest.{label_col}", "_nearest.distance_km"
    )


def _index_polygons(areas: DataFrame, cell_degrees: float) -> DataFrame:
    """Return one row per area and bounding box cell, with the edges that overlap the cell's latitude range."""
    valid_areas = areas.withColumn("_edges", polygon_edges("outline")).filter(
        "_edges IS NOT NULL"
    )
    areas_with_bbox = valid_areas.selectExpr(
        "_area",
        "_edges",
        "array_min(outline.latitude) AS _south",
        "array_max(outline.latitude) AS _north",
        "array_min(outline.longitude) AS _west",
        "array_max(outline.longitude) AS _east",
    )

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees / cell_degrees).cast("int")

    def overlaps_cell_latitudes(edge: Column) -> Column:
        endpoint_cells = to_cell_index(edge["a"]["latitude"]), to_cell_index(
            edge["b"]["latitude"]
        )
        return F.col("cell_lat").between(
            F.least(*endpoint_cells), F.greatest(*endpoint_cells)
        )

    polygon_index = (
        areas_with_bbox.withColumn(
            "cell_lat",
            F.explode(
                F.sequence(
                    to_cell_index(F.col("_south")), to_cell_index(F.col("_north"))
                )
            ),
        )
        .withColumn("_edges", F.filter("_edges", overlaps_cell_latitudes))
        .withColumn(
            "cell_lon",
            F.explode(
                F.sequence(to_cell_index(F.col("_west")), to_cell_index(F.col("_east")))
            ),
        )
    )
    # The planner underestimates the size after explode, and might otherwise broadcast an oversized index.
    return materialize(polygon_index)


def _candidate_sites(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """For each cell of the finest grid, return the ``_sites`` that could be nearest to a location in it."""
    coarsest_degrees = _FINEST_DEGREES * 2 ** _GRID_LEVELS[0]
    candidates = sites.select(F.struct(*sites.columns).alias("_site"))
    for name, max_degrees in zip(_CELL_KEY, (90, 180)):
        first_cell = math.floor(-max_degrees / coarsest_degrees)
        last_cell = math.floor(max_degrees / coarsest_degrees)
        candidates = candidates.withColumn(
            name, F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    for parent_level, child_level in pairwise(_GRID_LEVELS):
        child_cells = cells.selectExpr(
            *(f"shiftright({name}, {parent_level}) AS {name}" for name in _CELL_KEY),
            *(
                f"shiftright({name}, {child_level}) AS _inner_{name}"
                for name in _CELL_KEY
            ),
        )
        child_candidates = candidates.join(child_cells.distinct(), list(_CELL_KEY))
        child_candidates = child_candidates.selectExpr(
            "_site", *(f"_inner_{name} AS {name}" for name in _CELL_KEY)
        )
        candidates = _prune_candidates(
            child_candidates, _FINEST_DEGREES * 2**child_level
        )
    return materialize(
        aggregate(candidates, _CELL_KEY, {"_sites": F.collect_list("_site")})
    )


def _prune_candidates(candidates: DataFrame, cell_degrees: float) -> DataFrame:
    """Drop the candidates that cannot be nearest to any location in their cell.

    Every location is within r of its cell's centre. By the triangle inequality, its nearest site is
    at most 2r (the cell's diagonal) farther from the centre than the centre's own nearest site.
    """
    latitude, longitude = ((F.col(name) + 0.5) * cell_degrees for name in _CELL_KEY)
    latitude = F.greatest(F.least(latitude, F.lit(90)), F.lit(-90))
    site_distances = candidates.withColumn(
        "_km", distance_km(latitude, longitude, "_site.latitude", "_site.longitude")
    )
    diagonal_km = EARTH_RADIUS_KM * math.radians(cell_degrees) * math.sqrt(2)
    max_distance_km = F.min("_km").over(Window.partitionBy(*_CELL_KEY)) + diagonal_km
    return (
        site_distances.withColumn("_limit", max_distance_km)
        .filter("_km <= _limit")
        .select(*_CELL_KEY, "_site")
    )

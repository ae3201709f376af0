"""Geospatial expressions over ``latitude`` and ``longitude`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are in range. Never true for null or NaN."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def grid_cell(cell_degrees: float) -> dict[str, Column]:
    """Map valid coordinates to ``cell_lat`` and ``cell_lon`` on a grid with cells ``cell_degrees`` wide."""
    return {
        "cell_lat": F.floor(F.col("latitude") / cell_degrees).cast("int"),
        "cell_lon": F.floor(F.col("longitude") / cell_degrees).cast("int"),
    }


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance using the haversine formula. Equal coordinates give exactly 0."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the haversine of antipodal points just above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def polygon_edges(vertices: ColumnOrName) -> Column:
    """Return a polygon's edges (``a``, ``b``), or null unless it has at least three vertices, all valid."""
    vertices = as_column(vertices)
    count = F.array_size(vertices)
    all_valid = F.forall(
        vertices,
        lambda vertex: has_valid_coordinates(vertex["latitude"], vertex["longitude"]),
    )
    edges = F.transform(
        vertices,
        lambda vertex, i: F.struct(
            vertex.alias("a"), vertices[(i + 1) % count].alias("b")
        ),
    )
    return F.when((count >= 3) & all_valid, edges)


def is_in_polygon(
    edges: ColumnOrName, latitude: ColumnOrName, longitude: ColumnOrName
) -> Column:
    """Check whether a point is inside a planar polygon, using eastward ray casting (the even-odd rule)."""
    latitude, longitude = as_column(latitude), as_column(longitude)

    def intersects_ray(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        fraction = F.try_divide(latitude - a["latitude"], b["latitude"] - a["latitude"])
        intersection_lon = a["longitude"] + fraction * (b["longitude"] - a["longitude"])
        return ((a["latitude"] > latitude) != (b["latitude"] > latitude)) & (
            longitude < intersection_lon
        )

    return F.array_size(F.filter(edges, intersects_ray)) % 2 == 1


def to_cartesian_km() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which avoid grid discontinuities at the antimeridian and poles."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = EARTH_RADIUS_KM * F.cos(latitude)
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )

"""Geospatial analysis of fires: proximity, counties, nearest units, geometries, episodes and hotspots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.geo import has_valid_coordinates
from cinderlake.functions.text import NUMBER_PATTERN, is_blank
from cinderlake.operators.graphs import connected_components
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.proximity import build_connectivity_edges, find_pairs_within
from cinderlake.operators.semantic import aggregate
from cinderlake.operators.spatial import with_containing_area, with_nearest_site
from cinderlake.plans.activity import CELL_KEY, assign_grid_cells
from cinderlake.plans.fires import get_current_fires
from cinderlake.sources.dataset import load
from cinderlake.storage.scratch import materialize

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def get_fire_locations(silver: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates for each fire ID."""
    return (
        silver.filter(has_valid_coordinates())
        .select("fod_id", "latitude", "longitude")
        .distinct()
    )


def get_ignition_points(silver: DataFrame) -> DataFrame:
    """Return rows with valid coordinates as spatiotemporal points."""
    return silver.filter(has_valid_coordinates()).selectExpr(
        "fod_id AS id", "discovery_date AS day", "latitude", "longitude"
    )


def find_nearby_fire_pairs(
    silver: DataFrame, max_km: float = 1, max_days: int = 1
) -> DataFrame:
    """Find potential duplicates: pairs of fires discovered within ``max_km`` and ``max_days`` of each other."""
    pairs = find_pairs_within(
        materialize(get_ignition_points(silver).distinct()), max_km, max_days
    )
    return aggregate(
        pairs,
        [
            F.least("a.id", "b.id").alias("fod_id_a"),
            F.greatest("a.id", "b.id").alias("fod_id_b"),
        ],
        {"distance_km": F.min("distance_km"), "days_apart": F.min("days_apart")},
    )


def assign_episodes(
    silver: DataFrame, max_km: float = 2, max_days: int = 1
) -> DataFrame:
    """Group fires with valid coordinates into episodes: connected components by proximity in space and time."""
    points = get_ignition_points(silver)
    components = connected_components(
        build_connectivity_edges(points, max_km, max_days)
    ).withColumnRenamed("node", "fod_id")
    episodes = aggregate(
        components,
        ["component"],
        {"episode_id": F.min("fod_id"), "episode_fires": F.count("*")},
    )
    fires = points.selectExpr("id AS fod_id").distinct()
    return fires.join(
        null_safe_join(components, episodes, ["component"]), "fod_id", "left"
    ).selectExpr(
        "fod_id",
        "coalesce(episode_id, fod_id) AS episode_id",
        "coalesce(episode_fires, 1) AS episode_fires",
    )


def find_hotspots(silver: DataFrame, cell_degrees: float = 1 / 8) -> DataFrame:
    """Find grid cells with above-average fire counts and group adjacent ones into regions."""
    cells = materialize(
        aggregate(
            assign_grid_cells(silver, cell_degrees),
            CELL_KEY,
            {"fires": F.count_distinct("fod_id")},
        )
    )
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds the mean's floor.
    hotspots = cells.filter(
        F.col("fires") > cells.selectExpr("sum(fires) div count(*)").scalar()
    )
    hotspots = hotspots.withColumn("cell", _cell_id(0, 0))
    neighbour_id = F.explode(
        F.array(
            *(
                _cell_id(lat_offset, lon_offset)
                for lat_offset, lon_offset in _FORWARD_NEIGHBOURS
            )
        )
    )
    neighbours = hotspots.select(F.col("cell").alias("a"), neighbour_id.alias("b"))
    edges = neighbours.join(hotspots.selectExpr("cell AS b"), "b", "left_semi")
    members = hotspots.join(
        connected_components(edges).withColumnRenamed("node", "cell"), "cell", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "cell"))
    regions = aggregate(
        members,
        ["component"],
        {
            "region_lat": F.min_by("cell_lat", "cell"),
            "region_lon": F.min_by("cell_lon", "cell"),
            "region_cells": F.count("*"),
            "region_fires": F.sum("fires"),
        },
    )
    return null_safe_join(members, regions, ["component"]).drop("cell", "component")


def _cell_id(lat_offset: int, lon_offset: int) -> Column:
    """Encode the cell at an offset from the row's cell as an integer that sorts by latitude, then longitude."""
    return F.expr(f"(cell_lat + {lat_offset}) * {1 << 32}L + cell_lon + {lon_offset}")


def with_shape_extent(lines: DataFrame) -> DataFrame:
    """Add ``shape_kind`` and, for a valid point or closed polygon, its ``extent``."""
    is_point = F.col("shape").like("POINT (%)")
    coordinate_text = F.when(
        is_point, F.expr("substr(shape, 8, length(shape) - 8)")
    ).when(
        F.col("shape").like("POLYGON ((%))"),
        F.expr("substr(shape, 11, length(shape) - 12)"),
    )
    parsed_df = lines.withColumn(
        "_vertices", F.transform(F.split(coordinate_text, ", "), _parse_vertex)
    )
    all_vertices_valid = F.forall(
        "_vertices",
        lambda vertex: has_valid_coordinates(vertex["latitude"], vertex["longitude"]),
    )
    is_ring = F.expr(
        "size(_vertices) >= 4 AND element_at(_vertices, 1) = element_at(_vertices, -1)"
    )
    valid_kind = F.when(is_point, F.when(F.size("_vertices") == 1, "point")).when(
        is_ring, "polygon"
    )
    kind = F.coalesce(
        F.when(is_blank("shape"), "missing").when(all_vertices_valid, valid_kind),
        F.lit("invalid"),
    )
    extent = F.expr(
        """struct(size(_vertices) AS vertex_count,
                  array_min(_vertices.latitude) AS south, array_max(_vertices.latitude) AS north,
                  array_min(_vertices.longitude) AS west, array_max(_vertices.longitude) AS east)"""
    )
    is_valid = F.col("shape_kind").isin("point", "polygon")
    return (
        parsed_df.withColumn("shape_kind", kind)
        .withColumn("extent", F.when(is_valid, extent))
        .drop("_vertices")
    )


def _parse_vertex(text: Column) -> Column:
    vertex = F.struct(
        F.substring_index(text, " ", 1).try_cast("double").alias("longitude"),
        F.substring_index(text, " ", -1).try_cast("double").alias("latitude"),
    )
    return F.when(text.rlike(rf"^{NUMBER_PATTERN} {NUMBER_PATTERN}\z"), vertex)


def get_fire_shapes(lines: DataFrame) -> DataFrame:
    """Return each fire's geometry type and bounding box. Shapes are parsed before the shuffle."""
    fires = get_current_fires(
        with_shape_extent(lines), shape_kind="shape_kind", extent="extent"
    )
    return fires.select("fod_id", "shape_kind", "extent.*")


def nearby_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of archived fires discovered within one kilometre and one day of each other."""
    return find_nearby_fire_pairs(load(spark, data_dir, "fire_archive"))


def county_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived fire to its county with a point-in-polygon join."""
    locations = get_fire_locations(load(spark, data_dir, "fire_archive"))
    return with_containing_area(
        locations,
        load(spark, data_dir, "counties"),
        ["state", "fips_code", "county_name"],
    )


def nearest_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived fire to the reporting unit with the nearest base, to show coverage gaps."""
    locations = get_fire_locations(load(spark, data_dir, "fire_archive"))
    return with_nearest_site(
        locations, load(spark, data_dir, "reporting_units"), "unit_id"
    )


def shape_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated geometry type and extent of every reported fire, for map layers."""
    return get_fire_shapes(load(spark, data_dir, "fire_reports"))


def fire_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archived fires into episodes, such as a series of ignitions from one storm."""
    return assign_episodes(load(spark, data_dir, "fire_archive"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions with above-average fire counts in the archive."""
    return find_hotspots(load(spark, data_dir, "fire_archive"))

"""Spatiotemporal proximity joins.

Both operators take points with ``id``, ``day`` (a date) and valid ``latitude`` and ``longitude``. They
compare points only within the cubes of a 3D grid, so the antimeridian needs no special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.geo import chord_km, distance_km, to_cartesian_km
from cinderlake.operators.joins import null_safe_join, salted_join
from cinderlake.operators.semantic import aggregate, union_tables
from cinderlake.storage.scratch import materialize

_AXES = ("x", "y", "z")
# Cube width in search radii. Wider cubes shuffle fewer replicated rows but need more comparisons.
_CUBE_RADII = 8
_TOLERANCE_KM = 1e-6
_WITHIN_RADIUS = "(x - a_x) * (x - a_x) + (y - a_y) * (y - a_y) + (z - a_z) * (z - a_z) <= reach * reach"
# Boxes with more rows than this are split eight ways per axis; the rest are split into single points.
_SMALL_BOX_ROWS = 64


def find_pairs_within(
    points: DataFrame, km: float, days: int, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of rows with different ids that are at most ``km`` and ``days`` apart, exactly once.

    The rows are returned as structs ``a`` and ``b``, with ``distance_km`` and ``days_apart``. They
    must also match on ``join_keys``. The input is scanned three times.
    """
    radius = chord_km(km) + _TOLERANCE_KM
    items = points.withColumns(
        {
            "item": F.struct(*points.columns),
            "day": F.unix_date("day"),
            "reach": F.lit(radius),
            **to_cartesian_km(),
        }
    )
    index_side, probe_side = _index_by_cube(
        items, radius * _CUBE_RADII, days, join_keys
    )
    predicates = [
        _WITHIN_RADIUS,
        "(a_day < day OR a.id < b.id)",
        *(f"a.{name} = b.{name}" for name in join_keys),
    ]
    ids = F.col("a.id"), F.col("b.id")
    pairs = salted_join(
        index_side,
        probe_side,
        ["cube"],
        condition=F.expr(" AND ".join(predicates)),
        unequal=ids,
    )
    distance = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    pair_distances = pairs.select(
        "a", "b", distance.alias("distance_km"), F.expr("day - a_day AS days_apart")
    )
    return pair_distances.filter(F.col("distance_km") <= km)


def build_connectivity_edges(points: DataFrame, km: float, days: int) -> DataFrame:
    """Return edges (``a``, ``b``) between ids with the same connected components as ``find_pairs_within``.

    A dense cluster of n rows has n * n pairs but needs only n edges. Each day's rows are therefore
    grouped into patches: grid cells small enough that all their rows are within range of each other.
    Two patches are connected if any of their rows are, which can usually be decided from their
    bounding boxes and one representative row each. Unresolved boxes are split and compared again,
    in the worst case down to single points.
    """
    radius = chord_km(km)
    patch_km = radius / math.sqrt(3) * (1 - 1e-9)
    patch_key = F.array(
        F.unix_date("day"), *(F.floor(F.col(axis) / patch_km) for axis in _AXES)
    )
    cell_points = points.withColumns(to_cartesian_km()).select(
        "id", *_AXES, patch_key.alias("cell")
    )
    patches = materialize(
        _bounding_boxes(cell_points, label=F.min("id"), last_id=F.max("id"))
    )

    multi_id_patches = patches.filter("label != last_id").select("cell", "label")
    edge_dfs = [
        null_safe_join(cell_points, multi_id_patches, ["cell"]).selectExpr(
            "id AS a", "label AS b"
        )
    ]
    pairs = _neighbouring_patches(patches, radius, days)
    while True:
        compared = materialize(_compare_boxes(pairs, radius))
        edge_dfs.append(compared.filter("box_a IS NULL").select("a", "b"))
        unresolved = compared.filter("box_a IS NOT NULL").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_tables(*edge_dfs)
        cell_points = materialize(_split_boxes(cell_points, unresolved))
        pairs = _expand_box_pairs(unresolved, _bounding_boxes(cell_points))


def _index_by_cube(
    items: DataFrame, cube_km: float, days: int, join_keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a join on ``cube`` from rows with ``item``, ``day``, ``x``, ``y``, ``z`` and ``reach``.

    The index side (``a``) assigns each item to its own cube and day. The probe side (``b``)
    replicates it to every cube within ``reach``, for its own day and the preceding ``days``.
    Each pair within range therefore joins in exactly one cube.
    """

    def cube_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / {cube_km!r}D)"

    index_side = items.withColumns(
        {
            "at_day": F.col("day"),
            **{f"at_{axis}": F.expr(cube_index_sql(axis)) for axis in _AXES},
        }
    )
    probe_side = items.withColumn(
        "at_day", F.expr(f"explode(sequence(day - {days}, day))")
    )
    for axis in _AXES:
        cube_range_sql = f"sequence({cube_index_sql(f'{axis} - reach')}, {cube_index_sql(f'{axis} + reach')})"
        probe_side = probe_side.withColumn(
            f"at_{axis}", F.explode(F.expr(cube_range_sql))
        )
    cube_key_sql = (
        f"xxhash64({', '.join(['at_day', 'at_x', 'at_y', 'at_z', *join_keys])}) AS cube"
    )
    return (
        index_side.selectExpr(
            cube_key_sql,
            "item AS a",
            *(f"{name} AS a_{name}" for name in ("day", *_AXES)),
        ),
        probe_side.selectExpr(cube_key_sql, "item AS b", "day", *_AXES, "reach"),
    )


def _squared_box_distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return the squared minimum distance between two boxes, each defined by two corners."""
    gaps = (
        f"greatest({low_a}.{axis} - {high_b}.{axis}, {low_b}.{axis} - {high_a}.{axis}, 0D)"
        for axis in _AXES
    )
    return F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))


def _bounding_boxes(points: DataFrame, **measures: Column) -> DataFrame:
    """Compute a bounding ``box`` per ``cell``, with its corners, row count and one representative point."""
    box = F.expr("""struct(cell, count(*) AS row_count, min(struct(x, y, z)) AS witness,
                  struct(min(x) AS x, min(y) AS y, min(z) AS z) AS low,
                  struct(max(x) AS x, max(y) AS y, max(z) AS z) AS high)""")
    # This is a sort-based aggregation, and sorting by a numeric hash is much faster than by an array.
    return aggregate(
        points, [F.xxhash64("cell").alias("_hash"), "cell"], {"box": box, **measures}
    ).drop("_hash")


def _neighbouring_patches(patches: DataFrame, radius: float, days: int) -> DataFrame:
    """Return candidate patch pairs. Geometry bounds the number of patches per cube, so there are no hot keys."""
    # Two rows within the radius can each lie half a diagonal from the centre of their bounding box.
    half_diagonals = (
        F.sqrt(_squared_box_distance("box.low", "box.low", "box.high", "box.high"))
        + radius
    ) / 2
    items = patches.select(
        F.struct("label", "box").alias("item"),
        F.col("cell")[0].alias("day"),
        *(
            F.expr(f"(box.low.{axis} + box.high.{axis}) / 2 AS {axis}")
            for axis in _AXES
        ),
        (radius + half_diagonals + _TOLERANCE_KM).alias("reach"),
    )
    index_side, probe_side = _index_by_cube(items, radius * _CUBE_RADII, days)
    dedupe_condition = "a.label < b.label OR (a_day < day AND a.label != b.label)"
    pairs = (
        index_side.join(probe_side, "cube")
        .filter(_WITHIN_RADIUS)
        .filter(dedupe_condition)
    )
    return pairs.selectExpr(
        "a.label AS a", "b.label AS b", "a.box AS box_a", "b.box AS box_b"
    )


def _compare_boxes(pairs: DataFrame, radius: float) -> DataFrame:
    """Drop pairs farther apart than ``radius``, and set the boxes to null for pairs known to be connected."""
    is_candidate = (
        _squared_box_distance("box_a.low", "box_a.high", "box_b.low", "box_b.high")
        <= radius**2
    )
    is_unresolved = (
        _squared_box_distance(
            "box_a.witness", "box_a.witness", "box_b.witness", "box_b.witness"
        )
        > radius**2
    )
    boxes = (
        F.when(is_unresolved, F.col(name)).alias(name) for name in ("box_a", "box_b")
    )
    return pairs.filter(is_candidate).select("a", "b", *boxes).distinct()


def _split_boxes(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the points in the pairs' boxes, with three child box indices appended to ``cell``."""
    boxes = pairs.selectExpr("inline(array(box_a, box_b))").distinct()
    width = F.greatest(
        *(F.col(f"high.{axis}") - F.col(f"low.{axis}") for axis in _AXES)
    )
    splits_per_axis = F.when(F.col("row_count") > _SMALL_BOX_ROWS, 8).otherwise(1 << 40)
    offsets = (
        F.coalesce(F.try_divide(F.col(axis) - F.col(f"low.{axis}"), width), F.lit(0))
        for axis in _AXES
    )
    child_cell = F.concat(
        "cell", F.array(*(F.floor(offset * splits_per_axis) for offset in offsets))
    )
    return null_safe_join(points, boxes, ["cell"]).select(
        *_AXES, child_cell.alias("cell")
    )


def _expand_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace each pair of boxes with all pairs of their child boxes."""
    child_boxes = child_boxes.selectExpr("slice(cell, 1, size(cell) - 3)", "box")
    cell_pairs = pairs.selectExpr(
        "a", "b", "box_a.cell AS cell_a", "box_b.cell AS cell_b"
    )
    return cell_pairs.join(child_boxes.toDF("cell_a", "box_a"), "cell_a").join(
        child_boxes.toDF("cell_b", "box_b"), "cell_b"
    )

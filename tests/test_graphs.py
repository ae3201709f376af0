"""Tests comparing graph, hierarchy and proximity operators with brute-force results."""

import math
from datetime import date, timedelta
from itertools import combinations
from random import Random

from cinderlake.operators.graphs import (
    find_ancestors,
    connected_components,
    follow_pointers,
)
from cinderlake.operators.proximity import build_connectivity_edges, find_pairs_within
from cinderlake.operators.spatial import with_nearest_site
from tests.helpers import assert_rows, create_df

POINT = "id int, day date, latitude double, longitude double"
DAY = date(2020, 1, 1)


def find_connected_components(edges):
    """Return the connected components that contain at least two nodes."""
    component_by_node = {}
    for a, b in edges:
        larger, smaller = sorted(
            (component_by_node.setdefault(node, {node}) for node in (a, b)),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
        if len(component) > 1
    }


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[-2:], *b[-2:]))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def find_nearby_pairs(points, radius_km):
    return [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if abs((a[1] - b[1]).days) <= 1 and haversine_km(a, b) <= radius_km
    ]


def generate_clustered_points():
    """Generate sparse point clusters inland, on the antimeridian, around (0, 0) and at the North Pole."""
    rng, coords = Random(0), []
    for latitude, longitude in [(40, -120), (52, 180), (0, 0)] * 120:
        lat_offset = rng.uniform(-0.1, 0.1)
        lon_offset = rng.uniform(-0.1, 0.1)
        coords.append(
            (latitude + lat_offset, math.remainder(longitude + lon_offset, 360))
        )
    coords += [(90 - rng.random() / 10, rng.uniform(-180, 180)) for _ in range(80)]
    return [
        (n, DAY + timedelta(rng.randrange(4)), *coord)
        for n, coord in enumerate(coords + coords[:20])
    ]


def test_connected_components_of_paths_stars_and_cycles(spark):
    path_nodes = Random(0).sample(range(1000, 4000), 3000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, n) for n in range(200, 300)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    labels = connected_components(create_df(spark, "a int, b int", edges)).collect()
    assert len(labels) == len({row.node for row in labels})
    assert find_connected_components(labels) == find_connected_components(edges)


def test_follow_pointers_resolves_chains_and_flags_cycles_and_dangling_references(
    spark,
):
    chain = [(n, n + 1) for n in range(70)] + [(70, None)]
    cyclic = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    dangling = [(200, 999), (201, 200)]
    assert_rows(
        follow_pointers(
            create_df(spark, "node int, target int", chain + cyclic + dangling)
        ),
        [(node, "resolved", 70, 70 - node) for node, _ in chain]
        + [(node, "loop", None, None) for node, _ in cyclic]
        + [(node, "dangling", None, None) for node, _ in dangling],
    )


def test_find_ancestors_handles_deep_chain_ending_in_cycle(spark):
    hierarchy = [(n, n + 1) for n in range(20)] + [
        (20, 18),
        (30, 30),
        (31, 99),
        (32, None),
    ]
    assert_rows(
        find_ancestors(create_df(spark, "node int, parent int", hierarchy)),
        [
            (node, ancestor)
            for node in range(21)
            for ancestor in range(min(node, 18), 21)
        ]
        + [(30, 30), (31, 31), (32, 32)],
    )


def test_find_pairs_within_returns_each_pair_once(spark):
    points = generate_clustered_points()
    pairs_df = find_pairs_within(create_df(spark, POINT, points), km=2, days=1)
    assert_rows(
        pairs_df.selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)"),
        find_nearby_pairs(points, 2),
    )


def test_connectivity_edges_yield_same_components_as_all_nearby_pairs(spark):
    points = generate_clustered_points()
    edges = build_connectivity_edges(
        create_df(spark, POINT, points), km=2, days=1
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        find_nearby_pairs(points, 2)
    )


def test_connectivity_edges_are_exact_and_sparse_for_clusters_near_distance_threshold(
    spark,
):
    rng, coords = Random(0), []
    # Parallel diagonal strips have overlapping bounding boxes, which forces row-level distance checks.
    for offset_km in (0, 2.01, 3.999):
        for _ in range(300):
            position_km = rng.uniform(0, 0.6)
            coords.append(
                (
                    (position_km + offset_km / math.sqrt(2)) / 111.195,
                    (position_km - offset_km / math.sqrt(2)) / 111.195,
                )
            )
    points = [(n, DAY, *coord) for n, coord in enumerate(coords)]
    edges = build_connectivity_edges(
        create_df(spark, POINT, points), km=2, days=1
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        find_nearby_pairs(points, 2)
    )
    assert len(find_connected_components(edges)) == 2
    assert len(edges) < 2 * len(points)


def test_nearest_site_matches_brute_force_worldwide(spark):
    rng = Random(0)

    def generate_random_coord():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    sites = [(n, *generate_random_coord()) for n in range(30)] + [
        (n, 40 + rng.random(), rng.random()) for n in range(30, 90)
    ]
    coords = [generate_random_coord() for _ in range(400)] + [
        (40 + rng.random(), rng.random()) for _ in range(200)
    ]
    coords += [(90.0, 180.0), (-90.0, -180.0), (0.0, 180.0)]
    result_df = with_nearest_site(
        create_df(spark, "latitude double, longitude double", coords),
        create_df(
            spark,
            "site int, latitude double, longitude double",
            [*sites, (99, None, 0.0)],
        ),
        "site",
    )
    expected = [
        (*coord, min(sites, key=lambda site: haversine_km(site, coord))[0])
        for coord in coords
    ]
    assert_rows(result_df.drop("distance_km"), expected)

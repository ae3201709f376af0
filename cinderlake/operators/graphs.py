"""Graph algorithms for paths of any length: connected components, pointer resolution and ancestor lookup.

All three take a number of iterations logarithmic in the length of the longest chain. Each iteration is
materialized to scratch storage, so query plans stay small and losing an executor costs only one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.semantic import aggregate, union_tables
from cinderlake.storage.scratch import materialize

# Pointer jumps per pass. Each moves a node on to its merge target's own target, reducing the number of passes.
_POINTER_JUMPS = 2
# Initial passes rank nodes in natural order, which collapses star graphs at once. Only long chains need random ranks.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an edge (``a``, ``b``).

    Each component is labelled with one of its nodes. Uses randomised contraction
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020): every node
    merges into the lowest-ranked node among itself and its neighbours, until no edges remain.
    """
    edges = materialize(_canonicalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            _canonicalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return materialize(labels)


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` pointers from each unique ``node`` to a terminal node, whose target is null.

    Returns ``node``, ``status``, ``end`` and ``hops``. The status is 'resolved', 'dangling' (the chain
    references an unknown node) or 'loop'. ``end`` and ``hops`` are null unless the chain is resolved.
    """
    pointers = materialize(pointers.select("node", "target"))
    terminals = pointers.filter("target IS NULL").selectExpr(
        "node", "node AS end", "0L AS hops", "'resolved' AS status"
    )
    finished, cyclic = _pointer_jump(
        pointers.filter("target IS NOT NULL").selectExpr(
            "node", "target AS end", "1L AS hops"
        )
    )
    classified = finished.join(terminals.select("end", "status"), "end", "left").fillna(
        "dangling", ["status"]
    )
    chains = union_tables(
        terminals, classified, cyclic.withColumn("status", F.lit("loop"))
    )
    resolved_cols = (
        F.when(F.col("status") == "resolved", F.col(name)).alias(name)
        for name in ("end", "hops")
    )
    return chains.select("node", "status", *resolved_cols)


def find_ancestors(hierarchy: DataFrame) -> DataFrame:
    """Return the transitive closure as distinct (``node``, ``ancestor``) pairs, including each node with itself.

    ``node`` must be unique. A null or unknown ``parent`` ends the path, and nodes in a cycle are ancestors of each other.
    """
    known_nodes = hierarchy.select(F.col("node").alias("parent"))
    parents = hierarchy.join(known_nodes, "parent", "left_semi")
    paths = materialize(parents.selectExpr("node", "parent AS ancestor", "1 AS steps"))
    depth = 1
    while not (frontier := paths.filter(F.col("steps") == depth)).isEmpty():
        next_hops = paths.toDF("ancestor", "_next", "_steps")
        extended = frontier.join(next_hops, "ancestor").selectExpr(
            "node", "_next AS ancestor", "steps + _steps AS steps"
        )
        paths = materialize(
            aggregate(
                paths.union(extended), ["node", "ancestor"], {"steps": F.min("steps")}
            )
        )
        depth *= 2
    return (
        paths.filter("node != ancestor")
        .drop("steps")
        .union(hierarchy.select("node", "node"))
    )


def _pointer_jump(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply pointer doubling until each ``end`` has no outgoing link. Return finished links and those that reach a cycle."""
    finished, active = [], links
    while True:
        next_hops = union_tables(active.withColumn("moving", F.lit(True)), *finished)
        advanced = active.join(
            next_hops.toDF("end", "_end", "_hops", "_moving"), "end", "left"
        ).selectExpr(
            "node",
            "coalesce(_end, end) AS end",
            "hops + coalesce(_hops, 0) AS hops",
            "_moving <=> true AS moving",
        )
        advanced = materialize(advanced)
        finished.append(advanced.filter("NOT moving").drop("moving"))
        active = advanced.filter("moving").drop("moving")
        # Every pass finishes some nodes while an acyclic chain remains, so no progress means only cycles are left.
        if not advanced.selectExpr("bool_or(moving) AND bool_or(NOT moving)").first()[
            0
        ]:
            return union_tables(*finished), active


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, excluding self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component`` by following lowest-ranked neighbours for a few hops."""
    rank_sql = (
        "{}".format if seed < _ORDERED_PASSES else f"xxhash64({seed}, {{}})".format
    )
    min_endpoint = F.expr(f"if({rank_sql('a')} < {rank_sql('b')}, a, b)")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    targets = aggregate(
        candidates,
        ["node"],
        {"component": F.expr(f"min_by(offer, {rank_sql('offer')})")},
    )
    for _ in range(_POINTER_JUMPS):
        targets = _relabel(targets, "component", targets)
    return targets


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their components from ``mapping``, leaving unmapped nodes unchanged."""
    joined = null_safe_join(df, mapping.toDF(column, "_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")

"""Unsupervised record linkage based on Fellegi and Sunter (1969).

A candidate pair has one agreement level per comparison: 2 for equal, 1 for similar, 0 for
different and null for unknown. Spark counts the pairs per agreement pattern, and the model is
fitted to those counts. There are at most a few thousand patterns, regardless of the number of pairs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.operators.dedupe import dedupe
from cinderlake.storage.scratch import materialize

_LEVELS = 3
# Prior over agreement levels for matches, reversed for non-matches. It is weighted as a few
# pseudo-counts, which stabilises the fit when there are very few pairs.
_MATCH_PRIOR = np.array([0.05, 0.25, 0.7])
_PRIOR_PAIRS = 10
_ITERATIONS = 100


def with_match_probability(
    pairs: DataFrame, comparison_cols: Sequence[str], may_match: str
) -> DataFrame:
    """Add each pair's match ``probability``, using a model fitted to the input pairs.

    Pairs whose ``may_match`` column is false are known non-matches. They get probability 0 and
    serve as negative examples. Each row represents ``count`` pairs with the same agreement
    levels. The input is scanned twice.
    """
    patterns = (
        pairs.fillna(-1, list(comparison_cols))
        .groupBy(*comparison_cols, may_match)
        .sum("count")
        .collect()
    )
    pattern_matrix = np.array(sorted(patterns), dtype=np.int64).reshape(
        -1, len(comparison_cols) + 2
    )
    prior_log_odds, weights = _fit_em(
        levels=pattern_matrix[:, :-2],
        may_match=pattern_matrix[:, -2],
        counts=pattern_matrix[:, -1],
    )
    log_odds = F.lit(prior_log_odds)
    for name, level_weights in zip(comparison_cols, weights.tolist()):
        log_odds += F.coalesce(F.get(F.lit(level_weights), name), F.lit(0.0))
    return pairs.withColumn(
        "probability",
        F.when(F.col(may_match), 1 / (1 + F.exp(-log_odds))).otherwise(0.0),
    )


def assign_to_centres(matches: DataFrame) -> DataFrame:
    """Cluster matches, returning ``member`` and ``centre`` for each clustered record, including centres.

    A match has a ``probability`` and two records ``a`` and ``b``, each with ``id``, ``source`` and a
    content ``fingerprint`` used to break ties. A record becomes a centre if its total match probability
    exceeds that of every neighbour. Each neighbour is assigned to its most probable centre, limited to one
    record per source, and the process repeats on the unassigned records. Unlike connected components,
    this cannot transitively merge a chain of similar records into one cluster.
    """
    columns = ("centre", "member", "probability")
    directed_edges = [
        matches.select(*endpoints, "probability").toDF(*columns)
        for endpoints in (("a", "b"), ("b", "a"))
    ]
    edges = materialize(DataFrame.union(*directed_edges))
    clusters = edges.select("member", "centre").limit(0)
    while not edges.isEmpty():
        candidates = dedupe(
            edges.join(_select_centres(edges), "centre"),
            ["member"],
            [F.desc("probability"), _tiebreaker("centre")],
        )
        accepted = dedupe(
            candidates,
            ["centre", "member.source"],
            [F.desc("probability"), _tiebreaker("member")],
        )
        assigned = materialize(
            accepted.select(
                F.explode(F.array("member", "centre")).alias("member"), "centre"
            ).distinct()
        )
        clusters = clusters.union(assigned)
        edges = edges.join(assigned.select("member"), "member", "left_anti")
        edges = materialize(
            edges.join(assigned.selectExpr("member AS centre"), "centre", "left_anti")
        )
    return clusters.selectExpr("member.id AS member", "centre.id AS centre")


def _select_centres(edges: DataFrame) -> DataFrame:
    """Return, as ``centre``, the records whose total match probability exceeds that of every neighbour."""
    strength = F.sum(F.col("probability").cast("decimal(13, 12)")).alias("strength")
    ranks = edges.groupBy("centre").agg(
        F.struct(strength, _tiebreaker("centre").alias("tie")).alias("rank")
    )
    max_neighbour_ranks = (
        edges.join(ranks.toDF("member", "rival"), "member")
        .groupBy("centre")
        .agg(F.max("rival").alias("rival"))
    )
    return (
        ranks.join(max_neighbour_ranks, "centre")
        .filter("rank > rival")
        .select("centre")
    )


def _tiebreaker(record_col: str) -> Column:
    return F.struct(f"{record_col}.fingerprint", f"{record_col}.id")


def _fit_em(
    levels: np.ndarray, may_match: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the prior log odds of a match and the per-level match weights by expectation maximisation."""
    one_hot = (levels[:, :, None] == np.arange(_LEVELS)).astype(float)

    def estimate_level_probs(pair_counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        smoothed_counts = (
            np.einsum("p,pcl->cl", pair_counts, one_hot) + _PRIOR_PAIRS * prior
        )
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    prior_log_odds = 0.0
    weights = np.tile(np.log(_MATCH_PRIOR / _MATCH_PRIOR[::-1]), (levels.shape[1], 1))
    eligible_counts = counts * may_match
    for _ in range(_ITERATIONS):
        expected_matches = eligible_counts / (
            1 + np.exp(-prior_log_odds - np.einsum("pcl,cl->p", one_hot, weights))
        )
        prior_log_odds = float(
            np.log(
                (expected_matches.sum() + 1)
                / ((eligible_counts - expected_matches).sum() + 1)
            )
        )
        weights = np.log(
            estimate_level_probs(expected_matches, _MATCH_PRIOR)
            / estimate_level_probs(counts - expected_matches, _MATCH_PRIOR[::-1])
        )
    return prior_log_odds, weights

"""Gradient-boosted trees that are fitted on a bounded sample and applied as a column expression."""

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Tree = dict[str, list]

_TREES_TYPE = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order. Summed leaf values are scaled and shifted to log-odds."""

    trees: tuple[Tree, ...]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Train on non-negative integer features and 0/1 labels, using Newton steps on the logistic loss."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(rounds):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), depth, rate)
            )
            margins += cls(tuple(trees[-1:]), depth)._margins(features)
        return cls(tuple(trees), depth)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy of the model calibrated with Platt scaling on held-out data."""
        design_matrix = np.column_stack([self._margins(features), np.ones(len(labels))])
        positives = labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs)
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Like ``predict``, for an array column. The trees form one literal, so the expression size is fixed."""

        def leaf_value(tree: Column) -> Column:
            def descend(node: Column, level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            return tree.leaves[
                F.aggregate(F.lit([*range(self.depth)]), F.lit(0), descend)
                - (2**self.depth - 1)
            ]

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_TYPE)
        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + leaf_value(tree)
        )
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        margins = np.zeros(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                split_features = np.take(tree["features"], nodes)
                thresholds = np.take(tree["cuts"], nodes)
                nodes = 2 * nodes + 1 + (features[rows, split_features] > thresholds)
            margins += np.take(tree["leaves"], nodes - (2**self.depth - 1))
        return margins


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Grow one tree level by level, using gradient and Hessian histograms per node, feature and value."""
    (num_rows, num_features), num_bins = (
        features.shape,
        int(features.max(initial=0)) + 1,
    )
    tree = {"features": [], "cuts": []}
    nodes = np.zeros(num_rows, np.int64)
    for level in range(depth):
        shape = (2**level, num_features, num_bins)
        bin_indices = np.ravel_multi_index(
            (nodes[:, None], np.arange(num_features), features), shape
        ).ravel()
        grad, hess = (
            np.bincount(bin_indices, terms.repeat(num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for terms in (gradients, hessians)
        )
        gains = grad**2 / (hess + _L2_PENALTY) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + _L2_PENALTY
        )
        split_features, thresholds = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), num_bins
        )
        tree["features"] += split_features.tolist()
        tree["cuts"] += (thresholds + 0.5).tolist()
        nodes = 2 * nodes + (
            features[np.arange(num_rows), split_features[nodes]] > thresholds[nodes]
        )
    steps = np.bincount(nodes, gradients, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY
    )
    return {**tree, "leaves": (rate * steps).tolist()}

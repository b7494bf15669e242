"""Gradient-boosted trees over bit-packed binary features, evaluated as a native Spark expression.

MLlib models can only score top-level rows, so candidates would have to be exploded, scored and
shuffled back to their documents. An expression can score them in place within their array.
"""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, from_json, getbit, lit, sequence, size

_FEATURE_BITS = 63


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees. Node ``n`` tests a bit and branches to ``2n + 1 + bit``."""

    depth: int
    tests: list[list[int]]
    leaves: list[list[float]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        *,
        num_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Minimize logistic loss with Newton boosting, given label counts per feature vector."""
        bits = features[:, None] >> np.arange(_FEATURE_BITS) & 1
        margins = np.zeros(len(features))
        all_splits = []
        all_leaves = []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            grad_hess = np.stack(
                (positives - totals * probs, totals * probs * (1 - probs))
            )
            nodes = np.zeros(len(features), np.int64)
            splits = []
            for node in range(2**depth - 1):
                in_node = nodes == node
                child_sums = grad_hess[:, in_node] @ bits[in_node], grad_hess[
                    :, in_node
                ] @ (1 - bits[in_node])
                gains = sum(
                    gradient**2 / (hessian + l2_penalty)
                    for gradient, hessian in child_sums
                )
                splits.append(int(gains.round(9).argmax()))
                nodes[in_node] = 2 * node + 1 + bits[in_node, splits[-1]]
            leaf_indices = nodes - len(splits)
            gradient, hessian = (
                np.bincount(leaf_indices, row, 2**depth) for row in grad_hess
            )
            leaves = learning_rate * gradient / (hessian + l2_penalty)
            margins += leaves[leaf_indices]
            all_splits.append(splits)
            all_leaves.append(leaves.tolist())
        return cls(depth, all_splits, all_leaves)

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for a column of bit-packed features."""
        trees = [
            {"tests": t, "leaves": v}
            for t, v in zip(self.tests, self.leaves, strict=True)
        ]
        schema = "array<struct<tests: array<int>, leaves: array<double>>>"

        def add_tree(margin: Column, tree: Column) -> Column:
            def descend(node: Column, level: Column) -> Column:
                return 2 * node + 1 + getbit(features, tree["tests"][node])

            leaf = aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)
            return margin + tree["leaves"][leaf - size(tree["tests"])]

        margin = aggregate(
            from_json(lit(json.dumps(trees)), schema), lit(0.0), add_tree
        )
        return 1 / (1 + exp(-margin))

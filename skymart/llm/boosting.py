"""Gradient-boosted trees with inference as a native Spark expression.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index, and the whole ensemble is evaluated as one fold over a literal array.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.llm.expressions import let

_L2_PENALTY = 1.0
_TREES_SCHEMA = "array<struct<splits: array<struct<feature: int, cut: int>>, leaves: array<double>>>"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious decision trees for binary classification.

    Level `d` of tree `t` tests whether integer feature `features[t, d]` exceeds `cuts[t, d]`.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each as a Newton step with shrinkage on the logistic loss."""
        candidate_splits = np.array(
            [(i, cut) for i, column in enumerate(rows.T) for cut in np.unique(column)]
        )
        split_masks = (
            rows[:, candidate_splits[:, 0]] > candidate_splits[:, 1]
        ).T.astype(float)
        logits = np.zeros(len(rows))
        split_indices = []
        leaf_values = []
        for _ in range(trees):
            probs = sigmoid(logits)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_idx = np.zeros(len(rows), int)
            for level in range(depth):
                split_indices.append(
                    _find_best_split(
                        split_masks, np.eye(2**level)[leaf_idx], residuals, hessians
                    )
                )
                leaf_idx = 2 * leaf_idx + split_masks[split_indices[-1]].astype(int)
            residual_sums, hessian_sums = (
                np.bincount(leaf_idx, x, 2**depth) for x in (residuals, hessians)
            )
            leaf_values.append(
                learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            )
            logits += leaf_values[-1][leaf_idx]
        return cls(
            *candidate_splits[split_indices].T.reshape(2, trees, depth),
            np.array(leaf_values)
        )

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-odds for an in-memory feature matrix."""
        num_trees, depth = self.cuts.shape
        leaf_idx = (rows[:, self.features] > self.cuts) @ 2 ** np.arange(depth)[::-1]
        return self.leaves[np.arange(num_trees), leaf_idx].sum(axis=1)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows using Platt scaling (Platt, 1999)."""
        inputs = np.column_stack([self.logits(rows), np.ones(len(rows))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(inputs @ coefs)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
                2
            )
            neg_gradient = inputs.T @ (labels - probs) - _L2_PENALTY * (coefs - [1, 0])
            coefs += np.linalg.solve(hessian, neg_gradient)
        leaves = self.leaves * coefs[0] + coefs[1] / len(self.leaves)
        return BoostedTrees(self.features, self.cuts, leaves.round(4))

    def probability(self, feature_vector: Column) -> Column:
        """Return the predicted probability for an array column of features."""
        trees = [
            {
                "splits": [{"feature": feature, "cut": cut} for feature, cut in splits],
                "leaves": leaves,
            }
            for splits, leaves in zip(
                np.dstack([self.features, self.cuts]).tolist(),
                self.leaves.tolist(),
                strict=True,
            )
        ]

        def compute_logit(feature_values: Column) -> Column:
            def apply_split(leaf_idx: Column, split: Column) -> Column:
                return 2 * leaf_idx + (feature_values[split.feature] > split.cut).cast(
                    "int"
                )

            def add_tree_score(acc: Column, tree: Column) -> Column:
                return (
                    acc + tree.leaves[F.aggregate(tree.splits, F.lit(0), apply_split)]
                )

            return F.aggregate(
                F.from_json(F.lit(json.dumps(trees)), _TREES_SCHEMA),
                F.lit(0.0),
                add_tree_score,
            )

        return 1 / (1 + F.exp(-let(feature_vector, compute_logit)))


def _find_best_split(
    split_masks: np.ndarray,
    node_masks: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> int:
    right_residual, right_hessian = (
        split_masks @ (node_masks * x[:, None]) for x in (residuals, hessians)
    )
    left_residual = residuals @ node_masks - right_residual
    left_hessian = hessians @ node_masks - right_hessian
    gains = right_residual**2 / (right_hessian + _L2_PENALTY) + left_residual**2 / (
        left_hessian + _L2_PENALTY
    )
    return int(gains.sum(axis=1).round(9).argmax())


def find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the decision threshold that maximises the F-beta score, taking the middle one on ties."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probs >= thresholds[:, None]
    denominators = recall_weight**2 * labels.sum() + predictions.sum(axis=1)
    scores = predictions @ labels / np.maximum(denominators, 1)
    best_thresholds = thresholds[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])

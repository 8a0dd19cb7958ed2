"""A binary decision tree classifier for small labelled datasets, stored as arrays for batch inference on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class DecisionTree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node id.

    A row goes to the left child (``below``) if its ``feature`` value is at most the threshold ``cut``, and to the
    right child (``above``) otherwise. ``verdict`` is the majority class. Both children of a leaf are the leaf itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    verdict: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> DecisionTree:
        """Fit greedily by Gini impurity. Tied splits use the first feature, and tied class counts predict negative."""
        nodes: list[tuple] = []

        def build_subtree(row_indices: np.ndarray, depth: int) -> int:
            node_id = len(nodes)
            majority_class = 2 * labels[row_indices].sum() > len(row_indices)
            nodes.append((0, 0.0, node_id, node_id, majority_class))
            if depth < max_depth and (
                split := _find_best_split(
                    features[row_indices], labels[row_indices], min_leaf
                )
            ):
                is_left = features[row_indices, split[0]] <= split[1]
                nodes[node_id] = (
                    *split,
                    build_subtree(row_indices[is_left], depth + 1),
                    build_subtree(row_indices[~is_left], depth + 1),
                    majority_class,
                )
            return node_id

        build_subtree(np.arange(len(labels)), 0)
        return cls(*map(np.array, zip(*nodes)))

    def predict(self, features: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(features))
        node_ids = np.zeros(len(features), int)
        while (self.below[node_ids] != node_ids).any():
            is_left = (
                features[row_indices, self.feature[node_ids]] <= self.cut[node_ids]
            )
            node_ids = np.where(is_left, self.below[node_ids], self.above[node_ids])
        return self.verdict[node_ids]


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    n_samples, n_positive = len(labels), labels.sum()
    if n_positive in (0, n_samples):
        return None
    order = np.argsort(features.T, axis=1)
    sorted_values = np.take_along_axis(features.T, order, axis=1)
    n_left = np.arange(1, n_samples)
    left_positive = np.cumsum(labels[order], axis=1)[:, :-1]
    n_right = n_samples - n_left
    right_positive = n_positive - left_positive
    impurity = (
        left_positive * (n_left - left_positive) / n_left
        + right_positive * (n_right - right_positive) / n_right
    )
    impurity[
        (sorted_values[:, 1:] == sorted_values[:, :-1])
        | (np.minimum(n_left, n_right) < min_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    return (
        (
            int(feature),
            float(sorted_values[feature, split_index : split_index + 2].mean()),
        )
        if impurity.min() < np.inf
        else None
    )

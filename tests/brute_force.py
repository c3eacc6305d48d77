"""Brute-force reference implementations of the metrics and models, following their definitions."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd


def auc(scores, labels) -> float | None:
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    pair_signs = np.sign(np.subtract.outer(scores[labels], scores[~labels]))
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None


def average_precision(scores, labels) -> float | None:
    scores, labels = np.asarray(scores), np.asarray(labels, bool)
    precisions = [labels[scores >= score].mean() for score in scores[labels]]
    return np.mean(precisions) if precisions else None


def isotonic(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and fitted values, using the max-min formula over all intervals."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    cum_counts = np.append(0, np.bincount(score_indices).cumsum())
    cum_positives = np.append(
        0, np.bincount(score_indices, np.asarray(labels, float)).cumsum()
    )
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        rates = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return unique_scores, fitted


class ReferenceEnsemble:
    """A tree ensemble built from node records. Rows map feature names to values, None or NaN."""

    def __init__(self, nodes: list[dict]):
        self.trees = defaultdict(dict)
        for node in sorted(nodes, key=lambda node: node["tree_no"]):
            self.trees[node["tree_no"]][node["node_no"]] = node

    @staticmethod
    def child(node: dict, row) -> int:
        value = row[node["feature"]]
        goes_left = (
            node["null_goes_left"] if pd.isna(value) else value <= node["threshold"]
        )
        return 2 * node["node_no"] + (not goes_left)

    def path(self, tree: dict, row) -> list[int]:
        visited = [1]
        while not tree[visited[-1]]["is_leaf"]:
            visited.append(self.child(tree[visited[-1]], row))
        return visited

    def margin(self, row) -> float:
        return sum(
            tree[self.path(tree, row)[-1]]["leaf_value"] for tree in self.trees.values()
        )

    def worth(self, tree: dict, row, known_features, node_no: int = 1) -> float:
        node = tree[node_no]
        if node["is_leaf"]:
            return node["leaf_value"]
        if node["feature"] in known_features:
            return self.worth(tree, row, known_features, self.child(node, row))
        children = (2 * node_no, 2 * node_no + 1)
        weighted = (
            tree[c]["cover"] * self.worth(tree, row, known_features, c)
            for c in children
        )
        return sum(weighted) / node["cover"]

    def base_value(self) -> float:
        return sum(self.worth(tree, {}, ()) for tree in self.trees.values())

    def shapley(self, row) -> dict[str, float]:
        """Compute Shapley values over all feature subsets of each tree, then sum by additivity."""
        shap_values = defaultdict(float)
        for tree in self.trees.values():
            features = sorted(
                {node["feature"] for node in tree.values() if not node["is_leaf"]}
            )
            num_features = len(features)
            subsets = [
                frozenset(s)
                for k in range(num_features + 1)
                for s in combinations(features, k)
            ]
            subset_values = {
                subset: self.worth(tree, row, subset) for subset in subsets
            }
            for subset in subsets:
                for feature in set(features) - subset:
                    contribution = (
                        subset_values[subset | {feature}] - subset_values[subset]
                    )
                    shap_values[feature] += contribution / (
                        num_features * comb(num_features - 1, len(subset))
                    )
        return shap_values

"""Tree ensemble serialization to and from DataFrames, and batch scoring.

Node 1 is the root, and split node n has children 2n (left) and 2n + 1 (right). A row goes left if
its value is at most the threshold, or is null and ``null_goes_left`` is set. A row's log-odds is
the sum of its leaf values across all trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.numeric import logistic
from panelrisk.functions.sql import with_sql_columns
from panelrisk.models.scoring import with_predictions
from panelrisk.operators.bounded import collect_at_most

# A tree is an array of these records sorted by node_no. ``feature`` indexes the feature list.
NODE_DTYPE = np.dtype(
    [
        ("node_no", "i8"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("null_goes_left", "?"),
        ("leaf_value", "f8"),
        ("cover", "i8"),
    ]
)
LEAF = -1

# Every task gets a copy of the ensemble; this keeps it below 40 MB.
MAX_NODES = 1_000_000

# A single Arrow batch is too small to amortize the fixed cost of traversing the ensemble.
PREDICTION_BATCH_ROWS = 65_536


def is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["feature"] == LEAF


def goes_left(values: np.ndarray, threshold: float, null_goes_left: bool) -> np.ndarray:
    """Return a mask of rows routed left. Nulls are NaN here, so both comparisons are false."""
    return ~(values > threshold) if null_goes_left else values <= threshold


def predict_leaf_indices(tree: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
    """Return each row's 0-based leaf index, in node order, for an (n_features, n_rows) matrix."""
    leaf_idx = int(is_leaf(tree).sum())
    index_type = np.min_scalar_type(-leaf_idx).type
    leaf_indices = {}
    for node_no, feature, threshold, null_goes_left, *_ in reversed(tree.tolist()):
        if feature == LEAF:
            leaf_idx -= 1
            leaf_indices[node_no] = index_type(leaf_idx)
        else:
            left_mask = goes_left(feature_values[feature], threshold, null_goes_left)
            left = leaf_indices.pop(2 * node_no)
            right = leaf_indices.pop(2 * node_no + 1)
            leaf_indices[node_no] = right + left_mask * (left - right)
    return np.broadcast_to(leaf_indices[1], feature_values.shape[1]).astype(np.intp)


def add_leaf_values(
    margins: np.ndarray, trees: Sequence[np.ndarray], feature_values: np.ndarray
) -> np.ndarray:
    """Return ``margins`` plus each row's leaf value from every tree."""
    for tree in trees:
        margins = (
            margins
            + tree["leaf_value"][is_leaf(tree)][
                predict_leaf_indices(tree, feature_values)
            ]
        )
    return margins


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A tree ensemble and its ordered feature names."""

    features: Sequence[str]
    trees: Sequence[np.ndarray]

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``matrix`` as an (n_rows, 1) array."""
        feature_values = np.ascontiguousarray(matrix.T)
        return add_leaf_values(np.zeros(len(matrix)), self.trees, feature_values)[
            :, None
        ]


def from_nodes(nodes_df: DataFrame, features: Sequence[str]) -> Ensemble:
    """Load an ensemble from a node table. Raise if a split feature is not in ``features``."""
    rows = collect_at_most(nodes_df, MAX_NODES, "the tree ensemble")
    feature_index = {name: idx for idx, name in enumerate(features)}
    missing_features = sorted(
        {row.feature for row in rows if not row.is_leaf} - feature_index.keys()
    )
    if missing_features:
        raise ValueError(
            f"the model uses features that the matrix lacks: {missing_features}"
        )

    nodes_by_tree = defaultdict(dict)
    for row in rows:
        nodes_by_tree[row.tree_no][row.node_no] = row

    def build_tree(tree_no: int) -> np.ndarray:
        records, queue = [], [1]
        for node_no in queue:
            if (row := nodes_by_tree[tree_no].get(node_no)) is None:
                raise ValueError(f"tree {tree_no} lacks its node {node_no}")
            feature = LEAF if row.is_leaf else feature_index[row.feature]
            records.append(
                (node_no, feature, *(row[name] for name in NODE_DTYPE.names[2:]))
            )
            if not row.is_leaf:
                queue += [2 * node_no, 2 * node_no + 1]
        return np.array(records, NODE_DTYPE)

    return Ensemble(
        tuple(features), [build_tree(tree_no) for tree_no in sorted(nodes_by_tree)]
    )


def to_nodes(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Convert an ensemble to a DataFrame with one row per node, readable by ``from_nodes``."""
    nodes = np.concatenate([np.empty(0, NODE_DTYPE), *ensemble.trees])
    tree_sizes = [len(tree) for tree in ensemble.trees]
    feature_names = [
        "" if idx == LEAF else ensemble.features[idx] for idx in nodes["feature"]
    ]
    data = {
        "tree_no": np.repeat(np.arange(len(tree_sizes)), tree_sizes),
        "node_no": nodes["node_no"].copy(),
        "is_leaf": is_leaf(nodes),
        "feature": pa.array(feature_names, pa.string()),
        **{name: nodes[name].copy() for name in NODE_DTYPE.names[2:]},
    }
    return spark.createDataFrame(pa.table(data))


def with_scores(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``margin`` (log-odds) and ``raw_score`` (uncalibrated probability) columns."""
    predictors = {0: ensemble.margins}
    scored_df = with_predictions(
        df, "margin", ensemble.features, predictors, "0", PREDICTION_BATCH_ROWS
    )
    return with_sql_columns(
        scored_df, margin="margin[0]", raw_score=logistic("margin[0]")
    )

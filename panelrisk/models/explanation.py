"""Explain tree ensemble predictions with exact Shapley values and top risk drivers.

At a split on a known feature, the row takes its own branch; for an unknown feature, both children
are weighted by their cover (Lundberg, Erion and Lee, 2018). A leaf's weight is then a product with
one factor per feature on its path, and the Shapley values of a product are integrals of polynomials
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly. Rows are processed independently,
so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelrisk.functions.scores import rounded_sort_key
from panelrisk.functions.sql import array_of, columns, with_sql_columns, literal
from panelrisk.models.scoring import with_predictions
from panelrisk.models.trees import (
    LEAF,
    PREDICTION_BATCH_ROWS,
    Ensemble,
    goes_left,
    is_leaf,
)
from panelrisk.operators.bounded import collect_at_most

TOP_DRIVERS = 3

# Attributions that are equal to this many decimal places are treated as ties.
_TIE_DECIMALS = 9

# One bit per split, combined with a row's class index, must fit in 64 bits.
_SPLIT_BATCH_SIZE = 32

# Maps each feature on a path to its cover fraction and a mask of the rows that follow the path.
_Path = dict[int, tuple[float, np.ndarray]]


def _leaf_paths(
    tree: np.ndarray, by_feature: np.ndarray | dict
) -> Iterator[tuple[float, _Path]]:
    """Yield each leaf's value and path, merging splits on the same feature into one entry."""
    cover = dict(zip(tree["node_no"].tolist(), tree["cover"].tolist()))
    paths: dict[int, _Path] = {1: {}}
    for node_no, feature, threshold, null_goes_left, value, _ in tree.tolist():
        path = paths.pop(node_no)
        if feature == LEAF:
            yield value, path
            continue
        left, right = 2 * node_no, 2 * node_no + 1
        left_mask = goes_left(by_feature[feature], threshold, null_goes_left)
        share, follows = path.get(feature, (1.0, True))
        for child, child_mask in ((left, left_mask), (right, ~left_mask)):
            child_share = cover[child] / (cover[left] + cover[right])
            paths[child] = {
                **path,
                feature: (share * child_share, follows & child_mask),
            }


def _product_shapley(
    shares: np.ndarray, follows: np.ndarray, quadrature: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the Shapley values of a product, with shape (features, cases).

    Each factor comes from ``shares`` if its feature is unknown and from ``follows`` if it is known.
    """
    points, weights = quadrature
    delta = follows - shares[:, None]
    factors = shares[:, None] + delta * ((points + 1) / 2)[:, None, None]
    leave_one_out = factors.prod(axis=1, keepdims=True) / factors
    return delta * np.einsum("p,pfc->fc", weights / 2, leave_one_out)


def _find_path_patterns(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a path's decision patterns, shaped (features, patterns), and each row's pattern index."""
    if len(follows) <= 8:
        bits = np.arange(len(follows), dtype=np.uint8)[:, None]
        pattern_indices = (follows.view(np.uint8) * (1 << bits)).sum(
            axis=0, dtype=np.uint8
        )
        return np.arange(1 << len(follows)) >> bits & 1, pattern_indices.astype(np.intp)
    bits = np.arange(len(follows))[:, None]
    bitmasks, pattern_indices = np.unique(
        (follows << bits).sum(axis=0), return_inverse=True
    )
    return bitmasks >> bits & 1, pattern_indices


def _group_equivalent_rows(
    tree: np.ndarray, by_feature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows that take the same branch at every split into equivalence classes.

    Return a representative row index for each class and the class index of each row.
    """
    splits = tree[~is_leaf(tree)].tolist()
    num_rows = by_feature.shape[1]
    classes = np.zeros(num_rows, np.intp)
    for split_batch in batched(splits, _SPLIT_BATCH_SIZE):
        decision_bits = np.zeros(num_rows, np.uint32)
        for _, feature, threshold, null_goes_left, *_ in split_batch:
            decision_bits += decision_bits
            decision_bits += goes_left(by_feature[feature], threshold, null_goes_left)
        keys = pa.array(classes << _SPLIT_BATCH_SIZE | decision_bits)
        classes = keys.dictionary_encode().indices.to_numpy().astype(np.intp)
    representatives = np.empty(classes.max(initial=-1) + 1, np.intp)
    representatives[classes] = np.arange(num_rows)
    return representatives, classes


def shapley_values(ensemble: Ensemble, matrix: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to each row's log-odds, in the same shape as ``matrix``."""
    by_feature = np.ascontiguousarray(matrix.T)
    result = np.zeros(by_feature.shape)
    depth = max(
        (int(tree["node_no"][-1]).bit_length() for tree in ensemble.trees), default=0
    )
    quadrature = np.polynomial.legendre.leggauss(max(depth // 2, 1))
    for tree in ensemble.trees:
        representatives, classes = _group_equivalent_rows(tree, by_feature)
        used_features = set(tree["feature"].tolist()) - {LEAF}
        sums = {feature: np.zeros(len(representatives)) for feature in used_features}
        for value, path in _leaf_paths(
            tree, {f: by_feature[f].take(representatives) for f in used_features}
        ):
            if not path:
                continue
            shares, follows = map(np.array, zip(*path.values()))
            # A path has few distinct decision patterns, so compute each once and look it up per row.
            patterns, pattern_indices = _find_path_patterns(follows)
            pattern_values = value * _product_shapley(shares, patterns, quadrature)
            for feature, contributions in zip(path, pattern_values):
                sums[feature] += contributions.take(pattern_indices, mode="clip")
        for feature, contributions in sums.items():
            result[feature] += contributions.take(classes, mode="clip")
    return result.T


def base_value(ensemble: Ensemble) -> float:
    """Return the expected log-odds when no feature is known."""
    empty_matrix = np.empty((len(ensemble.features), 0))
    return float(
        sum(
            value * np.prod([share for share, _ in path.values()])
            for tree in ensemble.trees
            for value, path in _leaf_paths(tree, empty_matrix)
        )
    )


def with_attributions(rows: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``attributions``, an array in the order of the ensemble's features."""
    predictors = {0: partial(shapley_values, ensemble)}
    return with_predictions(
        rows, "attributions", ensemble.features, predictors, "0", PREDICTION_BATCH_ROWS
    )


def attribution_rows(
    rows: DataFrame, ensemble: Ensemble, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode attributions into one row per input row and feature.

    An input row's attributions plus ``base_value`` sum to its margin.
    """
    features = ensemble.features
    exploded = with_attributions(rows, ensemble).selectExpr(
        *passthrough_cols,
        f"array({', '.join(features)}) AS feature_values",
        "posexplode_outer(attributions) AS (place, attribution)",
    )
    return exploded.selectExpr(
        *passthrough_cols,
        f"{array_of(features)}[place] AS feature",
        "feature_values[place] AS feature_value",
        "attribution",
        f"{literal(base_value(ensemble))} AS base_value",
    )


@dataclass(frozen=True)
class FeatureCatalog:
    """Display names and tie-break precedence for an ordered list of features."""

    wordings: Sequence[str]
    precedence: Sequence[int]

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> FeatureCatalog:
        """Build a catalog from a ``feature, feature_no, display_name`` table.

        A missing display name falls back to the feature name.
        """
        filtered = table.filter(col("feature").isin(*features))
        entries = {
            r.feature: r
            for r in collect_at_most(filtered, len(features), "the catalog")
        }
        display_names = {
            f: r.display_name for f, r in entries.items() if r.display_name is not None
        }
        order = sorted(
            features, key=lambda f: entries[f].feature_no if f in entries else np.inf
        )
        return cls(
            [display_names.get(f, f) for f in features],
            [order.index(f) for f in features],
        )


def with_drivers(
    attributions_df: DataFrame, catalog: FeatureCatalog, count: int = TOP_DRIVERS
) -> DataFrame:
    """Add ``drivers``, the features that increase risk the most, to rows with ``attributions``.

    Each driver is a struct of ``place`` (feature index), ``attribution`` and ``wording`` (display
    name). Drivers are ranked by signed attribution, so a low-risk entity may list features that
    actually reduce its risk.
    """
    entries = f"""transform(attributions, (attribution, place) -> struct(
        -{rounded_sort_key("attribution", _TIE_DECIMALS)} AS falling,
        {array_of(catalog.precedence)}[place] AS precedence, place, attribution))"""
    drivers = f"""transform(slice(sort_array({entries}), 1, {count}), top -> struct(
        top.place AS place, top.attribution AS attribution, _wordings[top.place] AS wording))"""
    with_display_names = attributions_df.withColumn(
        "_wordings", lit(list(catalog.wordings))
    )
    return with_sql_columns(with_display_names, drivers=drivers).drop("_wordings")


def compute_feature_importance(
    attributions_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    catalog: FeatureCatalog,
) -> DataFrame:
    """Compute the mean absolute attribution and ``drivers`` counts per group and feature."""
    exploded = attributions_df.selectExpr(
        *group_cols, "drivers.place AS named", "attributions"
    ).selectExpr(
        *group_cols, "named", "posexplode_outer(attributions) AS (place, attribution)"
    )
    metrics = {
        "members": "count(*)",
        "mean_abs_attribution": "avg(abs(attribution))",
        "first_driver_count": "count_if(named[0] = place)",
        "top_three_count": "count_if(array_contains(named, place))",
    }
    display_name = lit(list(catalog.wordings))[col("place")].alias("driver")
    summary = exploded.groupBy(*group_cols, "place").agg(*columns(**metrics))
    return summary.select(
        *group_cols,
        *columns(feature=f"{array_of(features)}[place]"),
        display_name,
        *metrics,
    )

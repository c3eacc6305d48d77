"""Check scoring and explanations of a supplied ensemble against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest

from panelrisk.models import explanation, trees
from panelrisk.plans.features import FEATURES
from tests import brute_force
from tests.odd_tables import random_trees
from tests.support import (
    make_df,
    make_input_df,
    run_queries,
    run_named_statement,
    stored,
)

FEATURE_NAMES = list("abcdefghijk")
KEYS = ["unitid", "as_of_year"]


def make_left_deep_tree(features: list[str]) -> list[dict]:
    """Build the nodes of a tree whose leftmost path splits on each feature in order."""
    defaults = {
        "tree_no": 99,
        "threshold": 0.6,
        "null_goes_left": True,
        "leaf_value": 0.0,
    }
    depth = len(features)
    splits = [
        {
            "node_no": 1 << level,
            "is_leaf": False,
            "feature": name,
            "cover": depth - level + 1,
        }
        for level, name in enumerate(features)
    ]
    leaf_ids = [1 << depth, *((2 << level) + 1 for level in range(depth))]
    leaves = [
        {"node_no": n, "is_leaf": True, "leaf_value": n % 7, "cover": 1}
        for n in leaf_ids
    ]
    return [defaults | node for node in splits + leaves]


def test_attributions_match_shapley_values_with_deep_paths_and_repeated_features(spark):
    rng = Random(5)
    nodes = random_trees(
        rng, FEATURE_NAMES[:4], trees=5, depth=6
    ) + make_left_deep_tree(FEATURE_NAMES[:10] + ["a"])
    ensemble = trees.from_nodes(
        make_input_df(spark, "model_nodes", nodes), FEATURE_NAMES
    )
    choices = [None, 0.6, *(rng.uniform(-1, 1) for _ in range(6))]
    records = [(n, *rng.choices(choices, k=len(FEATURE_NAMES))) for n in range(12)]
    records.append((12, *[None] * len(FEATURE_NAMES)))
    df = make_df(
        spark,
        ", ".join(["id int", *(f"{name} double" for name in FEATURE_NAMES)]),
        records,
    )

    reference = brute_force.ReferenceEnsemble(nodes)
    assert explanation.base_value(ensemble) == pytest.approx(reference.base_value())
    for row in explanation.with_attributions(
        trees.with_scores(df, ensemble), ensemble
    ).collect():
        shapley = reference.shapley(row)
        assert row.attributions == pytest.approx(
            [shapley[name] for name in FEATURE_NAMES], abs=1e-12
        )
        assert row.attributions[-1] == 0
        assert row.margin == pytest.approx(reference.margin(row))


def test_ensemble_round_trips_through_node_table(spark):
    nodes = random_trees(Random(1), FEATURE_NAMES, trees=4, depth=3)
    ensemble = trees.from_nodes(
        make_input_df(spark, "model_nodes", nodes), FEATURE_NAMES
    )
    restored = trees.from_nodes(trees.to_nodes(spark, ensemble), FEATURE_NAMES)
    assert [tree.tolist() for tree in restored.trees] == [
        tree.tolist() for tree in ensemble.trees
    ]


def test_rejects_missing_features_and_nodes(spark):
    nodes = make_left_deep_tree(["a", "b"])
    with pytest.raises(ValueError, match=r"lacks: \['b'\]"):
        trees.from_nodes(make_input_df(spark, "model_nodes", nodes), ["a"])
    with pytest.raises(ValueError, match="lacks its node 5"):
        trees.from_nodes(make_input_df(spark, "model_nodes", nodes[:-1]), FEATURE_NAMES)
    ensemble = trees.from_nodes(make_input_df(spark, "model_nodes", nodes), ["a", "b"])
    with pytest.raises(ValueError, match=r"needs: \['b'\]"):
        trees.with_scores(make_df(spark, "a double", []), ensemble)


QUERIES = ["tree_attributions", "top_risk_drivers", "driver_summary"]


@pytest.fixture(scope="module")
def results(spark, odd_data):
    return {
        name: future.result().to_pandas()
        for name, future in run_queries(spark, odd_data, QUERIES).items()
    }


@pytest.fixture(scope="module")
def expected(odd_data):
    """Return reference attributions for cohorts from 2019 on, with display names and driver ranks."""
    model = brute_force.ReferenceEnsemble(
        stored("model_nodes", odd_data).to_dict("records")
    )
    feature_rows = (
        run_named_statement("feature_matrices", odd_data)
        .query("as_of_year >= 2019")
        .to_dict("records")
    )
    attributions = pd.DataFrame(
        {
            **{key: row[key] for key in KEYS},
            "feature": name,
            "attribution": shapley[name],
        }
        for row in feature_rows
        for shapley in [model.shapley(row)]
        for name in FEATURES
    ).merge(stored("feature_catalog", odd_data))
    attributions = attributions.assign(
        falling=-attributions.attribution.round(9)
    ).sort_values(["falling", "feature_no"])
    return attributions.assign(
        base_value=model.base_value(),
        driver=attributions.display_name.fillna(attributions.feature),
        driver_no=attributions.groupby(KEYS).cumcount() + 1,
    )


def assert_frames_match(
    actual_df: pd.DataFrame, expected_df: pd.DataFrame, keys: list[str]
) -> None:
    frames = (
        df[actual_df.columns].set_index(keys).sort_index()
        for df in (actual_df, expected_df)
    )
    pd.testing.assert_frame_equal(
        *frames, check_dtype=False, check_index_type=False, atol=1e-12
    )


def test_tree_attributions_match_reference(results, expected):
    assert_frames_match(results["tree_attributions"], expected, [*KEYS, "feature"])


def test_top_drivers_are_ranked_by_signed_attribution_then_catalog_order(
    results, expected
):
    assert_frames_match(
        results["top_risk_drivers"],
        expected.query("driver_no <= 3"),
        [*KEYS, "driver_no"],
    )


def test_driver_ties_are_broken_by_catalog_order(spark):
    df = spark.range(1).selectExpr(
        "array(-0.2D, 0.5D, -0.1D, -0.1D - 1e-13) AS attributions"
    )
    catalog = explanation.FeatureCatalog(list("wxyz"), precedence=[0, 3, 2, 1])
    drivers = explanation.with_drivers(df, catalog).first().drivers
    assert [driver.wording for driver in drivers] == ["x", "z", "y"]


def test_driver_summary_matches_reference(results, expected):
    summary = expected.groupby(["as_of_year", "feature", "driver"], as_index=False).agg(
        members=("unitid", "size"),
        mean_abs_attribution=("attribution", lambda values: values.abs().mean()),
        first_driver_count=("driver_no", lambda ranks: (ranks == 1).sum()),
        top_three_count=("driver_no", lambda ranks: (ranks <= 3).sum()),
    )
    assert_frames_match(results["driver_summary"], summary, ["as_of_year", "feature"])


def test_deep_path_shapley_values_are_computed_once_per_split_pattern(monkeypatch):
    nodes = sorted(make_left_deep_tree(FEATURE_NAMES), key=lambda node: node["node_no"])
    for node in nodes:
        node["feature"] = (
            trees.LEAF if node["is_leaf"] else FEATURE_NAMES.index(node["feature"])
        )
    tree = np.array(
        [tuple(node[name] for name in trees.NODE_DTYPE.names) for node in nodes],
        trees.NODE_DTYPE,
    )
    ensemble = trees.Ensemble(FEATURE_NAMES, [tree])
    samples = np.random.default_rng(0).random((5, len(FEATURE_NAMES)))
    expected = np.tile(explanation.shapley_values(ensemble, samples), (200, 1))
    original = explanation._product_shapley
    pattern_counts = []
    monkeypatch.setattr(
        explanation,
        "_product_shapley",
        lambda fractions, patterns, points: pattern_counts.append(patterns.shape[1])
        or original(fractions, patterns, points),
    )
    actual = explanation.shapley_values(ensemble, np.tile(samples, (200, 1)))
    np.testing.assert_array_equal(actual, expected)
    assert max(pattern_counts) == 256

from __future__ import annotations

import numpy as np
import pytest

from panelrisk.models.calibration import fit_calibration
from panelrisk.queries import ratings
from tests import brute_force
from tests.support import make_df, collect_sorted, run_named_statement


@pytest.mark.parametrize(
    ("cases", "risk"), [([], None), ([(0.3, True), (0.3, False)], 0.5)]
)
def test_calibration_handles_empty_input_and_single_score(spark, cases, risk):
    calibration = fit_calibration(
        make_df(spark, "score double, outcome boolean", cases)
    )
    scores_df = make_df(spark, "raw double", [(0.1,), (0.9,)])
    assert collect_sorted(calibration.apply(scores_df, "raw", "risk")) == [
        (0.1, risk),
        (0.9, risk),
    ]


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_distributed_fit_matches_reference_isotonic_regression(
    spark, many_tasks, request, data
):
    data_dir = request.getfixturevalue(data)
    cases = run_named_statement("rated_cases", data_dir)
    distinct_scores, fitted_values = brute_force.isotonic(cases.score, cases.outcome)

    actual = ratings.calibration_map(spark, data_dir).toPandas().sort_values("score")
    np.testing.assert_array_equal(actual.score, distinct_scores)
    np.testing.assert_allclose(actual.calibrated, fitted_values, atol=1e-12)
    assert (actual.n.sum(), actual.positives.sum()) == (len(cases), cases.outcome.sum())

    ratings_df = ratings.calibrated_ratings(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        ratings_df.calibrated,
        np.interp(ratings_df.score, distinct_scores, fitted_values),
        atol=1e-9,
    )
    assert ratings_df.in_training.sum() == len(cases)
    assert ratings_df.score.dropna().between(0, 1).all()

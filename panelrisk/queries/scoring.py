"""Queries that compute and explain scores using the supplied pretrained tree ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.sql import array_of
from panelrisk.models import explanation, trees
from panelrisk.models.explanation import FeatureCatalog
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.metrics import ranking_metrics
from panelrisk.plans.features import FEATURES
from panelrisk.plans.study import LABEL, MATRIX_KEYS, STUDY
from panelrisk.queries.inputs import Inputs


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the log-odds and probability of closure for every cohort member."""
    inputs = Inputs(spark, data_dir)
    scored = trees.with_scores(
        inputs.matrix(STUDY.cohort_years), inputs.supplied_model()
    )
    return scored.select(*MATRIX_KEYS, "margin", "raw_score")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Shapley value for every member of the two watchlist cohorts."""
    inputs = Inputs(spark, data_dir)
    watchlist_matrix = inputs.matrix(STUDY.watchlist_years)
    attributions = explanation.attribution_rows(
        watchlist_matrix, inputs.supplied_model(), MATRIX_KEYS
    )
    return attributions.drop("feature_value")


def _with_drivers(inputs: Inputs, catalog: FeatureCatalog) -> DataFrame:
    watchlist_matrix = inputs.matrix(STUDY.watchlist_years)
    attributions = explanation.with_attributions(
        watchlist_matrix, inputs.supplied_model()
    )
    return explanation.with_drivers(attributions, catalog)


def top_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist institution's top three risk-increasing features with descriptions."""
    inputs = Inputs(spark, data_dir)
    return (
        _with_drivers(inputs, inputs.catalog())
        .selectExpr(*MATRIX_KEYS, "posexplode_outer(drivers) AS (position, top)")
        .selectExpr(
            *MATRIX_KEYS,
            "position + 1 AS driver_no",
            f"{array_of(FEATURES)}[top.place] AS feature",
            "top.wording AS driver",
            "top.attribution",
        )
    )


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's importance per cohort and how often it is a top risk driver."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    return explanation.compute_feature_importance(
        _with_drivers(inputs, catalog), [AS_OF], FEATURES, catalog
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied model with the external ratings on the same institutions and labels."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.usable_ratings().selectExpr(*MATRIX_KEYS, "score AS rating")
    rated_matrix = inputs.matrix(STUDY.training_years).join(ratings, list(MATRIX_KEYS))
    cases = trees.with_scores(rated_matrix, inputs.supplied_model()).selectExpr(
        AS_OF,
        f"{LABEL} = 1 AS outcome",
        "stack(2, 'stored_model', margin, 'outside_rater', rating) AS (scorer, score)",
    )
    return ranking_metrics(cases, [AS_OF, "scorer"])

"""Model monitoring queries: feature drift, out-of-time calibration and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.scores import RISK_BANDS
from panelrisk.jobs import rolling
from panelrisk.models.calibration import fit_calibration
from panelrisk.operators import backtests
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.drift import distribution_shift
from panelrisk.plans import labels
from panelrisk.plans.features import FEATURES
from panelrisk.plans.study import STUDY
from panelrisk.queries.inputs import Inputs
from panelrisk.sources.workspace import Workspace


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training cohorts and the latest cohort."""
    feature_matrix = Inputs(spark, data_dir).matrix(STUDY.cohort_years)
    return distribution_shift(feature_matrix, FEATURES, f"{AS_OF} = {STUDY.last_year}")


def calibration_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate on the outcomes known in 2019 and compare later predictions with their outcomes."""
    cases = Inputs(spark, data_dir).rated_cases()
    calibration = fit_calibration(
        cases.filter(f"{AS_OF} <= {STUDY.backtest_year - STUDY.horizon}")
    )
    predictions = calibration.apply(
        cases.filter(f"{AS_OF} >= {STUDY.backtest_year}"), "score", "risk"
    )
    return backtests.reliability(
        predictions.selectExpr(AS_OF, "risk AS score", "outcome"), [AS_OF]
    )


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the years from the first high-risk external rating to each observed exit."""
    inputs = Inputs(spark, data_dir)
    exits = labels.get_in_scope_exits(inputs.history()).filter(
        f"exit_year <= {STUDY.last_year}"
    )
    return backtests.lead_times(
        exits, inputs.usable_ratings(), "unitid", RISK_BANDS["medium"]
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each cohort from 2018 to 2022 with a model trained only on data known in that year."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.model_ready(), inputs.enrollment(), inputs.editions()
    return rolling.backtest(*tables, Workspace(spark, out_dir))

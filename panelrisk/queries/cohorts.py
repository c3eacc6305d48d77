"""Queries on scope, exits, cohorts and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs import panels
from panelrisk.jobs.concurrency import side_by_side
from panelrisk.plans import audits, customers, features, labels
from panelrisk.plans.study import LABEL, MATRIX_KEYS, STUDY
from panelrisk.queries.inputs import Inputs
from panelrisk.sources.workspace import Workspace


def excluded_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filers that are out of scope because they are registered as public or for-profit."""
    inputs = Inputs(spark, data_dir)
    return audits.find_excluded_filers(inputs.filings(), inputs.register())


def exit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit year and its source for each in-scope institution."""
    return labels.get_in_scope_exits(Inputs(spark, data_dir).history()).select(
        *labels.EXIT_COLUMNS
    )


def silent_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filers missing from the current register, with their name and last known size."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unlisted_filers(
        inputs.filings(),
        inputs.enrollment(),
        inputs.register(),
        inputs.prior_register(),
    )


def at_risk_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return institutions open in each as-of year and whether they closed within the horizon."""
    members = Inputs(spark, data_dir).members(STUDY.cohort_years)
    return members.select(*MATRIX_KEYS, "exit_year", LABEL)


def horizon_label_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort size and exit rate for every as-of year and horizon covered by the data."""
    inputs = Inputs(spark, data_dir)
    return audits.build_horizon_grid(inputs.filings(), inputs.register())


def finance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 28 lookback finance features for every cohort member."""
    inputs = Inputs(spark, data_dir)
    years = STUDY.cohort_years
    members = inputs.members(years).select(*MATRIX_KEYS)
    return features.join_member_features(
        members, features.build_finance_features(inputs.model_ready(), years)
    )


def enrollment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lookback enrollment features for every cohort member."""
    inputs = Inputs(spark, data_dir)
    years = STUDY.cohort_years
    members = inputs.members(years).select(*MATRIX_KEYS)
    return features.join_member_features(
        members, features.build_enrollment_features(inputs.enrollment(), years)
    )


def enrollment_trends_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing three-year enrollment trend for every institution and year."""
    return features.compute_enrollment_trends(Inputs(spark, data_dir).enrollment())


def _store_panels(inputs: Inputs, out_dir: str | None) -> Workspace:
    workspace = Workspace(inputs.spark, out_dir)
    side_by_side(
        inputs.spark,
        lambda: panels.write_enrollment_panel(inputs.headcounts(), workspace),
        lambda: panels.write_model_ready_panel(inputs.filings(), workspace),
    )
    panels.write_labeled_panel(inputs.register(), workspace)
    return workspace


def training_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panels, then the 37 features and the label for the training cohorts."""
    return panels.write_training_matrix(_store_panels(Inputs(spark, data_dir), out_dir))


def inference_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panels, then the 37 features for the latest cohort."""
    return panels.write_inference_matrix(
        _store_panels(Inputs(spark, data_dir), out_dir)
    )


def customer_decline_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 customers with the steepest spend decline as of 1998, with churn labels."""
    inputs = Inputs(spark, data_dir)
    return customers.find_steepest_declines(
        inputs.table("orders"), inputs.table("customer")
    )

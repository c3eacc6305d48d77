"""Queries that profile the data and audit the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import profile
from panelrisk.plans import audits, coverage, editions, labels
from panelrisk.plans.finance import DERIVED_MEASURES
from panelrisk.plans.study import STUDY
from panelrisk.queries.inputs import Inputs
from panelrisk.storage import materialize


def finance_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each finance amount is numeric, blank or invalid per year."""
    return coverage.finance_by_year(Inputs(spark, data_dir).filings())


def enrollment_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw enrollment records and the resulting panel rows and headcounts per year."""
    return coverage.enrollment_by_year(Inputs(spark, data_dir).headcounts())


def panel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by year, by filing completeness and by closure status."""
    inputs = Inputs(spark, data_dir)
    panels = inputs.filings(), inputs.enrollment(), inputs.model_ready()
    return audits.value_counts(*panels, inputs.register())


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pipeline stage's row count, institution count and year range for reconciliation."""
    inputs = Inputs(spark, data_dir)
    panels = (
        inputs.filings(),
        inputs.enrollment(),
        inputs.model_ready(),
        inputs.labeled(),
    )
    matrices = inputs.matrix(STUDY.training_years), inputs.matrix([STUDY.last_year])
    return audits.build_stage_summary(*panels, *matrices)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the six derived measures."""
    measures = materialize(
        Inputs(spark, data_dir).model_ready().select(*DERIVED_MEASURES)
    )
    return profile.describe(measures, DERIVED_MEASURES)


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the six derived measures in one pass, within 1% rank error."""
    model_ready = Inputs(spark, data_dir).model_ready()
    return profile.approximate_quartiles(model_ready, DERIVED_MEASURES, rank_error=0.01)


def approx_institution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct institution counts per survey, by year and across all years."""
    inputs = Inputs(spark, data_dir)
    finance_counts = coverage.estimate_distinct_institutions(
        inputs.filings(), "finance"
    )
    return finance_counts.union(
        coverage.estimate_distinct_institutions(inputs.headcounts(), "enrollment")
    )


def institution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per filer with its listed and closed flags, years filed and last year."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_filers(inputs.filings(), inputs.register())


def exits_by_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed institutions by last filing year."""
    return audits.count_closures_by_last_year(Inputs(spark, data_dir).history())


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, positive count and positive rate per training cohort and overall."""
    return audits.compute_cohort_sizes(
        Inputs(spark, data_dir).members(STUDY.training_years)
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of counts summarizing the label sources."""
    inputs = Inputs(spark, data_dir)
    return audits.count_label_sources(
        inputs.filings(), inputs.register(), inputs.prior_register()
    )


def exit_dating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exit years used for labeling with those in the yearly register editions."""
    inputs = Inputs(spark, data_dir)
    return editions.compare_exit_years(
        labels.get_in_scope_exits(inputs.history()), inputs.editions()
    )


def scope_filter_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positives lost by requiring a nonprofit code instead of excluding other codes."""
    return audits.compute_nonprofit_filter_impact(
        Inputs(spark, data_dir).members(STUDY.training_years)
    )

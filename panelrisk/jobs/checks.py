"""Data quality reports for manually reviewing the stored outputs of a run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from panelrisk.jobs import panels
from panelrisk.jobs.concurrency import side_by_side
from panelrisk.operators import profile
from panelrisk.operators.reshape import POOLED
from panelrisk.plans import audits, labels
from panelrisk.plans.finance import DERIVED_MEASURES
from panelrisk.plans.study import STUDY, Study
from panelrisk.sources.tables import create_small_table
from panelrisk.sources.workspace import Workspace

# The key columns that uniquely identify a row in each report.
REPORT_KEYS = {
    "stage_shapes": ("stage",),
    "panel_value_counts": ("field", "field_value"),
    "describe_measures": ("measure",),
    "exits_by_last_year": ("last_year",),
    "label_audit": (),
    "cohort_summary": ("cohort",),
}


def write_checks(
    workspace: Workspace,
    register: DataFrame,
    prior_register: DataFrame,
    study: Study = STUDY,
) -> None:
    """Write data quality reports for the stored panels and matrices, overwriting existing ones."""
    filings, enrollment, model_ready, labeled, *matrices = map(
        workspace.read, panels.TABLES
    )
    reports = {
        "stage_shapes": audits.build_stage_summary(
            filings, enrollment, model_ready, labeled, *matrices
        ),
        "panel_value_counts": audits.value_counts(
            filings, enrollment, model_ready, register
        ),
        "describe_measures": profile.describe(model_ready, DERIVED_MEASURES),
        "exits_by_last_year": audits.count_closures_by_last_year(
            labels.build_history_from_labeled(labeled, ())
        ),
        "label_audit": audits.count_label_sources(
            model_ready, register, prior_register
        ),
        "cohort_summary": audits.compute_cohort_sizes(matrices[0], study),
    }
    side_by_side(
        workspace.spark,
        *(partial(workspace.report, *entry) for entry in reports.items()),
    )


def read_checks(workspace: Workspace) -> DataFrame:
    """Read all data quality reports in long format, with one metric per row."""
    metrics = (
        (report, "=".join(str(record[key]) for key in keys) or POOLED, metric, value)
        for report, keys in REPORT_KEYS.items()
        for record in workspace.read_report(report)
        for metric, value in record.items()
        if metric not in keys
    )
    schema = {
        "report": "string",
        "item": "string",
        "figure": "string",
        "figure_value": "double",
    }
    return create_small_table(workspace.spark, schema, metrics)

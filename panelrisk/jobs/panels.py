"""The five ETL steps that transform raw returns into feature matrices.

Each step overwrites its previous output and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.sql import columns
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.ordering import sort_for_write
from panelrisk.plans import (
    audits,
    coverage,
    directory,
    enrollment,
    features,
    finance,
    labels,
)
from panelrisk.plans.study import LABEL, STUDY, Study
from panelrisk.sources.raw_files import RawFolder
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import materialize

FINANCE_PANEL = "finance_panel"
ENROLLMENT_PANEL = "enrollment_panel"
MODEL_READY_PANEL = "model_ready_panel"
LABELED_PANEL = "labeled_panel"
TRAINING_MATRIX = "training_matrix"
INFERENCE_MATRIX = "inference_matrix"
TABLES = (
    FINANCE_PANEL,
    ENROLLMENT_PANEL,
    MODEL_READY_PANEL,
    LABELED_PANEL,
    TRAINING_MATRIX,
    INFERENCE_MATRIX,
)
REGISTER_HISTORY = "register_history"

PANEL_ORDER = ("unitid", "survey_year", "line_id")


def ingest_finance_files(raw: RawFolder, workspace: Workspace) -> DataFrame:
    """Union the yearly finance files into one typed panel. Fails if a listed file is missing."""
    filings = raw.only("finance").read(finance.FILE_SCHEMA)
    value_columns = [name for name in filings.columns if name not in finance.LINE_KEYS]
    panel = workspace.write(
        FINANCE_PANEL, filings.select(*finance.LINE_KEYS, *value_columns)
    )
    workspace.report(FINANCE_PANEL, coverage.count_populated_amount_columns(panel))
    return panel


def ingest_enrollment_files(raw: RawFolder, workspace: Workspace) -> DataFrame:
    """Pivot the yearly enrollment files into one panel. Fails if a file or a column is missing."""
    schema = enrollment.FILE_SCHEMA
    return write_enrollment_panel(
        raw.only("enrollment").read(schema, required=schema), workspace
    )


def write_enrollment_panel(headcounts: DataFrame, workspace: Workspace) -> DataFrame:
    """Pivot headcount records into one row per institution and year, and write the panel."""
    panel = workspace.write(ENROLLMENT_PANEL, enrollment.build_wide_panel(headcounts))
    workspace.report(ENROLLMENT_PANEL, coverage.count_non_null_headcounts(panel))
    return panel


def write_model_ready_panel(filings: DataFrame, workspace: Workspace) -> DataFrame:
    """Reconcile raw or typed filings and write them sorted by institution and year."""
    # Sort before parsing so that sampling the sort keys does not also parse every amount.
    sorted_filings = sort_for_write(finance.drop_null_unitids(filings), PANEL_ORDER)
    panel = workspace.write(
        MODEL_READY_PANEL, finance.model_ready(finance.parse_amounts(sorted_filings))
    )
    count_exprs = columns(
        panel_rows="count(unitid)", dropped_null_keys="count_if(unitid IS NULL)"
    )
    workspace.report(MODEL_READY_PANEL, filings.agg(*count_exprs))
    return panel


def write_labeled_panel(register: DataFrame, workspace: Workspace) -> DataFrame:
    """Join register attributes and closure status to the model-ready panel and write the result."""
    labeled = directory.label_filings(workspace.read(MODEL_READY_PANEL), register)
    panel = workspace.write(LABELED_PANEL, labeled)
    count_exprs = columns(
        panel_rows="count(*)",
        matched_rows="count_if(in_hd2024)",
        closed_rows="count_if(closed_by_2024)",
    )
    workspace.report(LABELED_PANEL, panel.agg(*count_exprs))
    return panel


def write_training_matrix(
    workspace: Workspace, study: Study = STUDY, source: Workspace | None = None
) -> DataFrame:
    """Write the labeled cohorts' features, using panels in ``source`` (default: ``workspace``)."""
    years = study.training_years
    source = source or workspace
    labeled = source.read(LABELED_PANEL)
    history = materialize(labels.build_history_from_labeled(labeled, years))
    matrix = workspace.write(
        TRAINING_MATRIX, _build_feature_matrix(source, labeled, history, years, study)
    )
    count_exprs = columns(
        institutions="count(*)", excluded=f"count_if({directory.IS_EXCLUDED})"
    )
    workspace.report("scope", history.agg(*count_exprs))
    workspace.report(TRAINING_MATRIX, audits.compute_cohort_sizes(matrix, study))
    return matrix


def write_inference_matrix(
    workspace: Workspace, study: Study = STUDY, source: Workspace | None = None
) -> DataFrame:
    """Write the latest year's features in the training matrix's column order, without the label."""
    years = [study.last_year]
    source = source or workspace
    labeled = source.read(LABELED_PANEL)
    history = labels.build_history_from_labeled(labeled, years)
    matrix = _build_feature_matrix(source, labeled, history, years, study)
    return workspace.write(INFERENCE_MATRIX, matrix.drop(LABEL))


def _build_feature_matrix(
    workspace: Workspace,
    labeled: DataFrame,
    history: DataFrame,
    years: Sequence[int],
    study: Study,
) -> DataFrame:
    members = labels.build_cohort_members(history, study)
    in_scope = labeled.filter(f"NOT {directory.IS_EXCLUDED}")
    return features.build_feature_matrix(
        members, in_scope, workspace.read(ENROLLMENT_PANEL), years
    )


def read_register(raw: RawFolder, year: int) -> DataFrame:
    """Read the given year's register from its raw file."""
    return directory.build_register(
        raw.only("directory", year).read(directory.FILE_SCHEMA)
    )


def read_matrices(workspace: Workspace) -> DataFrame:
    """Union the stored training and inference matrices. Inference rows have a null label."""
    training = workspace.read(TRAINING_MATRIX)
    inference = workspace.read(INFERENCE_MATRIX)
    return training.unionByName(inference, allowMissingColumns=True)


def export_table(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Export a panel or matrix to ``<name>_csv``, sorted by institution and year, and reload it."""
    sort_keys = [key for key in (*PANEL_ORDER, AS_OF) if key in df.columns]
    workspace.export(f"{name}_csv", df, sort_keys)
    return workspace.read_export(f"{name}_csv", df.schema)

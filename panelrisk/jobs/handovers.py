"""Jobs that run the feature or watchlist step on the current contents of CSV files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelrisk.jobs import panels, publishing
from panelrisk.jobs.panels import (
    ENROLLMENT_PANEL,
    INFERENCE_MATRIX,
    LABELED_PANEL,
    TRAINING_MATRIX,
)
from panelrisk.models.boosting import BoostingSettings
from panelrisk.models.explanation import FeatureCatalog
from panelrisk.operators.cohorts import AS_OF
from panelrisk.plans import directory
from panelrisk.plans.features import ENROLLMENT_LOOKBACK, FINANCE_LOOKBACK
from panelrisk.plans.study import LABEL, STUDY, Study
from panelrisk.plans.watchlists import ANALYST_CONTEXT
from panelrisk.plans.wording import catalog_of
from panelrisk.sources.stage_files import StageFile
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import Location

_YEARLY_KEY_TYPES = {"unitid": "bigint", "survey_year": "int"}
_MATRIX_KEY_TYPES = {"unitid": "bigint", AS_OF: "int"}
_REQUIRED_COLUMNS = {
    LABELED_PANEL: {
        **_YEARLY_KEY_TYPES,
        **dict.fromkeys(
            (*FINANCE_LOOKBACK.last, *FINANCE_LOOKBACK.mean, *FINANCE_LOOKBACK.trend),
            "double",
        ),
        "line_id": "bigint",
        "control": "int",
        "sector": "int",
        "closed_by_2024": "boolean",
        "closed_date": "date",
        "in_hd2024": "boolean",
    },
    ENROLLMENT_PANEL: {
        **_YEARLY_KEY_TYPES,
        **dict.fromkeys(ENROLLMENT_LOOKBACK.last, "double"),
    },
}


def matrices_from_csv(csv_dir: str, workspace: Workspace, study: Study = STUDY) -> None:
    """Build, write and export both matrices from the labeled and enrollment panel CSV files."""
    folder = Location(workspace.spark, csv_dir)
    staging = Workspace(workspace.spark)
    for name, schema in _REQUIRED_COLUMNS.items():
        staging.write(name, StageFile(folder, name).read(schema))
    training = panels.write_training_matrix(workspace, study, staging)
    panels.export_table(workspace, TRAINING_MATRIX, training)
    inference = panels.write_inference_matrix(workspace, study, staging)
    panels.export_table(workspace, INFERENCE_MATRIX, inference)


def watchlists_from_csv(
    csv_dir: str,
    workspace: Workspace,
    catalog: Callable[[Sequence[str]], FeatureCatalog] = catalog_of,
    study: Study = STUDY,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Load the matrices from CSV, train a model and publish both watchlists.

    Institution names come from the labeled panel. Every column in the training file except the keys
    and the label is treated as a feature.
    """
    folder = Location(workspace.spark, csv_dir)
    training_file, inference_file, labeled_file = (
        StageFile(folder, name)
        for name in (TRAINING_MATRIX, INFERENCE_MATRIX, LABELED_PANEL)
    )
    features = [
        name
        for name in training_file.columns
        if name not in (*_MATRIX_KEY_TYPES, LABEL)
    ]
    schema = _MATRIX_KEY_TYPES | dict.fromkeys(
        (*features, *ANALYST_CONTEXT.values()), "double"
    )
    matrices = {
        TRAINING_MATRIX: training_file.read(schema | {LABEL: "int"}),
        INFERENCE_MATRIX: inference_file.read(schema),
    }
    names = directory.get_latest_names(
        labeled_file.read(_YEARLY_KEY_TYPES | {"instnm": "string", "stabbr": "string"})
    )
    for name, matrix in matrices.items():
        workspace.write(name, matrix)
    return publishing.publish_trained_watchlists(
        workspace, names, catalog(features), study=study, settings=settings
    )

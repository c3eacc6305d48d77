"""Resumable end-to-end pipeline that builds both watchlists from raw CSV files.

Each completed step writes a receipt: a completion marker with fingerprints of its inputs and
outputs. A step counts as finished only while those still match, so partial output, a modified raw
file, a rerun of an upstream step or changed settings all cause it to run again.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelrisk.jobs import checks, panels, publishing
from panelrisk.jobs.panels import (
    ENROLLMENT_PANEL,
    FINANCE_PANEL,
    INFERENCE_MATRIX,
    LABELED_PANEL,
    MODEL_READY_PANEL,
    TRAINING_MATRIX,
)
from panelrisk.jobs.publishing import (
    BACKTEST,
    CALIBRATION,
    ENTRIES,
    FORWARD,
    MODEL_NODES,
)
from panelrisk.models.boosting import BoostingSettings
from panelrisk.models.explanation import FeatureCatalog
from panelrisk.plans.study import STUDY, Study
from panelrisk.plans.wording import DEFAULT_CATALOG
from panelrisk.sources.raw_files import RawFolder, read_file_list
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import Location

log = logging.getLogger(__name__)

DATA_STEPS = ("finance", "enrollment", "model_ready", "labeled", "matrices")
ALL_STEPS = (*DATA_STEPS, "checks", "watchlists")


@dataclass(frozen=True)
class Step:
    """A pipeline step and the raw files, stored tables and settings that its outputs depend on."""

    name: str
    action: Callable[[], object]
    writes: Sequence[str]
    reads: Sequence[str] = ()
    files: RawFolder | None = None
    settings: object = None

    def receipt(self, workspace: Workspace) -> str:
        """Serialize the step's settings and current input and output fingerprints as JSON."""
        locations = {
            name: workspace.location(name) for name in (*self.reads, *self.writes)
        }
        if self.files:
            locations |= dict(zip(map(repr, self.files.files), self.files.locations()))
        fingerprints = {
            name: location.fingerprint() for name, location in locations.items()
        }
        return json.dumps(
            {"settings": repr(self.settings), "fingerprints": fingerprints}
        )

    def is_finished(self, workspace: Workspace) -> bool:
        receipt_file = workspace.location(f"_receipts/{self.name}.json")
        return receipt_file.exists() and receipt_file.first_line() == self.receipt(
            workspace
        )

    def run(self, workspace: Workspace) -> None:
        log.info("running step %s", self.name)
        self.action()
        workspace.location(f"_receipts/{self.name}.json").write_line(
            self.receipt(workspace)
        )


def _build_steps(
    raw: RawFolder,
    workspace: Workspace,
    catalog: FeatureCatalog,
    study: Study,
    boosting: BoostingSettings,
) -> list[Step]:
    def read_register(year: int = study.last_year):
        return panels.read_register(raw, year)

    def write_matrices():
        panels.write_training_matrix(workspace, study)
        panels.write_inference_matrix(workspace, study)

    def publish_watchlists():
        publishing.publish_trained_watchlists(
            workspace, read_register(), catalog, study=study, settings=boosting
        )

    register_file = raw.only("directory", study.last_year)
    return [
        Step(
            "finance",
            lambda: panels.ingest_finance_files(raw, workspace),
            files=raw.only("finance"),
            writes=[FINANCE_PANEL],
        ),
        Step(
            "enrollment",
            lambda: panels.ingest_enrollment_files(raw, workspace),
            files=raw.only("enrollment"),
            writes=[ENROLLMENT_PANEL],
        ),
        Step(
            "model_ready",
            lambda: panels.write_model_ready_panel(
                workspace.read(FINANCE_PANEL), workspace
            ),
            reads=[FINANCE_PANEL],
            writes=[MODEL_READY_PANEL],
        ),
        Step(
            "labeled",
            lambda: panels.write_labeled_panel(read_register(), workspace),
            files=register_file,
            reads=[MODEL_READY_PANEL],
            writes=[LABELED_PANEL],
        ),
        Step(
            "matrices",
            write_matrices,
            reads=[LABELED_PANEL, ENROLLMENT_PANEL],
            writes=[TRAINING_MATRIX, INFERENCE_MATRIX],
            settings=study,
        ),
        Step(
            "checks",
            lambda: checks.write_checks(
                workspace, read_register(), read_register(study.first_year), study
            ),
            files=raw.only("directory"),
            reads=panels.TABLES,
            writes=[f"reports/{name}.json" for name in checks.REPORT_KEYS],
            settings=study,
        ),
        Step(
            "watchlists",
            publish_watchlists,
            files=register_file,
            reads=[TRAINING_MATRIX, INFERENCE_MATRIX],
            writes=[MODEL_NODES, CALIBRATION, ENTRIES, BACKTEST, FORWARD],
            settings=(study, boosting, catalog),
        ),
    ]


def run(
    raw: RawFolder,
    workspace: Workspace,
    steps: Sequence[str] = ALL_STEPS,
    catalog: FeatureCatalog = DEFAULT_CATALOG,
    study: Study = STUDY,
    boosting: BoostingSettings = BoostingSettings(),
) -> list[str]:
    """Run the selected steps in pipeline order and return the names of those executed.

    Finished steps are skipped when resuming. If all selected steps are already finished, they are
    rerun and their outputs overwritten. A step can run on its own using stored upstream outputs.
    """
    unknown_steps = sorted(set(steps) - set(ALL_STEPS))
    if unknown_steps:
        raise ValueError(f"unknown steps {unknown_steps}; choose from {ALL_STEPS}")
    selected_steps = [
        s
        for s in _build_steps(raw, workspace, catalog, study, boosting)
        if s.name in steps
    ]
    for step in selected_steps:
        if step.files:
            step.files.locations()

    rerun_all = all(step.is_finished(workspace) for step in selected_steps)
    executed_steps = []
    for step in selected_steps:
        if rerun_all or not step.is_finished(workspace):
            step.run(workspace)
            executed_steps.append(step.name)
        else:
            log.info("step %s is already finished", step.name)
    return executed_steps


def check_files(raw_dir: str, file_list_path: str, workspace: Workspace) -> DataFrame:
    """Run the data steps and checks on the listed files, and return the data quality metrics."""
    spark = workspace.spark
    raw = RawFolder(spark, raw_dir, read_file_list(Location(spark, file_list_path)))
    run(raw, workspace, (*DATA_STEPS, "checks"))
    return checks.read_checks(workspace)

"""Queries that read the archived raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs import end_to_end, panels, publishing
from panelrisk.plans import coverage, directory
from panelrisk.queries.inputs import Inputs
from panelrisk.sources.archive import Archive
from panelrisk.sources.raw_files import RawFolder, format_file_list
from panelrisk.sources.workspace import Workspace


def _restore_raw_folder(
    workspace: Workspace, data_dir: str, *surveys: str
) -> RawFolder:
    return Archive(workspace.spark, data_dir, surveys).restore(workspace.path("raw"))


def finance_panel_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the yearly finance files, handling schema drift, and write one typed panel."""
    workspace = Workspace(spark, out_dir)
    panel = panels.ingest_finance_files(
        _restore_raw_folder(workspace, data_dir, "finance"), workspace
    )
    return panel.drop("line_id")


def enrollment_panel_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the yearly enrollment files and write a panel with one column per level of study."""
    workspace = Workspace(spark, out_dir)
    return panels.ingest_enrollment_files(
        _restore_raw_folder(workspace, data_dir, "enrollment"), workspace
    )


def directory_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all rows from both register editions, using each file's encoding."""
    raw_folder = _restore_raw_folder(Workspace(spark, out_dir), data_dir, "directory")
    return raw_folder.read(directory.FILE_SCHEMA).drop("line_id")


def file_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, reordered, padded or empty columns in each raw file."""
    archive = Archive(spark, data_dir)
    return coverage.detect_schema_drift(archive.files, *archive.scan())


def files_to_feature_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the data steps on the raw files and return both persisted feature matrices."""
    workspace = Workspace(spark, out_dir)
    end_to_end.run(
        _restore_raw_folder(workspace, data_dir), workspace, end_to_end.DATA_STEPS
    )
    return panels.read_matrices(workspace)


def raw_run_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the data steps from a raw file manifest and return that run's check results."""
    workspace = Workspace(spark, out_dir)
    raw_folder = _restore_raw_folder(workspace, data_dir)
    manifest = workspace.location("archived_files.csv")
    manifest.write_line(format_file_list(raw_folder.files))
    return end_to_end.check_files(raw_folder.root.path, manifest.path, workspace)


def files_to_watchlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw files and return both published watchlists."""
    workspace = Workspace(spark, out_dir)
    catalog = Inputs(spark, data_dir).catalog()
    steps = (*end_to_end.DATA_STEPS, "watchlists")
    end_to_end.run(_restore_raw_folder(workspace, data_dir), workspace, steps, catalog)
    return workspace.read(publishing.ENTRIES)

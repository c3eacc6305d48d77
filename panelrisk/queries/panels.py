"""Queries that clean, reconcile and maintain the panels."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs import deliveries, panels
from panelrisk.plans import directory, editions, finance
from panelrisk.plans.study import STUDY
from panelrisk.queries.inputs import Inputs
from panelrisk.sources.workspace import Workspace


def typed_finance_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filing's amounts as numbers and count the invalid values."""
    return finance.parse_amounts_with_invalid_count(Inputs(spark, data_dir).filings())


def proxy_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled measure's source field and whether it was reported, per filing."""
    return finance.trace_measure_provenance(Inputs(spark, data_dir).typed_filings())


def model_ready_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the filings as reconciled measures with quality flags and ratios."""
    filings = Inputs(spark, data_dir).filings()
    return panels.write_model_ready_panel(filings, Workspace(spark, out_dir))


def labeled_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model-ready panel, then a copy with register attributes and closure status."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    panels.write_model_ready_panel(inputs.filings(), workspace)
    return panels.write_labeled_panel(inputs.register(), workspace)


def enrollment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, undergraduate and graduate headcount per institution and year."""
    return Inputs(spark, data_dir).enrollment()


def directory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the register's codes into closure signals, a closed flag and a closure date."""
    decoded = directory.with_status(Inputs(spark, data_dir).register())
    return decoded.select(
        "unitid", *directory.CLOSING_SIGNALS, *directory.STATUS_COLUMNS
    )


def merged_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both register editions, keeping the latest non-null value of each field."""
    return Inputs(spark, data_dir).merged_register()


def latest_metadata_from_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the labeled panel as CSV, and read back each institution's latest name and state."""
    labeled = Inputs(spark, data_dir).labeled()
    workspace = Workspace(spark, out_dir)
    return directory.get_latest_names(
        panels.export_table(workspace, panels.LABELED_PANEL, labeled)
    )


def register_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each institution's name, state and scope."""
    versions = editions.build_version_history(Inputs(spark, data_dir).editions())
    return Workspace(spark, out_dir).write(panels.REGISTER_HISTORY, versions)


def add_survey_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the earlier years, add the latest incrementally, and report how exit years change."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    filings = inputs.filings()
    register = inputs.register()
    is_new = f"survey_year >= {STUDY.last_year}"
    deliveries.add_survey_years(filings.filter(f"NOT {is_new}"), register, workspace)
    return deliveries.add_survey_years(filings.filter(is_new), register, workspace)


def upsert_revised_filings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_count: int = 2,
) -> DataFrame:
    """Upsert filings in batches by arrival time, keeping one per institution and year."""
    filings = Inputs(spark, data_dir).filings()
    workspace = Workspace(spark, out_dir)
    arrival_ts = "unix_micros(received_at)"
    min_ts, max_ts = (
        filings.selectExpr(f"min({arrival_ts})", f"max({arrival_ts})").fillna(0).first()
    )
    boundaries = [
        min_ts + (max_ts - min_ts) * i // delivery_count
        for i in range(1, delivery_count)
    ]
    for start, end in pairwise([None, *boundaries, None]):
        batch = filings
        if start is not None:
            batch = batch.filter(f"received_at >= timestamp_micros({start})")
        if end is not None:
            batch = batch.filter(f"received_at < timestamp_micros({end})")
        deliveries.upsert_revised_returns(batch, workspace)
    return deliveries.read_current_returns(workspace)

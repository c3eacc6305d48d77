"""Queries that replay a table as a stream and return the output once all input is processed.

Rerunning a query with the same ``out_dir`` resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.queries.inputs import Inputs
from panelrisk.sources.workspace import Workspace
from panelrisk.streaming import live
from panelrisk.streaming.sources import replay_table


def stream_model_ready_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile filings as they arrive, appending each record exactly once."""
    workspace = Workspace(spark, out_dir)
    filings = replay_table(workspace, data_dir, "finance_filings")
    return live.model_ready_panel(filings, workspace).finish()


def stream_enrollment_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the enrollment panel, handling late, duplicate and out-of-order records."""
    workspace = Workspace(spark, out_dir)
    headcounts = replay_table(workspace, data_dir, "enrollment_counts")
    return live.maintain_enrollment_panel(headcounts, workspace).finish()


def stream_filing_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the volume, missing keys and completeness of incoming filings."""
    workspace = Workspace(spark, out_dir)
    filings = replay_table(workspace, data_dir, "finance_filings")
    return live.maintain_filing_coverage(filings, workspace).finish()


def stream_exit_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each institution's exit year and latest revenue as filings arrive."""
    workspace = Workspace(spark, out_dir)
    filings = replay_table(workspace, data_dir, "finance_filings")
    return live.exit_years(
        filings, Inputs(spark, data_dir).register(), workspace
    ).finish()


def stream_forward_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest cohort's scores, rescoring the institutions in each micro-batch."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    filings = replay_table(workspace, data_dir, "finance_filings")
    scores = live.maintain_forward_scores(
        filings,
        inputs.enrollment(),
        inputs.register(),
        inputs.supplied_model(),
        workspace,
    )
    return scores.finish()

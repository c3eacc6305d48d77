"""Tables maintained incrementally from streams of raw filings and enrollment counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.functions.sql import with_sql_columns, null_unless
from panelrisk.functions.trends import last_non_null
from panelrisk.models import trees
from panelrisk.operators import cohorts
from panelrisk.plans import coverage, directory, enrollment, features, finance, labels
from panelrisk.plans.study import FILINGS_PANEL, STUDY, Study
from panelrisk.sources.keyed_table import KeyedTable
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import Location, materialize, new_shared_path
from panelrisk.streaming import sinks
from panelrisk.streaming.sinks import LiveTable


def model_ready_panel(
    filings_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain the model-ready panel, deduplicating lines within and across micro-batches.

    Redelivered lines are identical, so upserting on the table key is enough. The query is stateless.
    """

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return finance.model_ready(finance.parse_amounts(batch_df)).dropDuplicates(
            ["line_id"]
        )

    keys = ["line_id", "survey_year"]
    count_exprs = finance.INGESTION_COUNTS
    return sinks.upsert(
        filings_df,
        workspace,
        "live_model_ready",
        keys,
        prepare_batch,
        trigger_interval,
        count_exprs,
    )


def maintain_enrollment_panel(
    counts_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain the wide panel. A late record takes precedence if it is earlier in line order."""
    panel_df = enrollment.build_wide_panel(counts_df)
    return sinks.upsert(
        panel_df,
        workspace,
        "live_enrollment",
        ["unitid", "survey_year"],
        every=trigger_interval,
    )


def maintain_filing_coverage(
    filings_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain volume, missing-key and completeness counts by arrival month and survey year."""
    counts_df = coverage.summarize_arrivals(finance.parse_amounts(filings_df))
    keys = ["received_month", "survey_year"]
    return sinks.upsert(
        counts_df, workspace, "live_coverage", keys, every=trigger_interval
    )


def exit_years(
    filings_df: DataFrame,
    register_df: DataFrame,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain the exit year and latest known revenue of each in-scope institution."""
    revenue_aggs = {
        "last_revenue": last_non_null("f2d16", FILINGS_PANEL.chronology),
        "revenue_year": f"max({null_unless('f2d16 IS NOT NULL', 'survey_year')})",
    }
    history_df = cohorts.entity_history(
        finance.parse_amounts(filings_df), FILINGS_PANEL, **revenue_aggs
    )
    register_table = _store_bucketed_by_institution(register_df)

    def compute_exits(batch_df: DataFrame) -> DataFrame:
        updates_df = materialize(batch_df)
        listings_df = register_table.read(matching=updates_df.select("unitid"))
        exits_df = labels.get_in_scope_exits(
            directory.join_register(updates_df, listings_df)
        )
        return exits_df.select(*labels.EXIT_COLUMNS, *revenue_aggs)

    return sinks.upsert(
        history_df,
        workspace,
        "live_exit_years",
        ["unitid"],
        compute_exits,
        trigger_interval,
    )


def maintain_forward_scores(
    filings_df: DataFrame,
    enrollment_by_year_df: DataFrame,
    register_df: DataFrame,
    ensemble: trees.Ensemble,
    workspace: Workspace,
    study: Study = STUDY,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Rescore a member of the latest cohort whenever a filing in its lookback window arrives.

    State holds feature aggregates rather than filings, so its size per institution is fixed.
    """
    as_of_years = [study.last_year]
    register_table = _store_bucketed_by_institution(register_df)
    enrollment_table = _store_bucketed_by_institution(
        features.build_enrollment_features(enrollment_by_year_df, as_of_years)
    )
    # The lookback window is sufficient: a filing in the as-of year means any inferred exit is later.
    features_df = with_sql_columns(
        features.build_finance_features(
            finance.model_ready(finance.parse_amounts(filings_df)), as_of_years
        ),
        present_in=f"array({null_unless(f'last_year = {cohorts.AS_OF}', 'last_year')})",
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        updates_df = materialize(batch_df)
        listings_df, enrollment_df = (
            table.read(updates_df.select("unitid"))
            for table in (register_table, enrollment_table)
        )
        members_df = labels.build_cohort_members(
            directory.join_register(updates_df, listings_df), study
        )
        scores_df = trees.with_scores(
            features.with_enrollment_features(members_df, enrollment_df), ensemble
        )
        return scores_df.select("unitid", "window_rows", "margin", "raw_score")

    return sinks.upsert(
        features_df,
        workspace,
        "live_forward_scores",
        ["unitid"],
        score_batch,
        trigger_interval,
    )


def _store_bucketed_by_institution(df: DataFrame) -> KeyedTable:
    """Store a join's static side bucketed by ``unitid`` so batches read only matching buckets."""
    spark = df.sparkSession
    table = KeyedTable(Location(spark, new_shared_path(spark, "static")), ["unitid"])
    table.upsert(df)
    return table

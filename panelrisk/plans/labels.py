"""Derive institution exit years and the labeled at-risk cohort for each as-of year.

A *history* has one row per institution that ever filed, with its ``last_year``, the as-of years in
which it filed (``present_in``) and its register attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.sql import with_sql_columns
from panelrisk.operators import cohorts
from panelrisk.plans.directory import IS_EXCLUDED, STATUS_COLUMNS, join_register
from panelrisk.plans.study import FILINGS_PANEL, LABEL, STUDY, Study

EXIT_COLUMNS = ("unitid", "last_year", "exit_year", "exit_source")


def history(
    filings: DataFrame,
    register: DataFrame,
    as_of_years: Sequence[int] = (),
    **aggregates: str,
) -> DataFrame:
    """Build the history from filings, aggregating before the join to avoid key skew."""
    filing_history = cohorts.entity_history(
        filings, FILINGS_PANEL, as_of_years, **aggregates
    )
    return join_register(filing_history, register)


def build_history_from_labeled(
    labeled_panel: DataFrame, as_of_years: Sequence[int]
) -> DataFrame:
    """Build the history from the labeled panel; register columns are constant per institution."""
    register_aggregates = {
        name: f"max({name})"
        for name in ("control", "sector", *STATUS_COLUMNS, "in_hd2024")
    }
    return cohorts.entity_history(
        labeled_panel, FILINGS_PANEL, as_of_years, **register_aggregates
    )


def with_exit(institutions: DataFrame) -> DataFrame:
    """Add ``exit_year`` and ``exit_source`` (how the exit was determined) to a history."""
    return with_sql_columns(
        institutions,
        exit_year=cohorts.exit_year("closed_by_2024", "closed_date"),
        exit_source="""CASE
            WHEN closed_date IS NOT NULL THEN 'dated'
            WHEN NOT in_hd2024 THEN 'silent'
            WHEN closed_by_2024 THEN 'flagged'
            ELSE 'open'
        END""",
    )


def get_in_scope_exits(institutions: DataFrame) -> DataFrame:
    """Filter a history to in-scope institutions and add the exit columns."""
    return with_exit(institutions.filter(f"NOT {IS_EXCLUDED}"))


def build_cohort_members(institutions: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return one row per in-scope institution and as-of year in which it filed and was still open.

    The label is null where the horizon extends past the last observed year.
    """
    label = cohorts.horizon_label(study.horizon, study.last_year)
    return with_sql_columns(
        cohorts.build_at_risk_cohorts(get_in_scope_exits(institutions)),
        **{LABEL: label},
    )

"""Track changes to each institution across yearly editions of the register.

An institution has one distinct row per edition, so its rows always fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.functions.sql import columns, with_sql_columns, null_unless
from panelrisk.functions.trends import last_non_null
from panelrisk.plans import directory
from panelrisk.plans.directory import DETAIL_COLUMNS
from panelrisk.plans.study import STUDY, Study

_EDITION_WINDOW = "OVER (PARTITION BY unitid ORDER BY edition_year)"
_VERSION_WINDOW = "OVER (PARTITION BY unitid ORDER BY version_no)"


def get_edition(editions: DataFrame, year: int) -> DataFrame:
    """Return the register snapshot published in the given year."""
    return editions.filter(f"edition_year = {year}").drop("edition_year").distinct()


def build_version_history(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per institution, merging consecutive unchanged editions."""
    details = f"struct({', '.join(DETAIL_COLUMNS)})"
    is_same_version = f"""lag(edition_year) {_EDITION_WINDOW} <=> edition_year - 1L
        AND lag({details}) {_EDITION_WINDOW} <=> {details}"""
    flagged = with_sql_columns(
        editions.select("unitid", "edition_year", *DETAIL_COLUMNS).distinct(),
        goes_on=is_same_version,
    )
    versions = (
        with_sql_columns(
            flagged, version_no=f"int(count_if(NOT goes_on) {_EDITION_WINDOW})"
        )
        .groupBy("unitid", "version_no", *DETAIL_COLUMNS)
        .agg(*columns(valid_from="min(edition_year)", valid_to="max(edition_year)"))
    )
    scope_change = null_unless(
        f"in_scope != lag(in_scope) {_VERSION_WINDOW}",
        "if(in_scope, 'entered', 'left')",
    )
    with_scope = with_sql_columns(
        with_sql_columns(versions, in_scope=f"NOT {directory.IS_EXCLUDED}"),
        scope_change=scope_change,
    )
    return with_scope.select(
        "unitid",
        "version_no",
        "valid_from",
        "valid_to",
        *DETAIL_COLUMNS,
        "in_scope",
        "scope_change",
    )


def compare_exit_years(
    exits: DataFrame, editions: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Compare each exit year with the one derived from the editions, and report both sources.

    Only editions after the last one that lists an institution as open count as closure evidence.
    """
    observed_editions = editions.filter(
        f"edition_year BETWEEN {study.first_year} AND {study.last_year}"
    )
    closure_struct = null_unless(
        "closed_date IS NOT NULL", "struct(edition_year, closed_date)"
    )
    status_summary = (
        directory.with_status(observed_editions)
        .groupBy("unitid")
        .agg(
            *columns(
                last_open_year=f"max({null_unless('NOT closed_by_2024', 'edition_year')})",
                closed_in=f"collect_set({null_unless('closed_by_2024', 'edition_year')})",
                dated=last_non_null(closure_struct, "edition_year"),
            )
        )
    )
    last_open_expr = f"coalesce(last_open_year, {study.first_year - 1})"
    exit_candidates = with_sql_columns(
        exits.select("unitid", "exit_year", "exit_source").join(
            status_summary, "unitid", "left"
        ),
        by_date=null_unless(
            f"dated.edition_year > {last_open_expr}", "year(dated.closed_date)"
        ),
        by_flag=f"array_min(filter(closed_in, year -> year > {last_open_expr}))",
        by_absence=null_unless(
            f"last_open_year < {study.last_year}", "last_open_year + 1"
        ),
    )
    resolved_exits = with_sql_columns(
        exit_candidates,
        register_exit_year="coalesce(by_date, by_flag, by_absence)",
        register_source="""CASE
            WHEN closed_in IS NULL THEN 'unlisted'
            WHEN by_date IS NOT NULL THEN 'dated'
            WHEN by_flag IS NOT NULL THEN 'flagged'
            WHEN by_absence IS NOT NULL THEN 'delisted'
            ELSE 'open'
        END""",
    )
    return resolved_exits.selectExpr(
        "unitid",
        "exit_year",
        "exit_source",
        "last_open_year",
        "register_exit_year",
        "register_source",
        "exit_year - register_exit_year AS year_error",
    )

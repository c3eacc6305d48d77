"""Audits of label sources and of how scope filters and prediction horizons affect the labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from panelrisk.functions.sql import (
    array_of,
    columns,
    with_sql_columns,
    is_in_null_safe,
    null_unless,
)
from panelrisk.functions.trends import last_non_null
from panelrisk.operators import cohorts, profile
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.reshape import POOLED, fill_missing_combinations, with_pooled
from panelrisk.plans import directory, labels
from panelrisk.plans.study import FILINGS_PANEL, LABEL, STUDY, Study

STAGES = (
    "finance_filings",
    "enrollment_panel",
    "model_ready_panel",
    "labeled_panel",
    "training_matrix",
    "inference_matrix",
)
_POSITIVES = f"count_if({LABEL} = 1)"


def build_stage_summary(*stage_dfs: DataFrame) -> DataFrame:
    """Compute row count, institution count and year range independently for each of ``STAGES``."""
    entity_summaries = {
        name: profile.summarize_entities(
            df, "unitid", AS_OF if AS_OF in df.columns else FILINGS_PANEL.year
        )
        for name, df in zip(STAGES, stage_dfs, strict=True)
    }
    return profile.summarize_stages(entity_summaries, "unitid").withColumnRenamed(
        "entities", "institutions"
    )


def value_counts(
    filings_df: DataFrame,
    enrollment_df: DataFrame,
    model_ready_df: DataFrame,
    directory_df: DataFrame,
) -> DataFrame:
    """Count rows by year, by filing completeness and by closure status."""
    fields = {
        "finance_year": (filings_df, "survey_year"),
        "enrollment_year": (enrollment_df, "survey_year"),
        "reported_field_count": (model_ready_df, "reported_field_count"),
        "closed_by_2024": (directory.with_status(directory_df), "closed_by_2024"),
    }
    count_dfs = (
        profile.value_counts(df, column, field)
        for field, (df, column) in fields.items()
    )
    return reduce(DataFrame.union, count_dfs)


def find_excluded_filers(filings_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Return out-of-scope filers with their exclusion reasons and dropped row counts."""
    history_df = labels.history(filings_df, directory_df, dropped_rows="count(*)")
    exclusion_flags = columns(
        by_sector=directory.EXCLUDED_BY_SECTOR, by_control=directory.EXCLUDED_BY_CONTROL
    )
    return history_df.filter(directory.IS_EXCLUDED).select(
        "unitid", "control", "sector", *exclusion_flags, "dropped_rows"
    )


def find_unlisted_filers(
    filings_df: DataFrame,
    enrollment_df: DataFrame,
    current_df: DataFrame,
    prior_df: DataFrame,
) -> DataFrame:
    """Return filers missing from the current directory, with prior name and last known enrollment."""
    filers_df = cohorts.entity_history(
        filings_df, FILINGS_PANEL, first_year="min(survey_year)"
    )
    last_enrollment_df = enrollment_df.groupBy("unitid").agg(
        *columns(last_enrollment=last_non_null("total_enrollment", "survey_year"))
    )
    return (
        filers_df.join(current_df, "unitid", "left_anti")
        .join(
            prior_df.selectExpr("unitid", "instnm", "stabbr", "true AS listed"),
            "unitid",
            "left",
        )
        .join(last_enrollment_df, "unitid", "left")
        .selectExpr(
            "unitid",
            "first_year",
            "last_year",
            f"{cohorts.exit_year('true')} AS exit_year",
            "listed IS NOT NULL AS in_prior",
            "instnm",
            "stabbr",
            "last_enrollment",
        )
    )


def summarize_filers(filings_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Return listing status, closure status, years filed and last year per filer, in any sector."""
    history_df = labels.history(
        filings_df, directory_df, n_years="count(DISTINCT survey_year)"
    )
    return history_df.select(
        "unitid", "in_hd2024", "closed_by_2024", "n_years", "last_year"
    )


def count_closures_by_last_year(history_df: DataFrame) -> DataFrame:
    """Count closed institutions by their last filing year."""
    closed_df = history_df.filter("closed_by_2024")
    return closed_df.groupBy("last_year").agg(
        *columns(
            closed_institutions="count(*)",
            unlisted_institutions="count_if(NOT in_hd2024)",
        )
    )


def compute_cohort_sizes(cohorts_df: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute size and positive count for each training cohort and for all cohorts combined."""
    count_exprs = {
        "row_count": "count(*)",
        "institutions": "count(DISTINCT unitid)",
        "positives": _POSITIVES,
    }
    summary_df = (
        with_pooled(cohorts_df, AS_OF, "cohort")
        .groupBy("cohort")
        .agg(*columns(**count_exprs))
    )
    filled_df = fill_missing_combinations(
        summary_df, list(count_exprs), cohort=[*map(str, study.training_years), POOLED]
    )
    return with_sql_columns(filled_df, positive_rate="try_divide(positives, row_count)")


def build_horizon_grid(
    filings_df: DataFrame, directory_df: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Compute cohort size and exit rate for every as-of year and horizon up to ``study.horizon``.

    Exit counts are null when the horizon extends past the observed data, to avoid undercounting.
    """
    horizons = range(1, study.horizon + 1)
    cohorts_df = cohorts.build_at_risk_cohorts(
        labels.get_in_scope_exits(labels.history(filings_df, directory_df, study.years))
    )
    exit_counts_sql = ", ".join(
        f"sum({cohorts.horizon_label(h, study.last_year)})" for h in horizons
    )
    summary_df = cohorts_df.groupBy(AS_OF).agg(
        *columns(cohort_size="count(*)", exits=f"array({exit_counts_sql})")
    )
    filled_df = fill_missing_combinations(
        summary_df, ["cohort_size"], **{AS_OF: study.years}
    )
    is_observed = f"{AS_OF} + horizon <= {study.last_year}"
    positives_expr = null_unless(is_observed, "coalesce(exits[horizon - 1], 0)")
    return with_sql_columns(filled_df, horizon=f"explode({array_of(horizons)})").select(
        AS_OF,
        "horizon",
        "cohort_size",
        *columns(
            observed=is_observed,
            positives=positives_expr,
            positive_rate=f"try_divide({positives_expr}, cohort_size)",
        ),
    )


def count_label_sources(
    filings_df: DataFrame, current_df: DataFrame, prior_df: DataFrame
) -> DataFrame:
    """Return one row counting matched rows, exclusions, exits by source and prior-only listings."""
    filers_df = labels.with_exit(
        labels.history(filings_df, current_df, filed="count(*)")
    ).select(
        "filed",
        "in_hd2024",
        "closed_by_2024",
        *columns(kind=f"if({directory.IS_EXCLUDED}, 'excluded', exit_source)"),
    )
    prior_only_df = prior_df.join(current_df, "unitid", "left_anti").selectExpr(
        "true AS only_in_prior"
    )
    return filers_df.unionByName(prior_only_df, allowMissingColumns=True).agg(
        *columns(
            panel_rows="coalesce(sum(filed), 0)",
            matched_rows="coalesce(sum(filed) FILTER (WHERE in_hd2024), 0)",
            closed_rows="coalesce(sum(filed) FILTER (WHERE closed_by_2024), 0)",
            institutions="count(kind)",
            excluded="count_if(kind = 'excluded')",
            in_scope="count_if(kind != 'excluded')",
            dated_exits="count_if(kind = 'dated')",
            flagged_exits="count_if(kind = 'flagged')",
            silent_exits="count_if(kind = 'silent')",
            with_exit_year="count_if(kind IN ('dated', 'flagged', 'silent'))",
            added_by_prior="count(only_in_prior)",
        )
    )


def compute_nonprofit_filter_impact(cohorts_df: DataFrame) -> DataFrame:
    """Count the members and positives per cohort that would pass a nonprofit sector filter."""
    is_nonprofit = is_in_null_safe("sector", directory.NONPROFIT_SECTORS)
    counts_df = cohorts_df.groupBy(AS_OF).agg(
        *columns(
            members="count(*)",
            positives=_POSITIVES,
            strict_members=f"count_if({is_nonprofit})",
            strict_positives=f"count_if({is_nonprofit} AND {LABEL} = 1)",
        )
    )
    lost_share_expr = "try_divide(positives - strict_positives, positives)"
    return with_sql_columns(counts_df, positives_lost_share=lost_share_expr)

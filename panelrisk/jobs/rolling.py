"""Rolling-origin backtest: each year's model is trained only on data available in that year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from panelrisk.functions.sql import columns, with_sql_columns, is_in, null_unless
from panelrisk.jobs import training
from panelrisk.jobs.concurrency import side_by_side
from panelrisk.models import trees
from panelrisk.models.boosting import BoostingSettings
from panelrisk.operators import backtests, cohorts
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.metrics import ranking_metrics
from panelrisk.plans import features, labels
from panelrisk.plans.editions import get_edition
from panelrisk.plans.study import LABEL, MATRIX_KEYS, STUDY, Study
from panelrisk.plans.watchlists import to_evaluation_cases
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import materialize

ROLLING_SCORES = "rolling_scores"
ROLLING_QUALITY = "rolling_quality"
ROLLING_CATCHES = "rolling_catches"

# With a five-year horizon, labels would mature too late to leave more than one test year.
HORIZON = 2


def backtest(
    model_ready: DataFrame,
    enrollment: DataFrame,
    editions: DataFrame,
    workspace: Workspace,
    origins: Sequence[int] | None = None,
    study: Study = replace(STUDY, horizon=HORIZON),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Write each origin year's cohort with its scores and labels, and report metrics by year.

    Each origin's scope and training labels come from the filings up to that year and that year's
    edition of the register. ``origins`` defaults to all years that have both a training cohort
    and an observed outcome to evaluate against.
    """
    first_year = min(study.training_years)
    origins = origins or range(
        first_year + study.horizon, study.last_year - study.horizon + 1
    )
    members = reduce(
        DataFrame.union,
        (
            _build_point_in_time_cohorts(model_ready, editions, y, study)
            for y in origins
        ),
    )
    years = range(first_year, max(origins) + 1)
    passthrough_cols = [LABEL, "origin"]
    matrix = materialize(
        features.build_feature_matrix(
            members, model_ready, enrollment, years, passthrough_cols
        )
    )
    # Allocate cores to each training job in proportion to its number of training cohorts.
    weights = [max(origin - study.horizon - first_year + 1, 1) for origin in origins]
    job_settings = (
        replace(settings, core_share=settings.core_share * n / sum(weights))
        for n in weights
    )
    jobs = (
        partial(_train_and_score, matrix, origin, config)
        for origin, config in zip(origins, job_settings)
    )
    scored_cohorts = side_by_side(workspace.spark, *jobs)

    exits = labels.with_exit(
        labels.history(model_ready, get_edition(editions, study.last_year))
    )
    labeled_scores = with_sql_columns(
        reduce(DataFrame.union, scored_cohorts).join(
            exits.select("unitid", "exit_year"), "unitid"
        ),
        **{LABEL: cohorts.horizon_label(study.horizon, study.last_year)},
    )
    scores = workspace.write(ROLLING_SCORES, labeled_scores.drop("exit_year"))

    cases = to_evaluation_cases(
        scores.filter("raw_score IS NOT NULL"), "raw_score", *MATRIX_KEYS
    )
    metrics = with_sql_columns(
        ranking_metrics(cases, [AS_OF]), base_rate="positives / n"
    )
    workspace.report(ROLLING_QUALITY, metrics)
    workspace.report(ROLLING_CATCHES, backtests.top_k_hits(cases, [AS_OF], "unitid"))
    return scores


def _build_point_in_time_cohorts(
    filings: DataFrame, editions: DataFrame, origin: int, study: Study
) -> DataFrame:
    """Return the cohorts with known labels as of ``origin``, plus that year's unlabeled cohort."""
    labeled_years = tuple(range(min(study.training_years), origin - study.horizon + 1))
    as_of_study = replace(study, last_year=origin, training_years=labeled_years)
    as_of_filings = filings.filter(f"survey_year <= {origin}")
    history = labels.history(
        as_of_filings, get_edition(editions, origin), as_of_study.cohort_years
    )
    members = labels.build_cohort_members(history, as_of_study)
    return members.selectExpr(*MATRIX_KEYS, LABEL, f"{origin} AS origin")


def _train_and_score(
    matrix: DataFrame, origin: int, settings: BoostingSettings
) -> DataFrame:
    origin_df = matrix.filter(f"origin = {origin}").drop("origin")
    train_df = origin_df.filter(f"{LABEL} IS NOT NULL")
    test_df = origin_df.filter(is_in(AS_OF, [origin]))
    n_rows, n_positives = train_df.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()
    return trees.with_scores(
        test_df, training.final_ensemble(train_df, settings)
    ).select(
        *MATRIX_KEYS,
        *columns(
            train_rows=f"{n_rows}L",
            train_positives=f"{n_positives}L",
            raw_score=null_unless(f"{n_rows} > 0", "raw_score"),
        ),
    )

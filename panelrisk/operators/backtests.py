"""Backtest metrics for risk rankings.

``predictions_df`` must have a ``score`` from 0 to 1 and a non-null boolean ``outcome``.
``group_cols`` names one or more columns that identify each ranking. Ties are broken by
``entity_col`` in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from panelrisk.functions.scores import equal_width_bin, risk_band
from panelrisk.functions.sql import array_of, columns, with_sql_columns, null_unless
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.ordering import with_running_totals, top_rows_per_group
from panelrisk.operators.quantiles import quantile_bins

# Top-k cutoffs, based on how many entries reviewers might realistically examine.
REVIEW_DEPTHS = (25, 50, 100, 200)
HISTOGRAM_BINS = 24


def top_k_hits(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    entity_col: str,
    k_values: Sequence[int] = REVIEW_DEPTHS,
) -> DataFrame:
    """Count exits in each group's top k. Hit rate divides by k even if the group is smaller."""
    top_df = top_rows_per_group(
        predictions_df, group_cols, [desc("score"), entity_col], max(k_values), "place"
    )
    hits_df = (
        with_sql_columns(top_df, k=f"explode({array_of(k_values)})")
        .groupBy(*group_cols, "k")
        .agg(*columns(caught="count_if(outcome AND place <= k)"))
    )
    totals_df = predictions_df.groupBy(*group_cols).agg(
        *columns(n="count(*)", exits="count_if(outcome)")
    )
    return hits_df.join(totals_df, list(group_cols)).selectExpr(
        *group_cols,
        "k",
        "caught",
        "caught / k AS hit_rate",
        "try_divide(caught, exits) AS share_of_exits",
        "exits / n AS base_rate",
    )


def cumulative_gains(
    predictions_df: DataFrame, group_cols: Sequence[str], entity_col: str
) -> DataFrame:
    """Compute cumulative exits at every rank in each group, with a random-ranking baseline."""
    cumulative_df = with_running_totals(
        predictions_df.select(*group_cols, entity_col, "score", "outcome"),
        group_cols,
        [desc("score"), entity_col],
        risk_rank="1",
        caught="int(outcome)",
    )
    baseline_expr = "risk_rank * (caught_total / risk_rank_total) AS random_baseline"
    return cumulative_df.selectExpr(
        *group_cols, "risk_rank", entity_col, "outcome", "caught", baseline_expr
    )


def score_histogram(
    predictions_df: DataFrame, group_cols: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count closed and open outcomes in equal-width score bins, including empty bins."""
    counts_df = predictions_df.groupBy(
        *group_cols, *columns(bin_no=equal_width_bin("score", num_bins))
    ).agg(
        *columns(
            tally="struct(count_if(outcome) AS closed, count_if(NOT outcome) AS open)"
        )
    )
    bin_maps_df = counts_df.groupBy(*group_cols).agg(
        *columns(by_bin="map_from_entries(collect_list(struct(bin_no, tally)))")
    )
    return with_sql_columns(
        bin_maps_df, bin_no=f"explode(sequence(1, {num_bins}))"
    ).selectExpr(
        *group_cols,
        "bin_no",
        f"(bin_no - 1) / {num_bins} AS bin_low",
        f"bin_no / {num_bins} AS bin_high",
        "coalesce(by_bin[bin_no].closed, 0) AS closed_count",
        "coalesce(by_bin[bin_no].open, 0) AS open_count",
    )


def decile_exit_rates(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exit rate for each non-empty risk decile, along with the group's base rate."""
    binned_df = quantile_bins(
        predictions_df.select(*group_cols, "score", "outcome"),
        group_cols,
        "score",
        10,
        "decile",
    )
    deciles_df = (
        binned_df.filter("decile IS NOT NULL")
        .groupBy(*group_cols, "decile")
        .agg(
            *columns(
                n="count(*)",
                exits="count_if(outcome)",
                exit_rate="count_if(outcome) / count(*)",
                min_score="min(score)",
                max_score="max(score)",
            )
        )
    )
    group_window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    return with_sql_columns(
        deciles_df, base_rate=f"sum(exits) {group_window} / sum(n) {group_window}"
    )


def band_summary(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row count and exit rate per risk band. Accepts any score and null outcomes."""
    band_expr = f"coalesce({risk_band('score')}, 'unbanded')"
    return scores_df.groupBy(*group_cols, *columns(risk_band=band_expr)).agg(
        *columns(
            n="count(*)",
            known="count(outcome)",
            exits="count_if(outcome)",
            exit_rate="try_divide(count_if(outcome), count(outcome))",
        )
    )


def reliability(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mean predicted probability, observed exit rate and Brier score per risk band."""
    return predictions_df.groupBy(
        *group_cols, *columns(risk_band=risk_band("score"))
    ).agg(
        *columns(
            n="count(*)",
            mean_risk="avg(score)",
            exit_rate="avg(int(outcome))",
            brier_score="avg(pow(score - int(outcome), 2))",
        )
    )


def lead_times(
    exits_df: DataFrame, scores_df: DataFrame, entity_col: str, threshold: float
) -> DataFrame:
    """Count exits by lead time: years from the first score above ``threshold`` to ``exit_year``.

    ``lead_years`` is null if no score exceeded the threshold before the exit year. In that case,
    ``was_rated`` distinguishes false negatives from entities with no earlier score.
    """
    alert_year = null_unless(f"score > {threshold}", AS_OF)
    first_years_df = scores_df.groupBy(entity_col).agg(
        *columns(rated=f"min({AS_OF})", warned=f"min({alert_year})")
    )
    group_exprs = columns(
        was_rated="coalesce(rated < exit_year, false)",
        lead_years=null_unless("warned < exit_year", "exit_year - warned"),
    )
    return (
        exits_df.join(first_years_df, entity_col, "left")
        .groupBy(*group_exprs)
        .agg(*columns(exits="count(*)"))
    )

"""Queries that rank, calibrate and evaluate the external ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from panelrisk.functions.scores import is_probability
from panelrisk.functions.sql import with_sql_columns, null_unless
from panelrisk.models.calibration import fit_calibration
from panelrisk.operators import backtests, metrics, quantiles
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.ordering import with_row_number
from panelrisk.operators.reshape import ensure_pooled, with_pooled
from panelrisk.plans.watchlists import rank_movers
from panelrisk.queries.inputs import Inputs

_YEAR_KEYS = [AS_OF]


def calibration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from each distinct score to its observed exit rate."""
    calibration = fit_calibration(Inputs(spark, data_dir).rated_cases())
    return calibration.apply(calibration.levels, "score", "calibrated")


def calibrated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all ratings to closure probabilities, fitting on those with known outcomes."""
    inputs = Inputs(spark, data_dir)
    valid_score = null_unless(is_probability("score"), "score")
    ratings = with_sql_columns(
        inputs.table("outside_ratings"), score=valid_score
    ).selectExpr(
        "unitid",
        AS_OF,
        "score",
        "score IS NOT NULL AND outcome IS NOT NULL AS in_training",
    )
    return fit_calibration(inputs.rated_cases()).apply(ratings, "score", "calibrated")


def ranked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rated institutions by score within each year and add their name and state."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.usable_ratings().drop("outcome")
    return (
        with_row_number(ratings, _YEAR_KEYS, [desc("score"), "unitid"], "risk_rank")
        .join(inputs.merged_register(), "unitid", "left")
        .select(AS_OF, "risk_rank", "unitid", "score", "instnm", "stabbr")
    )


def watchlist_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions by year-over-year change in risk band and rank."""
    return rank_movers(ranked_ratings(spark, data_dir))


def _cases_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_pooled(Inputs(spark, data_dir).rated_cases(), AS_OF, "cohort")


def _exact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort_metrics = metrics.ranking_metrics(
        _cases_by_cohort(spark, data_dir), ["cohort"]
    )
    return ensure_pooled(cohort_metrics, "cohort", ["n", "positives"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, per year and pooled."""
    cohort_metrics = _exact_metrics(spark, data_dir)
    return cohort_metrics.selectExpr(
        "cohort", "positives", "n - positives AS negatives", "auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact step-wise average precision and the base rate, per year and pooled."""
    return _exact_metrics(spark, data_dir).selectExpr(
        "cohort",
        "n",
        "positives",
        "try_divide(positives, n) AS base_rate",
        "average_precision",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC within 0.005 and average precision within 0.01, usually without a sort."""
    estimates = metrics.approximate_ranking_metrics(
        _cases_by_cohort(spark, data_dir),
        "cohort",
        auc_error=0.005,
        precision_error=0.01,
    )
    return ensure_pooled(estimates, "cohort", ["n", "positives"])


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged cases and true positives at every score threshold."""
    return metrics.threshold_curve(Inputs(spark, data_dir).rated_cases(), [])


def topk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exits among each year's top 25, 50, 100 and 200 institutions by score."""
    return backtests.top_k_hits(
        Inputs(spark, data_dir).rated_cases(), _YEAR_KEYS, "unitid"
    )


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's cumulative gains curve for exits, with a random baseline."""
    return backtests.cumulative_gains(
        Inputs(spark, data_dir).rated_cases(), _YEAR_KEYS, "unitid"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed and surviving institutions in 24 equal-width score bins per year."""
    return backtests.score_histogram(Inputs(spark, data_dir).rated_cases(), _YEAR_KEYS)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a risk decile within its year. Tied scores share a decile."""
    ratings = Inputs(spark, data_dir).usable_ratings().drop("outcome")
    return quantiles.quantile_bins(ratings, _YEAR_KEYS, "score", 10, "decile")


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's nine decile boundaries in one pass, within 0.5% rank error."""
    ratings = Inputs(spark, data_dir).usable_ratings()
    return quantiles.approximate_edges(
        ratings, _YEAR_KEYS, "score", 10, rank_error=0.005
    )


def decile_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed exit rate per year and risk decile, with the year's base rate."""
    return backtests.decile_exit_rates(
        Inputs(spark, data_dir).rated_cases(), _YEAR_KEYS
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts and exit rates for the four fixed risk bands and unbanded ratings."""
    return backtests.band_summary(
        Inputs(spark, data_dir).table("outside_ratings"), _YEAR_KEYS
    )

"""Isotonic calibration of ranking scores to exit probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.storage import materialize


@dataclass(frozen=True)
class Calibration:
    """An isotonic model and the ``score, n, positives`` levels it was fitted on."""

    levels: DataFrame
    model: IsotonicRegressionModel | None

    def apply(self, df: DataFrame, score_expr: str, output_col: str) -> DataFrame:
        """Add the calibrated score, interpolated linearly and clamped outside the fitted range.

        The result is null for null scores, and for all rows if there was no training data.
        """
        if self.model is None:
            return with_sql_columns(df, **{output_col: "double(NULL)"})
        calibrated = self.model.transform(with_sql_columns(df, _score=score_expr))
        # Round off floating-point noise from the fit's partitioning so it cannot break ties.
        return calibrated.select(
            *df.columns, *columns(**{output_col: "rint(_calibrated * 1e14) / 1e14"})
        )


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Fit a non-decreasing least-squares mapping from ``score`` to ``outcome``.

    Rows are aggregated by score first, so tied scores become a single weighted point. MLlib then
    pools score ranges in parallel and merges only the remaining pools, at most one per distinct
    exit rate in a range.
    """
    counts = columns(n="count(*)", positives="count_if(outcome)")
    return calibration_from_levels(materialize(scored_df.groupBy("score").agg(*counts)))


def calibration_from_levels(levels: DataFrame) -> Calibration:
    """Fit a calibration from stored ``score, n, positives`` levels."""
    if levels.isEmpty():
        return Calibration(levels, None)
    regression = IsotonicRegression(
        featuresCol="_score",
        labelCol="rate",
        weightCol="n",
        predictionCol="_calibrated",
    )
    points = levels.selectExpr("score AS _score", "positives / n AS rate", "n")
    return Calibration(levels, regression.fit(points))

"""The 37 point-in-time features of an institution: 28 finance, 5 enrollment and 4 cross-panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.numeric import safe_ratio, signed_log
from panelrisk.functions.sql import with_sql_columns
from panelrisk.operators.lookback import LookbackSpec
from panelrisk.plans.study import FILINGS_PANEL, LABEL, MATRIX_KEYS, YEARLY_PANEL

# Statistics to compute for each measure, in feature matrix column order.
FINANCE_LOOKBACK = LookbackSpec(
    FILINGS_PANEL,
    last=(
        "f2d01",
        "f2d16",
        "f2a02",
        "f2a03",
        "total_expenses",
        "change_in_net_assets",
        "expendable_net_assets",
        "endowment_eoy",
        "operating_margin",
        "expenses_to_revenue",
        "assets_to_liabilities",
    ),
    mean=(
        "operating_margin",
        "expenses_to_revenue",
        "assets_to_liabilities",
        "reported_field_count",
    ),
    trend=("f2d16", "total_expenses", "expendable_net_assets"),
)
LOG_MEASURES = (
    "f2d16",
    "f2a02",
    "f2a03",
    "total_expenses",
    "expendable_net_assets",
    "endowment_eoy",
)
ENROLLMENT_LOOKBACK = LookbackSpec(
    YEARLY_PANEL,
    last=("total_enrollment", "undergrad_enrollment"),
    trend=("total_enrollment",),
)

_LATEST_ENROLLMENT = "total_enrollment__last"
_DERIVED_FINANCE_FEATURES = {
    **{f"log_{measure}": signed_log(f"{measure}__last") for measure in LOG_MEASURES},
    "tuition_dependence": safe_ratio("f2d01__last", "f2d16__last"),
}
_DERIVED_ENROLLMENT_FEATURES = {
    "undergrad_share__last": safe_ratio(
        "undergrad_enrollment__last", _LATEST_ENROLLMENT
    )
}
_CROSS_PANEL_FEATURES = {
    "endowment_per_student": safe_ratio("endowment_eoy__last", _LATEST_ENROLLMENT),
    "revenue_per_student": safe_ratio("f2d16__last", _LATEST_ENROLLMENT),
    "tuition_per_student": safe_ratio("f2d01__last", _LATEST_ENROLLMENT),
    "log_total_enrollment": signed_log(_LATEST_ENROLLMENT),
}

FINANCE_FEATURES = (*FINANCE_LOOKBACK.features, *_DERIVED_FINANCE_FEATURES)
ENROLLMENT_FEATURES = (*ENROLLMENT_LOOKBACK.features, *_DERIVED_ENROLLMENT_FEATURES)
FEATURES = (*FINANCE_FEATURES, *ENROLLMENT_FEATURES, *_CROSS_PANEL_FEATURES)


def build_finance_features(
    model_ready: DataFrame, as_of_years: Sequence[int]
) -> DataFrame:
    """Compute finance features, ``window_rows`` and ``last_year`` for each filer in a window."""
    return with_sql_columns(
        FINANCE_LOOKBACK.windows(model_ready, as_of_years), **_DERIVED_FINANCE_FEATURES
    )


def build_enrollment_features(
    enrollment: DataFrame, as_of_years: Sequence[int]
) -> DataFrame:
    """Compute enrollment features for each institution with headcounts in a lookback window."""
    return with_sql_columns(
        ENROLLMENT_LOOKBACK.windows(enrollment, as_of_years),
        **_DERIVED_ENROLLMENT_FEATURES,
    )


def join_member_features(members: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join features to cohort members; unmatched members get nulls."""
    return members.join(
        features.drop("window_rows", "last_year"), list(MATRIX_KEYS), "left"
    )


def with_enrollment_features(
    members: DataFrame, enrollment_features: DataFrame
) -> DataFrame:
    """Add enrollment and cross-panel features to members that already have finance features."""
    return with_sql_columns(
        join_member_features(members, enrollment_features), **_CROSS_PANEL_FEATURES
    )


def build_feature_matrix(
    members: DataFrame,
    model_ready: DataFrame,
    enrollment: DataFrame,
    as_of_years: Sequence[int],
    passthrough_columns: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Return the keys, features and ``passthrough_columns`` for members of the given cohorts.

    Both panels are first aggregated to one row per institution and as-of year, so the joins are
    one-to-one regardless of how many rows an institution has filed.
    """
    with_finance = join_member_features(
        members, build_finance_features(model_ready, as_of_years)
    )
    matrix = with_enrollment_features(
        with_finance, build_enrollment_features(enrollment, as_of_years)
    )
    return matrix.select(*MATRIX_KEYS, *FEATURES, *passthrough_columns)


def compute_enrollment_trends(enrollment: DataFrame) -> DataFrame:
    """Compute the trailing three-year trend of total enrollment for every institution and year."""
    measures = ("total_enrollment",)
    trends = LookbackSpec(
        YEARLY_PANEL, last=measures, mean=measures, trend=measures, count=measures
    ).windows(enrollment)
    return trends.filter("last_year = as_of_year").selectExpr(
        "unitid",
        "as_of_year AS survey_year",
        "int(total_enrollment__count) AS points",
        "total_enrollment__last AS last_total",
        "total_enrollment__mean3 AS mean_total",
        "total_enrollment__slope AS slope",
        "total_enrollment__pct3 AS pct_change",
    )

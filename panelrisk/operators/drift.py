"""Feature drift detection between training and scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.sql import array_of, columns, with_sql_columns
from panelrisk.operators.ordering import with_running_totals
from panelrisk.operators.reshape import unpivot_features


def distribution_shift(
    df: DataFrame, features: Sequence[str], is_recent: str
) -> DataFrame:
    """Compare each feature's distribution between rows matching ``is_recent`` and earlier rows.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance over non-null values: 0 for identical
    distributions, 1 for non-overlapping ones, and null if either sample is empty.
    """
    value_counts_df = (
        unpivot_features(with_sql_columns(df, _recent=is_recent), ["_recent"], features)
        .groupBy("feature_no", "value")
        .agg(*columns(earlier="count_if(NOT _recent)", recent="count_if(_recent)"))
    )
    cumulative_df = with_running_totals(
        value_counts_df,
        ["feature_no"],
        ["value"],
        old="if(value IS NULL, 0, earlier)",
        new="if(value IS NULL, 0, recent)",
    )
    return cumulative_df.groupBy(
        *columns(feature=f"{array_of(features)}[feature_no]")
    ).agg(
        *columns(
            earlier_missing_share="1 - try_divide(max(old_total), sum(earlier))",
            recent_missing_share="1 - try_divide(max(new_total), sum(recent))",
            ks_distance="max(abs(try_divide(old, old_total) - try_divide(new, new_total)))",
        )
    )

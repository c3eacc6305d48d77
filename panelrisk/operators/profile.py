"""Summary statistics for data profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from panelrisk.functions.numeric import scale_safe_aggregate
from panelrisk.functions.sql import columns, literal
from panelrisk.operators.quantiles import approximate_quantile, exact_quantiles
from panelrisk.operators.reshape import fill_missing_combinations


def value_counts(df: DataFrame, column: str, field_name: str) -> DataFrame:
    """Count rows per non-null value. Values are cast to string and labeled with ``field_name``."""
    counts_df = df.filter(f"{column} IS NOT NULL").groupBy(column).count()
    return counts_df.select(
        *columns(
            field=literal(field_name),
            field_value=f"string({column})",
            row_count="count",
        )
    )


def summarize_entities(df: DataFrame, entity_col: str, year_col: str) -> DataFrame:
    """Return the row count and first and last year per entity, including the null key."""
    agg_exprs = columns(
        row_count="count(*)",
        first_year=f"min({year_col})",
        last_year=f"max({year_col})",
    )
    return df.groupBy(entity_col).agg(*agg_exprs)


def summarize_stages(
    entity_summaries: Mapping[str, DataFrame], entity_col: str
) -> DataFrame:
    """Roll up ``summarize_entities`` output to row count, exact entity count and year range per stage."""
    stage_dfs = (
        df.select(
            *columns(stage=literal(stage)),
            entity_col,
            "row_count",
            "first_year",
            "last_year",
        )
        for stage, df in entity_summaries.items()
    )
    agg_exprs = columns(
        row_count="sum(row_count)",
        entities=f"count({entity_col})",
        first_year="min(first_year)",
        last_year="max(last_year)",
    )
    summary_df = reduce(DataFrame.union, stage_dfs).groupBy("stage").agg(*agg_exprs)
    return fill_missing_combinations(
        summary_df, ["row_count", "entities"], stage=list(entity_summaries)
    )


def _aggregate_per_measure(
    df: DataFrame, measures: Sequence[str], **templates: str
) -> DataFrame:
    """Aggregate to one row per measure in one pass. ``{0}`` is the placeholder for the measure."""
    fields_sql = ", ".join(
        f"{template} AS {name}" for name, template in templates.items()
    )
    structs_sql = ", ".join(
        f"struct({literal(m)} AS measure, {fields_sql.format(m)})" for m in measures
    )
    return df.selectExpr(f"array({structs_sql}) AS records").selectExpr(
        "inline(records)"
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per measure.

    ``df`` is scanned three times, so it should be materialized first.
    """
    stats_df = _aggregate_per_measure(
        df,
        measures,
        n="count({0})",
        mean_value=scale_safe_aggregate("avg", "{0}"),
        std_value=scale_safe_aggregate("stddev_samp", "{0}"),
        min_value="min({0})",
        max_value="max({0})",
    )
    unpivoted_df = df.unpivot([], list(measures), "measure", "value")
    quartiles_df = exact_quantiles(
        unpivoted_df, ["measure"], "value", 4, {"p25": 1, "p50": 2, "p75": 3}
    )
    return stats_df.join(quartiles_df, "measure", "left").select(
        "measure",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def approximate_quartiles(
    df: DataFrame, measures: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute quartiles within ``rank_error``, plus exact count, min and max, in one pass."""
    summary_df = _aggregate_per_measure(
        df,
        measures,
        n="count({0})",
        min_value="min({0})",
        q=approximate_quantile("{0}", "array(0.25D, 0.5D, 0.75D)", rank_error),
        max_value="max({0})",
    )
    return summary_df.selectExpr(
        "measure",
        "n",
        "min_value",
        "q[0] AS p25",
        "q[1] AS p50",
        "q[2] AS p75",
        "max_value",
    )

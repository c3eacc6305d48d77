"""Operators for deduplicating, merging and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.sql import (
    Constant,
    array_of,
    columns,
    with_sql_columns,
    literal,
)

# Group label for the grand total across all groups.
POOLED = "all"


def _one_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]
    deduped_df = df.groupBy(*key_cols).agg(
        *columns(_row=f"{agg_func}(struct({', '.join(fields)}))")
    )
    return deduped_df.select(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns)
    )


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return _one_row_per_key(df, key_cols, order_by, "min")


def last_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row."""
    return _one_row_per_key(df, key_cols, order_by, "max")


def merge_snapshots(
    current_df: DataFrame, prior_df: DataFrame, join_key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, taking the latest non-null value for each column.

    ``found_in`` is 'both', 'current' or 'prior'. Each snapshot must be unique on ``join_key``.
    """
    struct_expr = f"struct({', '.join(value_cols)})"
    joined_df = current_df.select(join_key, *columns(newer=struct_expr)).join(
        prior_df.select(join_key, *columns(older=struct_expr)), join_key, "full"
    )
    return joined_df.select(
        join_key,
        *columns(
            **{name: f"coalesce(newer.{name}, older.{name})" for name in value_cols},
            found_in="if(newer IS NULL, 'prior', if(older IS NULL, 'current', 'both'))",
        ),
    )


def unpivot_features(
    df: DataFrame, key_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features to long format: ``key_cols``, a 0-based ``feature_no`` and ``value``."""
    features_sql = ", ".join(f"`{name}`" for name in features)
    return df.selectExpr(
        *key_cols, f"posexplode(array({features_sql})) AS (feature_no, value)"
    )


def fill_missing_combinations(
    summary_df: DataFrame, count_cols: Sequence[str], **dimensions: Iterable[Constant]
) -> DataFrame:
    """Return one row per combination of dimension values, filling missing ``count_cols`` with 0."""
    grid_df = summary_df.sparkSession.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        grid_df = with_sql_columns(grid_df, **{name: f"explode({array_of(values)})"})
    joined_df = grid_df.join(summary_df, list(dimensions), "left")
    return with_sql_columns(
        joined_df, **{name: f"coalesce({name}, 0)" for name in count_cols}
    )


def with_pooled(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Emit each row twice, with ``output_col`` set to its group as a string and to ``POOLED``."""
    return with_sql_columns(
        df, **{output_col: f"explode(array(string({group_col}), {literal(POOLED)}))"}
    )


def ensure_pooled(
    summary_df: DataFrame, group_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Ensure a summary of ``with_pooled`` groups has a ``POOLED`` row, even for empty input."""
    default_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        *columns(**{group_col: literal(POOLED)}, **dict.fromkeys(count_cols, "0L"))
    )
    agg_exprs = {
        column: f"max({column})" for column in summary_df.columns if column != group_col
    }
    return (
        summary_df.unionByName(default_df, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(*columns(**agg_exprs))
    )

"""Grouped k-fold cross-validation, with all rows of an entity in the same fold.

A *fit* is one training run. Fit k trains on the rows outside fold k. ``FINAL_FIT`` matches no
fold, so it trains on every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from panelrisk.functions.sql import array_of, columns, with_sql_columns
from panelrisk.operators.ordering import with_row_number

FOLDS = (0, 1, 2, 3, 4)
FINAL_FIT = -1


def assign_folds(
    df: DataFrame, entity_col: str, num_folds: int = len(FOLDS)
) -> DataFrame:
    """Add ``group_rows`` and ``fold``, assigning entities round-robin by descending row count."""
    sizes_df = df.groupBy(entity_col).agg(*columns(group_rows="count(*)"))
    ranked_df = with_row_number(sizes_df, [], [desc("group_rows"), entity_col], "turn")
    folds_df = ranked_df.select(
        entity_col, "group_rows", *columns(fold=f"int((turn - 1) % {num_folds})")
    )
    return df.join(folds_df, entity_col)


def expand_training_sets(df: DataFrame, fit_ids: Sequence[int]) -> DataFrame:
    """Replicate each row for every fit that trains on it, adding a ``fit`` column."""
    return with_sql_columns(df, fit=f"explode({array_of(fit_ids)})").filter(
        "fit != fold"
    )


def class_weights(df: DataFrame, label_col: str, fit_ids: Sequence[int]) -> DataFrame:
    """Compute weights that correct for class imbalance, with one row per fit and binary label.

    ``tree_weight`` gives each class half of the total weight. ``network_weight`` is 1 for negatives
    and scales positives to the same total weight.
    """
    structs_sql = ", ".join(
        f"struct({fit_id} AS fit, {label} AS {label_col}, count_if(fold != {fit_id}) AS train_rows, "
        f"count_if(fold = {fit_id}) AS validation_rows, "
        f"count_if(fold != {fit_id} AND {label_col} = {label}) AS class_rows)"
        for fit_id in fit_ids
        for label in (0, 1)
    )
    counts_df = df.selectExpr(f"array({structs_sql}) AS classes").selectExpr(
        "inline(classes)"
    )
    positive_count = "greatest(class_rows, 1)"
    return with_sql_columns(
        counts_df,
        tree_weight="try_divide(train_rows, 2 * class_rows)",
        network_weight=f"if({label_col} = 0, 1D, (train_rows - {positive_count}) / {positive_count})",
    )

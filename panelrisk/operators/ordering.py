"""Distributed sorting, ranking and running totals for groups of any size.

A window function processes each group in a single task. These operators instead range-partition on
the full sort key, number or sum each partition independently, and add an offset from the preceding
partitions. Only the subtotals, one row per partition and group, are gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.operators.bounded import attach_summary
from panelrisk.storage import materialize

Order = Sequence[Column | str]

_SLICE_KEYS = ("_group", "_slice")
_GROUP_WINDOW = "OVER (PARTITION BY _group)"
_PRECEDING_SLICES_WINDOW = "OVER (PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_TOP_ROW_BUCKETS = 256


def sort_for_write(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows before a write. Unlike ``orderBy``, equal keys may span multiple partitions."""
    partitioned_df = with_sql_columns(
        df, _origin="spark_partition_id()"
    ).repartitionByRange(*sort_cols, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*sort_cols)


def _merged(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df.coalesce(num_partitions) if num_partitions else df


def _range_partition_and_sort(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    num_partitions: int | None = None,
    **extra_cols: Column,
) -> DataFrame:
    """Range-partition and sort, then materialize so the sampled range boundaries stay fixed."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed_df = with_sql_columns(
        sorted_df,
        _group=f"struct({', '.join(group_cols)})" if group_cols else "0",
        _slice="spark_partition_id()",
        _place="monotonically_increasing_id()",
    )
    return materialize(_merged(indexed_df.withColumns(extra_cols), num_partitions))


def _partition_running_sums(sum_cols: Sequence[str]) -> Column:
    """Return a struct of running sums within each partition, in the existing row order.

    A window function would not recognize the existing order and would shuffle and sort again.
    """

    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offsets = np.zeros((len(sum_cols), 1), np.int64)
        for batch in batches:
            values = np.array([field.to_numpy() for field in batch.flatten()], np.int64)
            yield pa.StructArray.from_arrays(
                list(offsets + values.cumsum(axis=1)), sum_cols
            )
            offsets += values.sum(axis=1, keepdims=True)

    return_schema = ", ".join(f"{name} bigint" for name in sum_cols)
    return arrow_udf(accumulate, return_schema).asNondeterministic()(struct(*sum_cols))


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. ``order_by`` should have no ties.

    If the data size is known, pass ``num_partitions`` to coalesce the intermediate results.
    """
    partitioned_df = _range_partition_and_sort(df, group_cols, order_by, num_partitions)
    sizes_df = partitioned_df.groupBy(*_SLICE_KEYS).agg(
        *columns(size="count(*)", first="min(_place)")
    )
    offsets_df = _merged(sizes_df, num_partitions).select(
        *_SLICE_KEYS,
        *columns(
            _shift=f"coalesce(sum(size) {_PRECEDING_SLICES_WINDOW}, 0) - first + 1"
        ),
    )
    return attach_summary(
        partitioned_df, _merged(offsets_df, num_partitions), _SLICE_KEYS
    ).select(*df.columns, *columns(**{output_col: "_place + _shift"}))


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, **value_exprs: str
) -> DataFrame:
    """Add per-group running totals of non-null integers. ``order_by`` should have no ties.

    Each ``name=expr`` adds ``name``, the sum up to and including the current row, and
    ``name_total``, the sum over the whole group.
    """
    sum_cols = list(value_exprs)
    partitioned_df = _range_partition_and_sort(
        with_sql_columns(df, **value_exprs),
        group_cols,
        order_by,
        _sums=_partition_running_sums(sum_cols),
    )
    # A partition may start with rows from other groups, whose sums must be subtracted.
    prefix_exprs = {
        f"_lead_{name}": f"min_by(_sums.{name} - {name}, _place)" for name in sum_cols
    }
    subtotals_df = partitioned_df.groupBy(*_SLICE_KEYS).agg(
        *columns(**{name: f"sum({name})" for name in sum_cols}, **prefix_exprs)
    )
    offset_exprs = {
        f"_shift_{name}": f"coalesce(sum({name}) {_PRECEDING_SLICES_WINDOW}, 0) - _lead_{name}"
        for name in sum_cols
    }
    total_exprs = {f"{name}_total": f"sum({name}) {_GROUP_WINDOW}" for name in sum_cols}
    offsets_df = subtotals_df.select(
        *_SLICE_KEYS, *columns(**offset_exprs, **total_exprs)
    )
    running_sum_exprs = {name: f"_sums.{name} + _shift_{name}" for name in sum_cols}
    return attach_summary(partitioned_df, offsets_df, _SLICE_KEYS).select(
        *df.columns, *columns(**running_sum_exprs), *total_exprs
    )


def top_rows(df: DataFrame, order_by: Order, limit: int, output_col: str) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task uses a heap instead of a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn(output_col, row_number)


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. ``order_by`` should have no ties."""

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(output_col, row_number).filter(
            f"{output_col} <= {limit}"
        )

    # Spark already applies the limit within each partition. Bucketing caps the input to each
    # group's final task, regardless of the number of upstream partitions.
    bucketed_df = with_sql_columns(
        df, _bucket=f"spark_partition_id() % {_TOP_ROW_BUCKETS}"
    )
    return rank_and_limit(
        rank_and_limit(bucketed_df, *group_cols, "_bucket"), *group_cols
    ).drop("_bucket")

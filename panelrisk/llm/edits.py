"""Remove byte ranges from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.llm.frames import with_lookup_column, unique_column_name
from panelrisk.llm.texts import to_valid_utf8

_RUNNING_WINDOW_PREFIX = (
    "PARTITION BY doc ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
)


def doc_key() -> Column:
    """Return the key joining ranges to documents. The text hash disambiguates duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def remove_byte_ranges(docs: DataFrame, ranges: DataFrame, count_col: str) -> DataFrame:
    """Remove byte ranges from ``text``, given as ``doc`` (see ``doc_key``), ``start`` and ``stop``.

    Ranges are UTF-8 byte offsets and may overlap. Each includes its trailing separator; a range
    that extends past the end of the text includes the preceding byte instead. Adds
    ``removed_spans``, the merged ranges in the original text, and a column named ``count_col``
    with the number of distinct input ranges.
    """
    with_max_stop = with_sql_columns(
        ranges.distinct(),
        reach=f"max(stop) OVER ({_RUNNING_WINDOW_PREFIX} 1 PRECEDING)",
    )
    merged_ranges = (
        with_sql_columns(
            with_max_stop,
            run=f"count_if(start > reach) OVER ({_RUNNING_WINDOW_PREFIX} CURRENT ROW)",
        )
        .groupBy("doc", "run")
        .agg(
            *columns(
                span="struct(min(start) AS start, max(stop) AS stop)", given="count(*)"
            )
        )
        .groupBy("doc")
        .agg(
            expr("struct(sort_array(collect_list(span)) AS spans, sum(given) AS given)")
        )
    )
    ranges_col = unique_column_name(docs, "cuts")
    bytes_col = unique_column_name(docs, "data")
    docs_with_ranges = with_lookup_column(
        docs, doc_key(), merged_ranges, ranges_col
    ).withColumn(
        bytes_col,
        when(col(ranges_col).isNotNull(), to_valid_utf8("text").cast("binary")),
    )
    clamped_span = (
        f"struct(greatest(s.start - 1, 0) AS start, length({bytes_col}) AS stop)"
    )
    spans = f"transform({ranges_col}.spans, s -> if(s.stop > length({bytes_col}), {clamped_span}, s))"
    retained_segments = f"""zip_with(
        array_prepend(removed_spans.stop, 0),
        array_append(removed_spans.start, length({bytes_col})),
        (first, last) -> string(substring({bytes_col}, first + 1, last - first))
    )"""
    return with_sql_columns(
        with_sql_columns(docs_with_ranges, removed_spans=f"coalesce({spans}, array())"),
        text=f"if({ranges_col} IS NULL, text, array_join({retained_segments}, ''))",
        **{count_col: f"coalesce({ranges_col}.given, 0)"},
    ).drop(ranges_col, bytes_col)

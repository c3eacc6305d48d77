"""Completeness metrics for the raw survey data, by year and by file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.calendar import utc_month
from panelrisk.functions.parsing import is_blank, parse_double
from panelrisk.functions.sql import columns, with_sql_columns, literal
from panelrisk.operators.reshape import ensure_pooled, with_pooled
from panelrisk.plans import enrollment, finance
from panelrisk.sources.raw_files import Header, SurveyFile, split_csv_line
from panelrisk.sources.tables import AMOUNT_COLUMNS, create_small_table

_ROW_COUNTS = {"row_count": "count(*)", "null_unitids": "count_if(unitid IS NULL)"}

# A theta sketch of the 2**13 smallest hashes has a standard error of 1.1% and takes 64 kB. Unlike
# Spark's HLL sketch, it gives the same estimate regardless of row order or partitioning.
_SKETCH_BITS = 13


def finance_by_year(filings: DataFrame) -> DataFrame:
    """Count numeric, blank and unparseable raw values per year and amount column in one pass."""
    count_structs = ", ".join(
        f"struct({literal(amount)} AS column_name, count({parse_double(amount)}) AS numbers, "
        f"count_if({is_blank(amount)}) AS blanks)"
        for amount in AMOUNT_COLUMNS
    )
    yearly_counts = filings.groupBy("survey_year").agg(
        *columns(**_ROW_COUNTS, tallies=f"array({count_structs})")
    )
    return yearly_counts.selectExpr("*", "inline(tallies)").selectExpr(
        "survey_year",
        "column_name",
        *_ROW_COUNTS,
        "numbers",
        "blanks",
        "row_count - numbers - blanks AS junk",
        "size(filter(tallies, tally -> tally.numbers > 0)) AS columns_with_data",
    )


def enrollment_by_year(headcounts: DataFrame) -> DataFrame:
    """Count raw rows, valid rows, panel rows and non-null headcounts per year."""
    row_counts = headcounts.groupBy("survey_year").agg(
        *columns(
            raw_rows="count(*)",
            null_unitids=_ROW_COUNTS["null_unitids"],
            kept_rows=f"count_if({enrollment.IS_VALID_ROW})",
        )
    )
    non_null_counts = count_non_null_headcounts(enrollment.build_wide_panel(headcounts))
    return row_counts.join(non_null_counts, "survey_year", "left").fillna(0)


def count_non_null_headcounts(panel: DataFrame) -> DataFrame:
    """Count enrollment panel rows and non-null values of each headcount column per year."""
    return panel.groupBy("survey_year").agg(
        *columns(
            panel_rows="count(*)",
            with_total="count(total_enrollment)",
            with_undergrad="count(undergrad_enrollment)",
            with_grad="count(grad_enrollment)",
        )
    )


def count_populated_amount_columns(typed_filings: DataFrame) -> DataFrame:
    """Count finance panel rows and value columns with any non-null data per year."""
    populated_count = " + ".join(
        f"int(count({name}) > 0)" for name in (*AMOUNT_COLUMNS, "f2fha")
    )
    return typed_filings.groupBy("survey_year").agg(
        *columns(**_ROW_COUNTS, columns_with_data=populated_count)
    )


def summarize_arrivals(typed_filings: DataFrame) -> DataFrame:
    """Summarize filing volume and completeness by UTC arrival month and survey year."""
    return (
        finance.with_quality_flags(typed_filings)
        .groupBy(*columns(received_month=utc_month("received_at")), "survey_year")
        .agg(
            *columns(
                **_ROW_COUNTS,
                complete_rows="count_if(unitid IS NOT NULL AND all_fields_reported)",
                mean_reported_fields="avg(reported_field_count) FILTER (WHERE unitid IS NOT NULL)",
            )
        )
    )


def estimate_distinct_institutions(df: DataFrame, survey: str) -> DataFrame:
    """Count rows and estimate distinct institutions per year, and overall by merging sketches."""
    yearly_sketches = df.groupBy("survey_year").agg(
        *columns(n="count(*)", sketch=f"theta_sketch_agg(unitid, {_SKETCH_BITS})")
    )
    estimate = f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS}))"
    aggregates = {"row_count": "sum(n)", "institutions": estimate}
    period_counts = (
        with_pooled(yearly_sketches, "survey_year", "period")
        .groupBy("period")
        .agg(*columns(**aggregates))
    )
    return ensure_pooled(period_counts, "period", list(aggregates)).select(
        *columns(survey=literal(survey)), "period", *aggregates
    )


def detect_schema_drift(
    files: Sequence[SurveyFile], headers: Sequence[Header], lines: DataFrame
) -> DataFrame:
    """Report position, padding and non-empty count per file for every column seen in its survey."""
    columns_by_survey = defaultdict(set)
    for file, header in zip(files, headers):
        columns_by_survey[file.survey].update(header.names)
    schema = {
        "file_no": "int",
        "place": "int",
        "file_name": "string",
        "survey": "string",
        "survey_year": "int",
        "column_name": "string",
        "padded": "boolean",
    }
    records = [
        (
            file_no,
            header.position(name),
            file.name,
            file.survey,
            file.year,
            name,
            name in header.padded,
        )
        for file_no, (file, header) in enumerate(zip(files, headers))
        for name in sorted(columns_by_survey[file.survey])
    ]
    layout = create_small_table(lines.sparkSession, schema, records)
    cell_counts = (
        lines.selectExpr(
            "file_no", f"posexplode({split_csv_line('line', headers)}) AS (place, cell)"
        )
        .groupBy("file_no", "place")
        .agg(*columns(reached="count(*)", filled="count_if(cell != '')"))
    )
    # Every non-empty line has a first cell, so max(reached) is the file's line count.
    return with_sql_columns(
        layout.join(cell_counts, ["file_no", "place"], "left"),
        column_no="place + 1",
        line_count="coalesce(max(reached) OVER (PARTITION BY file_no), 0)",
        filled_cells="coalesce(filled, 0)",
    ).select(
        "file_name",
        "survey",
        "survey_year",
        "column_name",
        "column_no",
        "padded",
        "line_count",
        "filled_cells",
    )

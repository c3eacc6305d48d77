"""Transform raw finance filings into reconciled measures with quality flags and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.functions.numeric import safe_ratio
from panelrisk.functions.parsing import is_blank, parse_double
from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.operators.reconcile import QualityFlags, Measure, trace_provenance
from panelrisk.sources.tables import AMOUNT_COLUMNS, FLAG_COLUMNS

LINE_KEYS = ("line_id", "unitid", "survey_year")
INGESTION_COUNTS = {
    "delivered_rows": "count(*)",
    "dropped_null_keys": "count_if(unitid IS NULL)",
}

FILE_SCHEMA = {
    "unitid": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    "f2fha": "int",
    **dict.fromkeys(FLAG_COLUMNS.values(), "string"),
}

# R means reported and A means corrected by an analyst; all other codes indicate imputation.
QUALITY_FLAGS = QualityFlags(FLAG_COLUMNS, reported_codes=("R", "A"))

MEASURES = {
    "f2d01": Measure("f2d01"),
    "f2d16": Measure("f2d16"),
    "f2a02": Measure("f2a02"),
    "f2a03": Measure("f2a03"),
    "total_expenses": Measure("f2i07", proxy=("f2b02",)),
    "change_in_net_assets": Measure("f2i03", proxy=("f2b04",)),
    "expendable_net_assets": Measure("f2i05", proxy=("f2a04", "f2a05b")),
}
ENDOWMENT_MEASURES = {
    "endowment_boy": Measure("f2h01"),
    "endowment_eoy": Measure("f2h02"),
}
PROXIED_MEASURES = {
    name: measure for name, measure in MEASURES.items() if measure.proxy
}
QUALITY_CHECKED_MEASURES = {
    **MEASURES,
    "endowment_eoy": ENDOWMENT_MEASURES["endowment_eoy"],
}

RATIOS = {
    "assets_to_liabilities": ("f2a02", "f2a03"),
    "operating_margin": ("change_in_net_assets", "f2d16"),
    "expenses_to_revenue": ("total_expenses", "f2d16"),
}
DERIVED_MEASURES = (*PROXIED_MEASURES, *RATIOS)


def parse_amounts(filings: DataFrame) -> DataFrame:
    """Parse any string amount columns as doubles; unparseable values become null."""
    string_columns = [
        name
        for name, dtype in filings.dtypes
        if name in AMOUNT_COLUMNS and dtype == "string"
    ]
    return with_sql_columns(
        filings, **{amount: parse_double(amount) for amount in string_columns}
    )


def parse_amounts_with_invalid_count(filings: DataFrame) -> DataFrame:
    """Return each filing's keys, parsed amounts and count of non-blank unparseable amounts."""
    non_blank_count = " + ".join(
        f"int(NOT {is_blank(amount)})" for amount in AMOUNT_COLUMNS
    )
    parsed_count = " + ".join(f"int({amount} IS NOT NULL)" for amount in AMOUNT_COLUMNS)
    typed_filings = parse_amounts(with_sql_columns(filings, written=non_blank_count))
    return typed_filings.select(
        *LINE_KEYS, *AMOUNT_COLUMNS, *columns(junk_cells=f"written - ({parsed_count})")
    )


def drop_null_unitids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``unitid``."""
    return df.filter("unitid IS NOT NULL")


def with_quality_flags(typed_filings: DataFrame) -> DataFrame:
    """Add a ``q_`` flag per checked measure, the number of checks passed and whether all passed."""
    checks = {
        f"q_{name}": measure.reported(QUALITY_FLAGS)
        for name, measure in QUALITY_CHECKED_MEASURES.items()
    }
    return with_sql_columns(
        with_sql_columns(typed_filings, **checks),
        reported_field_count=" + ".join(f"int({check})" for check in checks),
        all_fields_reported=" AND ".join(checks),
    )


def model_ready(typed_filings: DataFrame) -> DataFrame:
    """Compute measures, ratios and quality flags for each filing with a non-null ``unitid``.

    Duplicates are kept, and no shuffle is required.
    """
    measure_exprs = {
        name: measure.value()
        for name, measure in (MEASURES | ENDOWMENT_MEASURES).items()
    }
    ratio_exprs = {name: safe_ratio(*operands) for name, operands in RATIOS.items()}
    return with_sql_columns(
        with_sql_columns(
            with_quality_flags(drop_null_unitids(typed_filings)), **measure_exprs
        ),
        **ratio_exprs,
    ).select(
        *LINE_KEYS,
        *MEASURES,
        *RATIOS,
        *ENDOWMENT_MEASURES,
        *(f"q_{name}" for name in QUALITY_CHECKED_MEASURES),
        "reported_field_count",
        "all_fields_reported",
    )


def trace_measure_provenance(typed_filings: DataFrame) -> DataFrame:
    """Return the source field, and whether it was reported, for each filing and proxied measure."""
    return trace_provenance(
        drop_null_unitids(typed_filings), LINE_KEYS, PROXIED_MEASURES, QUALITY_FLAGS
    )

"""Pivot headcounts from one row per level of study to one row per institution and year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.functions.numeric import finite_or_null
from panelrisk.functions.sql import columns, with_sql_columns, is_in, null_unless
from panelrisk.functions.trends import first_non_null

FILE_SCHEMA = {
    "unitid": "bigint",
    "effylev": "int",
    "efytotlt": "double",
    "xeytotlt": "string",
}

# Level-of-study codes included in the panel.
TOTAL_LEVEL = 1
LEVELS = {
    "total_enrollment": TOTAL_LEVEL,
    "undergrad_enrollment": 2,
    "grad_enrollment": 4,
}

IS_VALID_ROW = f"unitid IS NOT NULL AND {is_in('effylev', LEVELS.values())}"
HAS_HEADCOUNT = f"coalesce({', '.join(LEVELS)}) IS NOT NULL"


def build_wide_panel(headcounts: DataFrame) -> DataFrame:
    """Pivot batch or streaming input, taking each level's first finite headcount in line order.

    Duplicate levels are never summed. The imputation flag comes from the row that supplied the
    total, falling back to the first total-level row. Years without any headcount are dropped.
    """
    valid_rows = with_sql_columns(
        headcounts.filter(IS_VALID_ROW), headcount=finite_or_null("efytotlt")
    )
    level_exprs = {
        name: first_non_null(null_unless(f"effylev = {code}", "headcount"), "line_id")
        for name, code in LEVELS.items()
    }
    flag_sort_key = null_unless(
        f"effylev = {TOTAL_LEVEL}", "struct(headcount IS NULL, line_id)"
    )
    return (
        valid_rows.groupBy("unitid", "survey_year")
        .agg(
            *columns(**level_exprs, xeytotlt_total=f"min_by(xeytotlt, {flag_sort_key})")
        )
        .filter(HAS_HEADCOUNT)
    )

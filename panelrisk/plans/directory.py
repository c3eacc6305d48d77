"""Closure status, scope filters and names from the institution register."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrisk.functions.parsing import parse_mdy_date
from panelrisk.functions.sql import columns, with_sql_columns, is_in_null_safe
from panelrisk.functions.trends import last_non_null
from panelrisk.operators.lookup import lookup_join
from panelrisk.operators.reshape import first_row_per_key, merge_snapshots
from panelrisk.sources.tables import SCHEMAS

FILE_SCHEMA = SCHEMAS["directory_current"]
DETAIL_COLUMNS = ("instnm", "stabbr", "control", "sector")

# Code values used in the register.
NOT_APPLICABLE = -2
INACTIVE = 3
PUBLIC_OR_FOR_PROFIT_SECTORS = (1, 3, 4, 6, 7, 9)
PUBLIC_OR_FOR_PROFIT_CONTROLS = (1, 3)
NONPROFIT_SECTORS = (2, 5, 8)

# Scope is defined by exclusion. Closed institutions tend to drop off the register, so requiring a
# nonprofit code would filter out most of the exits available for training.
EXCLUDED_BY_SECTOR = is_in_null_safe("sector", PUBLIC_OR_FOR_PROFIT_SECTORS)
EXCLUDED_BY_CONTROL = is_in_null_safe("control", PUBLIC_OR_FOR_PROFIT_CONTROLS)
IS_EXCLUDED = f"({EXCLUDED_BY_SECTOR} OR {EXCLUDED_BY_CONTROL})"

CLOSING_SIGNALS = ("closedat_set", "deathyr_set", "inactive")
STATUS_COLUMNS = ("closed_by_2024", "closed_date")


def with_status(register: DataFrame, null_date_is_set: bool = True) -> DataFrame:
    """Add the three closure signals, ``closed_by_2024`` (true if any is set) and ``closed_date``.

    Any closure date other than the ``NOT_APPLICABLE`` sentinel counts as set, including
    unparseable values and, by default, null.
    """
    with_signals = with_sql_columns(
        register,
        closedat_set=f"coalesce(trim(closedat) != '{NOT_APPLICABLE}', {null_date_is_set})",
        deathyr_set=f"coalesce(deathyr != {NOT_APPLICABLE}, false)",
        inactive=f"cyactive <=> {INACTIVE}",
    )
    return with_sql_columns(
        with_signals,
        closed_by_2024=" OR ".join(CLOSING_SIGNALS),
        closed_date=parse_mdy_date("closedat"),
    )


def _build_register_lookup(register: DataFrame) -> DataFrame:
    return with_status(register).selectExpr(
        "unitid", *DETAIL_COLUMNS, "act", *STATUS_COLUMNS, "true AS in_hd2024"
    )


def _mark_unlisted_as_closed(joined: DataFrame) -> DataFrame:
    return with_sql_columns(
        joined,
        closed_by_2024="coalesce(closed_by_2024, true)",
        in_hd2024="in_hd2024 IS NOT NULL",
    )


def join_register(institutions: DataFrame, register: DataFrame) -> DataFrame:
    """Join details and status to one row per institution, marking unmatched rows as closed."""
    return _mark_unlisted_as_closed(
        institutions.join(_build_register_lookup(register), "unitid", "left")
    )


def label_filings(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Like ``join_register``, but for filings, which may be heavily skewed on ``unitid``."""
    return _mark_unlisted_as_closed(
        lookup_join(filings, _build_register_lookup(register), "unitid")
    )


def merge_editions(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Merge the current and prior editions so that delisted institutions keep their names."""
    return merge_snapshots(current, prior, "unitid", DETAIL_COLUMNS)


def get_latest_names(labeled_panel: DataFrame) -> DataFrame:
    """Return each institution's latest non-null name and state, row count and last year."""
    latest_exprs = {
        name: last_non_null(name, "survey_year") for name in ("instnm", "stabbr")
    }
    return labeled_panel.groupBy("unitid").agg(
        *columns(**latest_exprs, panel_rows="count(*)", last_year="max(survey_year)")
    )


def build_register(lines: DataFrame) -> DataFrame:
    """Drop null IDs from an edition's file and deduplicate on ``unitid``, keeping the first row."""
    valid_rows = lines.filter("unitid IS NOT NULL").select("line_id", *FILE_SCHEMA)
    return first_row_per_key(valid_rows, ["unitid"], ["line_id"]).drop("line_id")

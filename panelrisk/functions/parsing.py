"""Strict parsers for raw strings. Malformed values become null instead of raising an error."""

from __future__ import annotations

from panelrisk.functions.numeric import finite_or_null
from panelrisk.functions.sql import null_unless

# A plain cast would also accept '1d', '12f', '0x1p3' and 'Infinity'.
DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"^-?[0-9]++\z"
MDY_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Dates outside this year range are placeholders, such as 12/31/9999.
VALID_YEAR_RANGE = (1678, 2261)


def parse_double(text: str) -> str:
    """Parse a decimal string as a finite double, allowing padding, a sign and an exponent."""
    return finite_or_null(
        null_unless(f"{text} RLIKE r'{DECIMAL_PATTERN}'", f"double({text})")
    )


def parse_integer(text: str, integer_type: str) -> str:
    """Parse an integer that fits ``integer_type``: '12.0' becomes 12 and '12.5' becomes null."""
    # Cast through DECIMAL to avoid losing precision on ids above 2**53.
    decimal_expr = f"try_cast({text} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {integer_type})
        WHEN {parse_double(text)} % 1 = 0 AND {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {integer_type})
    END"""


def parse_as_type(text: str, data_type: str) -> str:
    """Parse a CSV field as ``string``, ``double``, ``int`` or ``bigint``; empty fields are null."""
    if data_type == "string":
        return f"nullif({text}, '')"
    if data_type == "double":
        return parse_double(text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    raise ValueError(f"cells cannot be read as {data_type}")


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or contains only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def parse_mdy_date(text: str) -> str:
    """Parse the entire untrimmed string as a month/day/year date, e.g. 5/1/2019 or 05/01/2019."""
    min_year, max_year = VALID_YEAR_RANGE
    return null_unless(
        f"{text} RLIKE r'{MDY_DATE_PATTERN}' AND right({text}, 4) BETWEEN '{min_year}' AND '{max_year}'",
        f"try_cast(regexp_replace({text}, r'{MDY_DATE_PATTERN}', '$3-$1-$2') AS DATE)",
    )

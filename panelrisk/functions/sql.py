"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Constant = str | int | float | None

# Full-partition frame for a window that is ordered only to share a sort with other windows.
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal. Use ``F.lit`` for strings that come from data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D" if isinstance(value, float) else str(value)


def array_of(values: Iterable[Constant]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[Constant]) -> str:
    """Build a SQL ``IN`` filter that supports predicate pushdown."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def is_in_null_safe(value: str, choices: Iterable[Constant]) -> str:
    """Build a null-safe ``IN`` predicate that returns false instead of null for a null value."""
    return f"({' OR '.join(f'{value} <=> {literal(choice)}' for choice in choices)})"


def null_unless(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"

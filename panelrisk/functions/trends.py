"""Aggregate expressions for short time series. All of them ignore null values.

Each keeps constant-size state per group and supports partial aggregation, so groups of any size are
reduced before the shuffle, and the same expressions work in batch and streaming queries.
"""

from __future__ import annotations

from typing import NamedTuple

from panelrisk.functions.numeric import safe_ratio
from panelrisk.functions.sql import null_unless

# Totals are scaled down by this factor to prevent overflow. A power of two loses no precision.
_UNIT = f"{2.0**80}D"


class MeasureSummary(NamedTuple):
    """Summary expressions for a measure in a single observation or a pre-aggregated row."""

    first: str
    last: str
    low: str
    high: str
    total: str
    size: str

    @classmethod
    def of_value(cls, value: str) -> MeasureSummary:
        """Summarize a single observation, which may be null."""
        return cls(*[value] * 4, f"({value} / {_UNIT})", f"if({value} IS NULL, 0D, 1D)")

    @classmethod
    def of_group(cls, value: str, order_by: str) -> MeasureSummary:
        """Build the expressions that aggregate a group of observations into one row."""
        endpoints = first_non_null(value, order_by), last_non_null(value, order_by)
        min_max = f"min({value})", f"max({value})"
        return cls(
            *endpoints, *min_max, f"sum({value} / {_UNIT})", f"double(count({value}))"
        )


def first_non_null(value: str, order_by: str) -> str:
    """Return the first non-null value when sorted by ``order_by``."""
    return f"min_by({value}, {null_unless(f'{value} IS NOT NULL', order_by)})"


def last_non_null(value: str, order_by: str) -> str:
    """Return the last non-null value when sorted by ``order_by``."""
    return f"max_by({value}, {null_unless(f'{value} IS NOT NULL', order_by)})"


def mean(measure: MeasureSummary) -> str:
    """Return the mean, or null if there are no values."""
    return safe_ratio(f"sum({measure.total})", f"sum({measure.size}) / {_UNIT}")


def slope(measure: MeasureSummary, time: str) -> str:
    """Return the least-squares slope of the measure over time.

    The result is null with fewer than two distinct times, and exactly 0 for a constant measure.
    ``time`` should be a small integer, such as the offset from the as-of year. The sums are then
    exact for integer amounts, whereas ``regr_slope`` has rounding error that depends on row order.
    """
    n = f"sum({measure.size})"
    sum_y = f"sum({measure.total})"
    sum_x = f"sum({measure.size} * {time})"
    sum_xy = f"sum({measure.total} * {time})"
    denominator = f"({n} * sum({measure.size} * {time} * {time}) - {sum_x} * {sum_x})"
    slope_expr = safe_ratio(
        f"{n} * {sum_xy} - {sum_x} * {sum_y}", f"{denominator} / {_UNIT}"
    )
    return null_unless(
        f"{denominator} > 0",
        f"if(min({measure.low}) = max({measure.high}), 0D, {slope_expr})",
    )


def relative_change(measure: MeasureSummary, order_by: str) -> str:
    """Return (last - first) / |first|, or null if there are fewer than two values or first is 0."""
    first = first_non_null(measure.first, order_by)
    last = last_non_null(measure.last, order_by)
    return null_unless(
        f"sum({measure.size}) > 1", safe_ratio(f"{last} - {first}", f"abs({first})")
    )

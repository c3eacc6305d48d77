"""Reconcile measures reported directly in some years and derived from component fields in others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelrisk.functions.numeric import finite_or_null
from panelrisk.functions.sql import is_in_null_safe, literal


@dataclass(frozen=True)
class QualityFlags:
    """The quality flag column for each field, and the codes that mark a value as reported."""

    of_field: Mapping[str, str]
    reported_codes: tuple[str, ...]

    def all_reported(self, *fields: str) -> str:
        """Build a non-null SQL predicate that checks all ``fields`` are flagged as reported.

        Only the flags are checked, so a null value can still count as reported.
        """
        conditions = (
            is_in_null_safe(self.of_field[field], self.reported_codes)
            for field in fields
        )
        return f"({' AND '.join(conditions)})"

    def names(self, *fields: str) -> str:
        return literal("+".join(self.of_field[field] for field in fields))


@dataclass(frozen=True)
class Measure:
    """A field that falls back to the sum of its ``proxy`` fields when null."""

    field: str
    proxy: tuple[str, ...] = ()

    def _either(self, direct_expr: str, proxy_expr: str) -> str:
        return (
            f"if({self.field} IS NULL, {proxy_expr}, {direct_expr})"
            if self.proxy
            else direct_expr
        )

    def value(self) -> str:
        return self._either(self.field, finite_or_null(" + ".join(self.proxy)))

    def is_proxy(self) -> str:
        return self._either("false", "true")

    def reported(self, flags: QualityFlags) -> str:
        """Build a SQL predicate that checks all of the value's source fields were reported."""
        return self._either(
            flags.all_reported(self.field), flags.all_reported(*self.proxy)
        )

    def source_flag(self, flags: QualityFlags) -> str:
        """Build a SQL expression for the names of the flag columns checked by ``reported``."""
        return self._either(flags.names(self.field), flags.names(*self.proxy))


def trace_provenance(
    df: DataFrame,
    key_cols: Sequence[str],
    measures: Mapping[str, Measure],
    flags: QualityFlags,
) -> DataFrame:
    """Return one row per input row and measure, with its amount and source field lineage."""
    structs_sql = ", ".join(
        f"""struct({literal(name)} AS measure, {measure.value()} AS amount,
            {measure.is_proxy()} AS is_proxy, {measure.source_flag(flags)} AS source_flag,
            {measure.reported(flags)} AS reported)"""
        for name, measure in measures.items()
    )
    return df.selectExpr(*key_cols, f"inline_outer(array({structs_sql}))")

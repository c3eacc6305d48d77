"""Exits, point-in-time cohorts and forward-looking labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelrisk.functions.sql import columns, with_sql_columns, null_unless

AS_OF = "as_of_year"


@dataclass(frozen=True)
class PanelKeys:
    """The key columns of a panel. ``sequence`` orders an entity's rows within one year."""

    entity: str
    year: str
    sequence: str | None = None

    @property
    def chronology(self) -> str:
        """SQL expression that sorts an entity's rows chronologically."""
        return f"struct({self.year}, {self.sequence})" if self.sequence else self.year


def entity_history(
    rows: DataFrame,
    panel_keys: PanelKeys,
    as_of_years: Sequence[int] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Return one row per non-null entity with ``last_year``, ``present_in`` and ``agg_exprs``.

    ``present_in`` has one element per as-of year: the year if the entity has a row in it, else null.
    """
    years_sql = ", ".join(
        null_unless(f"bool_or({panel_keys.year} = {year})", str(year))
        for year in as_of_years
    )
    presence_exprs = {
        "last_year": f"max({panel_keys.year})",
        "present_in": f"array({years_sql})::ARRAY<INT>",
    }
    valid_df = rows.filter(f"{panel_keys.entity} IS NOT NULL")
    return valid_df.groupBy(panel_keys.entity).agg(
        *columns(**presence_exprs, **agg_exprs)
    )


def exit_year(has_exited: str, exit_date: str = "date(NULL)") -> str:
    """Build SQL for the year of ``exit_date``, falling back to ``last_year + 1`` if ``has_exited``."""
    return f"coalesce(year({exit_date}), {null_unless(has_exited, 'last_year + 1')})"


def build_at_risk_cohorts(history_df: DataFrame) -> DataFrame:
    """Return one row per entity and as-of year in which it was present and had not yet exited.

    ``history_df`` is the output of ``entity_history`` with an added ``exit_year`` column.
    """
    exploded_df = with_sql_columns(history_df, **{AS_OF: "explode(present_in)"}).drop(
        "present_in"
    )
    return exploded_df.filter(
        f"{AS_OF} IS NOT NULL AND (exit_year IS NULL OR exit_year > {AS_OF})"
    )


def horizon_label(horizon: int | str, observed_through: int) -> str:
    """Build the label SQL: 1 for an exit within the horizon, else 0.

    The label is null if the horizon extends past ``observed_through``.
    """
    end_year = f"{AS_OF} + {horizon}"
    return null_unless(
        f"{end_year} <= {observed_through}", f"if(exit_year <= {end_year}, 1, 0)"
    )

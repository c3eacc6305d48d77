"""Lookback features over the calendar years up to and including an as-of year.

Rows are pre-aggregated to one per entity and year, which removes entity skew. Each row is then
exploded to the as-of years whose window contains it, so a single aggregation covers all cohorts.
This avoids a range join, and years outside every window are filtered out at scan time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelrisk.functions import trends
from panelrisk.functions.sql import array_of, columns, with_sql_columns, is_in
from panelrisk.functions.trends import MeasureSummary
from panelrisk.operators.cohorts import AS_OF, PanelKeys


def _summary_column_names(measure: str) -> MeasureSummary:
    return MeasureSummary(*(f"_{measure}_{field}" for field in MeasureSummary._fields))


@dataclass(frozen=True)
class LookbackSpec:
    """The statistics to compute for each measure over a lookback window of ``years`` years.

    A panel without a ``sequence`` must have at most one row per entity and year.
    """

    panel: PanelKeys
    last: tuple[str, ...] = ()
    mean: tuple[str, ...] = ()
    trend: tuple[str, ...] = ()
    count: tuple[str, ...] = ()
    years: int = 3

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names, in output order."""
        return tuple(self._aggregates(MeasureSummary.of_value, self.panel.year))

    def windows(
        self, df: DataFrame, as_of_years: Sequence[int] | None = None
    ) -> DataFrame:
        """Compute features per entity and as-of year (default: all years), omitting empty windows.

        The result also includes ``window_rows`` and ``last_year``, the window's latest year with data.
        """
        panel = self.panel
        if as_of_years is not None:
            required_years = {
                year - lag for year in as_of_years for lag in range(self.years)
            }
            df = df.filter(is_in(panel.year, sorted(required_years)))

        # Skip pre-aggregation for streams, which allow only one aggregation without a watermark.
        summary_fn = MeasureSummary.of_value
        order_by = panel.chronology
        row_count_expr = "count(*)"
        if not df.isStreaming:
            if panel.sequence:
                df = self._condense(df)
                summary_fn = _summary_column_names
                order_by = panel.year
                row_count_expr = "sum(_rows)"
            df = df.repartition(panel.entity)

        offsets_df = with_sql_columns(
            df, _offset=f"explode({array_of(range(1 - self.years, 1))})"
        )
        windowed_df = with_sql_columns(offsets_df, **{AS_OF: f"{panel.year} - _offset"})
        if as_of_years is not None:
            windowed_df = windowed_df.filter(is_in(AS_OF, as_of_years))
        return windowed_df.groupBy(panel.entity, AS_OF).agg(
            *columns(
                **self._aggregates(summary_fn, order_by),
                window_rows=row_count_expr,
                last_year=f"max({panel.year})",
            )
        )

    def _condense(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per entity and year. The optimizer prunes unused aggregates."""
        partial_aggs = {}
        for measure in (*self.last, *self.mean, *self.trend):
            agg_exprs = MeasureSummary.of_group(measure, self.panel.sequence)
            partial_aggs.update(zip(_summary_column_names(measure), agg_exprs))
        grouped = df.groupBy(self.panel.entity, self.panel.year)
        return grouped.agg(*columns(**partial_aggs, _rows="count(*)"))

    def _aggregates(
        self, summary_fn: Callable[[str], MeasureSummary], order_by: str
    ) -> dict[str, str]:
        years = self.years
        return {
            **{
                f"{m}__last": trends.last_non_null(summary_fn(m).last, order_by)
                for m in self.last
            },
            **{f"{m}__mean{years}": trends.mean(summary_fn(m)) for m in self.mean},
            **{
                f"{m}__slope": trends.slope(summary_fn(m), "_offset")
                for m in self.trend
            },
            **{
                f"{m}__pct{years}": trends.relative_change(summary_fn(m), order_by)
                for m in self.trend
            },
            **{f"{m}__count": f"bigint(sum({summary_fn(m).size}))" for m in self.count},
        }

"""Collect and broadcast helpers with row limits. Rows leave the executors only through these."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from panelrisk.storage import materialize

# Summary tables have a few narrow columns, so this is at most tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return rows


def attach_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join each row to its group's row in ``summary_df`` using null-safe equality.

    The summary is broadcast if it has at most ``max_broadcast_rows`` rows, which avoids shuffling
    ``df``. Larger summaries use a shuffle join, where adaptive query execution handles skew.
    """
    aliases = {name: f"_summary_{name}" for name in join_keys}
    summary_df = materialize(summary_df.withColumnsRenamed(aliases))
    if summary_df.count() <= max_broadcast_rows:
        summary_df = broadcast(summary_df)
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in aliases.items()
    )
    return df.join(summary_df, expr(join_condition)).drop(*aliases.values())

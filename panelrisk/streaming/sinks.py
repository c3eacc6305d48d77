"""Restartable streaming sinks. Checkpoints are stored in the workspace alongside the target table.

Without ``every``, a query processes the available data and stops. With a trigger interval such as
``"5 minutes"``, it keeps running.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelrisk.functions.sql import columns
from panelrisk.sources.workspace import Workspace


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and the table it maintains."""

    name: str
    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def upsert(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
    count_exprs: Mapping[str, str] | None = None,
) -> LiveTable:
    """Upsert each micro-batch after applying ``transform``, and report any ``count_exprs`` totals.

    For a streaming aggregation, each micro-batch contains the full current value of every updated
    group, so replaying a batch is idempotent.
    """
    table = workspace.keyed_table(name, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch_df))
        if count_exprs:
            _add_to_report(
                workspace,
                name,
                batch_id,
                batch_df.agg(*columns(**count_exprs)).first().asDict(),
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", workspace.path(f"_progress/{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return LiveTable(
        name, writer.outputMode("update").foreachBatch(upsert_batch).start(), table.read
    )


def _add_to_report(
    workspace: Workspace, name: str, batch_id: int, counts: Mapping[str, int]
) -> None:
    """Update the running totals, stored per batch so that a replay is not double-counted."""
    totals = Counter(*workspace.read_report(f"{name}/{batch_id - 1}"))
    totals.update(counts, batches=1)
    for report_name in (f"{name}/{batch_id}", name):
        workspace.record(report_name, [dict(totals)])

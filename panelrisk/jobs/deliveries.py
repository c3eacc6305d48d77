"""Incremental loads of new survey years and revised returns.

Both jobs are idempotent: they can be interrupted at any point and rerun with the same delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.operators.bounded import collect_at_most
from panelrisk.operators.reshape import last_row_per_key
from panelrisk.plans import finance, labels
from panelrisk.sources.tables import AMOUNT_COLUMNS
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import compute_content_digest, materialize

YEARLY_PANEL = "model_ready_by_year"
EXIT_YEARS = "exit_years"
CURRENT_RETURNS = "current_returns"
SEEN_LINES = "seen_lines"
DELIVERIES = "deliveries"
MAX_YEARS = 10_000

RETURN_KEYS = ("unitid", "survey_year")
_RECENCY_ORDER = ("received_at", "line_id")


def add_survey_years(
    filings: DataFrame, register: DataFrame, workspace: Workspace
) -> DataFrame:
    """Append raw filings (full years or late-arriving rows) and update the filers' exit years.

    Existing data is not rewritten. Returns every stored institution with its last filing year and
    exit year before and after the delivery. Replaying a delivery changes nothing and returns the
    original result.
    """
    table = workspace.keyed_table(EXIT_YEARS, ["unitid"])
    delivery_id = compute_content_digest(filings, register)
    report_name = f"{EXIT_YEARS}/{delivery_id}"
    (versions,) = workspace.read_report(report_name) or [{"before": table.version()}]

    incoming = labels.history(filings, register)
    empty_exits = labels.get_in_scope_exits(incoming).limit(0)
    snapshot = (
        table.read(version=versions["before"]) if versions["before"] else empty_exits
    )
    previous = snapshot.selectExpr(
        "unitid", "last_year AS previous_last_year", "exit_year AS previous_exit_year"
    )
    if "after" not in versions:
        workspace.record(report_name, [versions])
        _append_new_lines(
            finance.model_ready(finance.parse_amounts(filings)), delivery_id, workspace
        )
        incoming = materialize(incoming)
        existing = (
            table.read(matching=incoming.select("unitid"))
            if table.exists()
            else empty_exits
        )
        joined = incoming.join(
            existing.selectExpr("unitid", "last_year AS known"), "unitid", "left"
        )
        updated = with_sql_columns(joined, last_year="greatest(last_year, known)")
        table.upsert(labels.get_in_scope_exits(updated).select(*labels.EXIT_COLUMNS))
        versions["after"] = table.version()
        workspace.record(report_name, [versions])

    change_kind = """CASE
        WHEN previous_last_year IS NULL THEN 'inserted'
        WHEN last_year = previous_last_year AND exit_year <=> previous_exit_year THEN 'unchanged'
        ELSE 'updated'
    END"""
    comparison = table.read(version=versions["after"]).join(previous, "unitid", "left")
    return comparison.select(
        *previous.columns, "last_year", "exit_year", *columns(change_kind=change_kind)
    )


def _append_new_lines(panel: DataFrame, delivery_id: str, workspace: Workspace) -> None:
    """Write the delivery to its own partition, skipping rows already loaded by other deliveries."""
    root = workspace.location(YEARLY_PANEL)
    if root.exists():
        years = collect_at_most(
            panel.select("survey_year").distinct(), MAX_YEARS, "the year list"
        )
        reader = workspace.spark.read.schema(
            "line_id bigint, survey_year int, delivery string"
        )
        year_filter = col("survey_year").isin([year for (year,) in years])
        existing = reader.parquet(root.path).filter(
            year_filter & (col("delivery") != delivery_id)
        )
        panel = panel.join(
            existing.select("line_id").distinct(), "line_id", "left_anti"
        )
    writer = panel.write.partitionBy("survey_year")
    writer.parquet((root / f"delivery={delivery_id}").path, mode="overwrite")


def upsert_revised_returns(filings: DataFrame, workspace: Workspace) -> None:
    """Upsert raw filings, keeping the latest return for each institution and year.

    The most recently received return replaces the entire row, regardless of delivery order.
    ``versions`` is recomputed from a table of all distinct lines seen, so duplicates and replays do
    not count as revisions. Delivered and dropped row counts are reported for each distinct delivery
    and in total.
    """
    count_exprs = finance.INGESTION_COUNTS
    workspace.report(
        f"{DELIVERIES}/{compute_content_digest(filings)}",
        filings.agg(*columns(**count_exprs)),
    )
    records = workspace.read_reports(DELIVERIES)
    totals = {name: sum(record[name] for record in records) for name in count_exprs}
    workspace.record(DELIVERIES, [{"deliveries": len(records), **totals}])

    parsed = finance.parse_amounts(finance.drop_null_unitids(filings))
    seen_lines = workspace.keyed_table(SEEN_LINES, [*RETURN_KEYS, "line_id"])
    seen_lines.upsert(parsed.select(*seen_lines.keys).distinct())

    incoming = parsed.select(*RETURN_KEYS, *_RECENCY_ORDER, *AMOUNT_COLUMNS)
    latest = materialize(last_row_per_key(incoming, RETURN_KEYS, _RECENCY_ORDER))
    affected_keys = latest.select(*RETURN_KEYS)
    returns_table = workspace.keyed_table(CURRENT_RETURNS, RETURN_KEYS)
    if returns_table.exists():
        candidates = latest.unionByName(
            returns_table.read(matching=affected_keys).drop("versions")
        )
        latest = last_row_per_key(candidates, RETURN_KEYS, _RECENCY_ORDER)
    version_counts = (
        seen_lines.read(matching=affected_keys)
        .groupBy(*RETURN_KEYS)
        .agg(*columns(versions="count(*)"))
    )
    returns_table.upsert(latest.join(version_counts, list(RETURN_KEYS)))


def read_current_returns(workspace: Workspace) -> DataFrame:
    """Read the table of latest returns maintained by ``upsert_revised_returns``."""
    current_returns = workspace.keyed_table(CURRENT_RETURNS, RETURN_KEYS).read()
    return current_returns.select(*RETURN_KEYS, "line_id", "versions", *AMOUNT_COLUMNS)

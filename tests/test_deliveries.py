from __future__ import annotations

from pathlib import Path

import pytest

from panelrisk.jobs import deliveries
from panelrisk.queries.inputs import Inputs
from panelrisk.queries.statements import load_statement
from panelrisk.sources.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_queries,
    run_statement,
    stored,
)


def test_year_delivery_is_idempotent_and_preserves_other_partitions(
    spark, odd_data, workspace
):
    inputs = Inputs(spark, odd_data)
    panel_path = Path(workspace.path(deliveries.YEARLY_PANEL))

    def load_years(year_filter: str):
        filings = inputs.filings().filter(year_filter)
        return deliveries.add_survey_years(filings, inputs.register(), workspace)

    load_years("survey_year != 2021")
    initial_files = set(panel_path.rglob("*.parquet"))
    changes = collect_sorted(load_years("survey_year = 2021"))
    files_before_replay = set(Path(workspace.root.path).rglob("*.parquet"))

    assert collect_sorted(load_years("survey_year = 2021")) == changes
    assert "updated" in {row[-1] for row in changes}
    assert initial_files < set(panel_path.rglob("*.parquet"))
    assert files_before_replay == set(Path(workspace.root.path).rglob("*.parquet"))
    assert (
        workspace.read(deliveries.YEARLY_PANEL).count() == inputs.model_ready().count()
    )
    exits = workspace.keyed_table(deliveries.EXIT_YEARS, ["unitid"]).read()
    assert_same_rows(
        exits.toArrow(), run_statement(load_statement("exit_years"), odd_data)
    )


def test_late_arriving_data_does_not_drop_or_duplicate_rows(spark, odd_data, workspace):
    inputs = Inputs(spark, odd_data)
    is_late = "survey_year = 2020 AND line_id % 5 = 0"
    assert inputs.model_ready().filter(is_late).count()
    for batch_filter in (f"NOT ({is_late})", is_late, "survey_year = 2020"):
        deliveries.add_survey_years(
            inputs.filings().filter(batch_filter), inputs.register(), workspace
        )
    expected = inputs.model_ready()
    actual = workspace.read(deliveries.YEARLY_PANEL).select(*expected.columns)
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_delivery_queries_are_idempotent_in_shared_workspace(
    spark, sample_data, workspace
):
    query_names = ["add_survey_year", "upsert_revised_filings"]
    filings = stored("finance_filings", sample_data)
    expected_counts = {
        "delivered_rows": len(filings),
        "dropped_null_keys": filings.unitid.isna().sum(),
    }
    for _ in range(2):
        futures = run_queries(
            spark,
            sample_data,
            query_names,
            dict.fromkeys(query_names, workspace.root.path),
        )
        for name, future in futures.items():
            assert_same_rows(
                future.result(), run_statement(load_statement(name), sample_data)
            )
        assert workspace.read_report(deliveries.DELIVERIES) == [
            {"deliveries": 2, **expected_counts}
        ]


def test_upsert_handles_out_of_order_batches_and_retry_after_failure(
    spark, odd_data, workspace
):
    filings = Inputs(spark, odd_data).filings()
    newer_batch = filings.filter("received_at >= '2020'")
    older_batch = filings.filter("received_at < '2022'")
    deliveries.upsert_revised_returns(newer_batch, workspace)

    original_upsert = KeyedTable.upsert

    def fail_on_current_returns(table, df):
        if table.location.path.endswith(deliveries.CURRENT_RETURNS):
            raise InterruptedError
        original_upsert(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_current_returns)
        deliveries.upsert_revised_returns(older_batch, workspace)
    deliveries.upsert_revised_returns(older_batch, workspace)

    expected = run_statement(load_statement("upsert_revised_filings"), odd_data)
    assert_same_rows(deliveries.read_current_returns(workspace).toArrow(), expected)

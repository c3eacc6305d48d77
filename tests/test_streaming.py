"""Tests that streaming results match batch results across restarts, regardless of arrival order."""

from __future__ import annotations

import shutil
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelrisk.queries.inputs import Inputs
from panelrisk.queries.statements import load_statement
from panelrisk.sources.keyed_table import KeyedTable
from panelrisk.sources.tables import table_path
from panelrisk.sources.workspace import Workspace
from panelrisk.streaming import live
from panelrisk.streaming.sinks import LiveTable
from panelrisk.streaming.sources import replay_table, watch_folder
from tests.support import assert_same_rows, run_queries, run_statement, stored

STREAMED_TABLES = ("finance_filings", "enrollment_counts")
STREAMS = {
    "stream_model_ready_panel": lambda df, _, workspace: live.model_ready_panel(
        df, workspace
    ),
    "stream_enrollment_panel": lambda df, _, workspace: live.maintain_enrollment_panel(
        df, workspace
    ),
    "stream_exit_years": lambda df, inputs, workspace: live.exit_years(
        df, inputs.register(), workspace
    ),
    "stream_forward_scores": lambda df, inputs, workspace: live.maintain_forward_scores(
        df, inputs.enrollment(), inputs.register(), inputs.supplied_model(), workspace
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_has_no_missing_or_duplicate_rows(
    spark, odd_data, workspace, tmp_path, name
):
    table_name = "enrollment_counts" if "enrollment" in name else "finance_filings"
    shuffled_table = pq.read_table(table_path(odd_data, table_name))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    midpoint = shuffled_table.num_rows // 2
    for batch_index, batch in enumerate(
        [shuffled_table[:midpoint], shuffled_table[midpoint:]]
    ):
        pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
        stream_df = watch_folder(spark, str(landing_dir), table_name, files_per_batch=1)
        result_df = STREAMS[name](
            stream_df, Inputs(spark, odd_data), workspace
        ).finish()
    assert_same_rows(result_df.toArrow(), run_statement(load_statement(name), odd_data))


def test_batch_that_fails_after_upsert_is_not_double_counted(
    odd_data, workspace, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError

    def run_stream():
        filings_df = replay_table(workspace, odd_data, "finance_filings")
        return live.maintain_filing_coverage(filings_df, workspace).finish()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_stream()
    assert_same_rows(
        run_stream().toArrow(),
        run_statement(load_statement("stream_filing_coverage"), odd_data),
    )


def test_streams_match_batch_results_as_source_files_are_added(
    spark, odd_data, tmp_path
):
    data_dir = tmp_path / "my data"
    shutil.copytree(
        odd_data,
        data_dir,
        ignore=shutil.ignore_patterns(*(f"{t}.*" for t in STREAMED_TABLES)),
    )
    query_names = [*STREAMS, "stream_filing_coverage"]
    out_dirs = {name: str(tmp_path / name) for name in query_names}
    for file_index in range(4):
        for table_name in STREAMED_TABLES:
            table = pq.read_table(table_path(odd_data, table_name))
            table_dir = data_dir / f"{table_name}.parquet"
            table_dir.mkdir(exist_ok=True)
            file_indices = np.arange(len(table)) % 4
            if table_name == "enrollment_counts":
                # Only filings trigger rescoring, so the enrollment counts used for scoring must arrive first.
                file_indices[table["survey_year"].to_numpy() >= 2022] = 0
            pq.write_table(
                table.filter(file_indices == file_index),
                table_dir / f"{file_index}.parquet",
            )
        for name, run in run_queries(
            spark, str(data_dir), query_names, out_dirs
        ).items():
            assert_same_rows(
                run.result(), run_statement(load_statement(name), str(data_dir))
            )


@pytest.mark.parametrize("reports_before_the_stop", [2, 3])
def test_dropped_row_counts_persist_across_restart(
    odd_data, workspace, reports_before_the_stop
):
    original_record = Workspace.record
    call_counter = count()

    def record_or_fail(*args):
        if next(call_counter) == reports_before_the_stop:
            raise InterruptedError
        original_record(*args)

    def start_stream() -> LiveTable:
        return live.model_ready_panel(
            replay_table(workspace, odd_data, STREAMED_TABLES[0]), workspace
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Workspace, "record", record_or_fail)
        start_stream().finish()
    live_table = start_stream()
    filings_pdf = stored("finance_filings", odd_data)
    assert (
        live_table.finish().count()
        == filings_pdf.dropna(subset="unitid").line_id.nunique()
    )
    assert workspace.read_report(live_table.name) == [
        {
            "batches": 3,
            "delivered_rows": len(filings_pdf),
            "dropped_null_keys": filings_pdf.unitid.isna().sum(),
        }
    ]

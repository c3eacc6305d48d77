"""End-to-end tests of the pipeline from raw files to watchlists, including partial runs."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelrisk import cli
from panelrisk.jobs import end_to_end, panels
from panelrisk.jobs.end_to_end import ALL_STEPS
from panelrisk.plans.study import STUDY
from panelrisk.queries.statements import load_statement
from panelrisk.sources.archive import Archive
from panelrisk.sources.raw_files import RawFolder, SurveyFile
from panelrisk.sources.tables import table_path
from tests.support import assert_same_rows, run_queries, run_statement


class SimulatedCrash(Exception):
    """Simulates a pipeline run being killed."""


@pytest.fixture(scope="module")
def raw(spark, odd_data, tmp_path_factory):
    return Archive(spark, odd_data).restore(str(tmp_path_factory.mktemp("raw")))


@pytest.fixture(scope="module")
def files_as_tables(odd_data, tmp_path_factory):
    """Return a data directory whose input tables are built from the rows of the raw files."""
    data_dir = str(tmp_path_factory.mktemp("files_as_tables"))
    directory_sql = f"""
        SELECT DISTINCT ON (unitid) * EXCLUDE (line_id, survey_year)
        FROM ({load_statement("directory_file_lines")})
        WHERE unitid IS NOT NULL AND survey_year = """
    sql_by_table = {
        "finance_filings": r"""
            SELECT COLUMNS('^(line_id|unitid|survey_year|xf2)'), COLUMNS('^f2')::VARCHAR,
                NULL::TIMESTAMP AS received_at
            FROM ({})""".format(
            load_statement("finance_file_lines")
        ),
        "enrollment_counts": load_statement("enrollment_file_lines"),
        "directory_current": f"{directory_sql} 2024 ORDER BY line_id",
        "directory_prior": f"{directory_sql} 2014 ORDER BY line_id",
    }
    for table, sql in sql_by_table.items():
        pq.write_table(run_statement(sql, odd_data), table_path(data_dir, table))
    return data_dir


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("survey,year,name", "lacks the columns"),
        ("survey,year,name,encoding\nstaff,2020,s.csv,", "names the surveys"),
        (
            "survey,year,name,encoding\nfinance,2020,a.csv,\nfinance,2020,b.csv,",
            "several files",
        ),
    ],
)
def test_rejects_invalid_file_list(spark, tmp_path, text, complaint):
    (tmp_path / "list.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        cli.main(
            ["run", str(tmp_path), str(tmp_path), "--files", str(tmp_path / "list.csv")]
        )


def test_file_queries_refresh_output_when_archive_changes(
    spark, sample_data, odd_data, files_as_tables, tmp_path
):
    query_names = [
        "finance_panel_from_files",
        "enrollment_panel_from_files",
        "directory_from_files",
    ]
    expected = {
        name: run_statement(load_statement(name), odd_data) for name in query_names
    }
    matrices = run_statement(load_statement("feature_matrices"), files_as_tables)
    expected["files_to_feature_matrices"] = matrices
    out_dirs = {name: str(tmp_path / name) for name in expected}
    assert all(
        future.result()
        for future in run_queries(spark, sample_data, expected, out_dirs).values()
    )
    for name, future in run_queries(spark, odd_data, expected, out_dirs).items():
        assert_same_rows(future.result(), expected[name])


def test_restore_skips_unchanged_archive(spark, raw, odd_data):
    original_fingerprints = [file.fingerprint() for file in raw.locations()]
    restored = Archive(spark, odd_data).restore(str(Path(raw.root.path).parent))
    assert [
        file.fingerprint() for file in restored.locations()
    ] == original_fingerprints


def test_rerun_overwrites_output_and_changed_file_triggers_downstream_steps(
    spark, tmp_path, workspace
):
    files = [
        SurveyFile("f.csv", "finance", 2020),
        SurveyFile("e.csv", "enrollment", 2020),
    ]
    (tmp_path / "f.csv").write_text("UNITID,F2D16\n1,10\n")
    (tmp_path / "e.csv").write_text("UNITID,EFFYLEV,EFYTOTLT,XEYTOTLT\n1,1,5,R\n")
    raw_folder = RawFolder(spark, str(tmp_path), files)
    steps = list(ALL_STEPS[:3])
    assert end_to_end.run(raw_folder, workspace, steps) == steps
    assert end_to_end.run(raw_folder, workspace, ["model_ready"]) == ["model_ready"]
    assert workspace.read(panels.MODEL_READY_PANEL).count() == 1

    (tmp_path / "f.csv").write_text("UNITID,F2D16\n1,10\n2,20\n")
    assert end_to_end.run(raw_folder, workspace, steps) == ["finance", "model_ready"]
    assert workspace.read(panels.MODEL_READY_PANEL).count() == 2


def test_missing_file_fails_before_any_step_runs(spark, raw, workspace):
    files = [*raw.files, SurveyFile("2025/effy2025.csv", "enrollment", 2025)]
    with pytest.raises(FileNotFoundError, match="effy2025"):
        end_to_end.run(RawFolder(spark, raw.root.path, files), workspace)
    assert not workspace.root.exists()


def test_default_file_list_matches_archive(spark, sample_data):
    assert set(STUDY.files) == set(Archive(spark, sample_data).files)


def test_cli_lists_and_runs_queries(spark, odd_data, capsys):
    cli.main(["list"])
    cli.main(["files"])
    cli.main(["query", "label_audit", odd_data])
    stdout = capsys.readouterr().out
    assert "exit_years: The year in which" in stdout and "added_by_prior" in stdout
    assert "directory,2014,2014/hd2014.csv,ISO-8859-1" in stdout

"""Tests for model training queries, run with full settings and evaluated on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from panelrisk.queries import files
from panelrisk.sources.workspace import Workspace
from tests import brute_force
from tests.support import data_folder, read_csv_export, run_named_statement, stored

KEYS = ["unitid", "as_of_year"]
QUERIES = [
    "files_to_feature_matrices",
]


@pytest.fixture(scope="module")
def matrices(sample_data):
    return run_named_statement("feature_matrices", sample_data)


def assert_ranked(
    watchlist_pdf: pd.DataFrame, workspace: Workspace, export_name: str
) -> None:
    sorted_pdf = watchlist_pdf.sort_values(
        ["risk_score", "unitid"], ascending=[False, True]
    )
    assert list(sorted_pdf.risk_rank) == list(range(1, len(watchlist_pdf) + 1))
    assert sorted_pdf.risk_score.between(0, 1).all()
    assert [
        int(row["unitid"]) for row in read_csv_export(workspace, export_name)
    ] == list(sorted_pdf.unitid)


def test_backtest_auc_on_full_size_archive_is_in_expected_range(spark):
    watchlists_pdf = files.files_to_watchlists(spark, data_folder("sf0.1")).toPandas()
    backtest_pdf = watchlists_pdf.query("as_of_year == 2019")
    assert (
        0.68
        < brute_force.auc(backtest_pdf.risk_score, backtest_pdf.actual_closed_by_2024)
        < 0.95
    )

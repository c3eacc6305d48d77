"""Check that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

import pandas as pd
import pytest

from panelrisk.plans.coverage import estimate_distinct_institutions
from panelrisk.plans.finance import DERIVED_MEASURES
from tests.support import collect_sorted, run_queries, run_named_statement, stored

QUERIES = [
    "approx_measure_quartiles",
    "approx_institution_counts",
    "approx_decile_edges",
    "approx_ranking_metrics",
]


@pytest.fixture(scope="module", params=["sample_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return {
        name: future.result().to_pylist()
        for name, future in run_queries(spark, data_dir, QUERIES).items()
    }


def assert_near_rank(
    estimate, values: pd.Series, quantile: float, rank_error: float
) -> None:
    if values.empty:
        assert estimate is None
        return
    tolerance = 1e-9 * max(1, abs(estimate))
    assert (values < estimate - tolerance).sum() <= (quantile + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_quartiles(results, data_dir):
    panel = run_named_statement("model_ready_panel", data_dir)
    rows = results["approx_measure_quartiles"]
    assert sorted(row["measure"] for row in rows) == sorted(DERIVED_MEASURES)
    for row in rows:
        values = panel[row["measure"]].dropna()
        assert (row["n"], row["max_value"]) == (len(values), max(values, default=None))
        for percentile in (25, 50, 75):
            assert_near_rank(row[f"p{percentile}"], values, percentile / 100, 0.01)


def test_institution_counts(results, data_dir):
    estimates = results["approx_institution_counts"]
    for survey, table in (
        ("finance", "finance_filings"),
        ("enrollment", "enrollment_counts"),
    ):
        source_df = stored(table, data_dir)
        periods = {
            str(year): rows for year, rows in source_df.groupby("survey_year")
        } | {"all": source_df}
        actual = {row["period"]: row for row in estimates if row["survey"] == survey}
        assert actual.keys() == periods.keys()
        for period, rows in periods.items():
            assert actual[period]["row_count"] == len(rows)
            assert actual[period]["institutions"] == pytest.approx(
                rows.unitid.nunique(), 0.05, 2
            )


def test_distinct_estimate_is_unaffected_by_duplicates_and_repartitioning(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS unitid", "2020 AS survey_year"
    )
    baseline = collect_sorted(
        estimate_distinct_institutions(df, "s"), "period", "institutions"
    )
    actual = estimate_distinct_institutions(df.union(df).repartition(5), "s")
    assert collect_sorted(actual, "period", "institutions") == baseline
    assert baseline[0][1] == pytest.approx(60_000, rel=0.05)


def test_decile_edges(results, data_dir):
    ratings = stored("outside_ratings", data_dir).query("0 <= score <= 1")
    assert len(results["approx_decile_edges"]) == 9 * ratings.as_of_year.nunique()
    for row in results["approx_decile_edges"]:
        scores = ratings.score[ratings.as_of_year == row["as_of_year"]]
        assert row["n"] == len(scores)
        assert_near_rank(row["edge"], scores, row["edge_no"] / 10, 0.005)


def test_ranking_metrics(results, data_dir):
    exact = (
        run_named_statement("ranking_metrics", data_dir)
        .set_index("cohort")
        .sort_index()
    )
    estimates = (
        pd.DataFrame(results["approx_ranking_metrics"]).set_index("cohort").sort_index()
    )
    pd.testing.assert_frame_equal(
        estimates.astype(float), exact.astype(float), rtol=0, atol=0.005
    )

"""Check audit and profiling queries against hand-computed results for a few synthetic institutions."""

from __future__ import annotations

from datetime import datetime

import pytest

from panelrisk.plans import audits
from panelrisk.queries.inputs import Inputs
from panelrisk.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import collect_sorted, run_queries

OPEN, SILENT, DATED, FOR_PROFIT, NEVER_FILED = range(1, 6)
DEFAULT_LISTING = {
    "closedat": "-2",
    "deathyr": -2,
    "cyactive": 1,
    "control": 2,
    "sector": 2,
}
LAST_FILING_YEAR = {OPEN: 2024, SILENT: 2017, DATED: 2020, FOR_PROFIT: 2016}


def make_records(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row)) for row in rows]


def make_listings(unitid: int, years: range, **overrides) -> list[dict]:
    return [
        {"unitid": unitid, "edition_year": year, **DEFAULT_LISTING, **overrides}
        for year in years
    ]


TABLES = {
    "finance_filings": make_records(
        "unitid survey_year f2d01",
        *(
            (unitid, year, "5")
            for unitid, last_year in LAST_FILING_YEAR.items()
            for year in range(2016, last_year + 1)
        ),
        (OPEN, 2016, "five"),
        (None, 2016, " "),
    ),
    "enrollment_counts": make_records(
        "line_id unitid survey_year effylev efytotlt",
        (1, SILENT, 2016, 1, 90),
        (2, SILENT, 2017, 1, 40),
        (3, SILENT, 2017, 2, 30),
        (4, SILENT, 2017, 3, 1),
        (5, None, 2017, 1, 7),
        (6, OPEN, 2017, 4, None),
    ),
    "directory_current": [
        {"unitid": OPEN, **DEFAULT_LISTING, "instnm": "New name"},
        {"unitid": DATED, **DEFAULT_LISTING, "closedat": "6/30/2022"},
        {"unitid": FOR_PROFIT, **DEFAULT_LISTING, "control": 3},
    ],
    "directory_prior": make_records(
        "unitid instnm stabbr",
        (OPEN, "Old name", "AA"),
        (SILENT, "Gone", "BB"),
        (NEVER_FILED,),
    ),
    "directory_editions": [
        *make_listings(OPEN, range(2014, 2016)),
        *make_listings(OPEN, range(2017, 2019), cyactive=3),
        *make_listings(OPEN, range(2019, 2021), control=3),
        *make_listings(OPEN, range(2021, 2025)),
        *make_listings(SILENT, range(2016, 2020)) * 2,
        *make_listings(DATED, range(2020, 2021)),
        *make_listings(DATED, range(2021, 2022), closedat="1/1/2020"),
        *make_listings(DATED, range(2022, 2023), closedat="1/1/2021"),
    ],
    "outside_ratings": make_records(
        "unitid as_of_year score",
        *((OPEN, 2018, 0.3), (OPEN, 2019, 0.25), (OPEN, 2021, 0.9)),
        *((DATED, 2018, 0.1), (DATED, 2019, 0.8), (SILENT, 2019, 0.9)),
    ),
    "survey_files": make_records(
        "file_name survey survey_year text_encoding header_bytes",
        ("a.csv", "finance", 2014, "UTF-8", b"UNITID,F2D01"),
        ("b.csv", "finance", 2015, "UTF-8", b"F2I07 ,UNITID"),
    ),
    "survey_lines": make_records(
        "line_id file_name line_bytes",
        *((1, "a.csv", b"1,"), (2, "a.csv", b"2,5"), (3, "b.csv", b"7")),
    ),
    "orders": make_records(
        "o_custkey o_totalprice o_orderdate",
        *((1, 100, datetime(1996, 1, 1)), (1, 20, datetime(1998, 1, 1))),
        *((2, 10, datetime(year, 1, 1)) for year in (1997, 1998, 1998, 2001)),
        *((3, 10, datetime(year, 1, 1)) for year in (1997, 1998, 2001)),
    ),
    "customer": make_records(
        "c_custkey c_mktsegment", (1, "HOUSEHOLD"), (3, "HOUSEHOLD")
    ),
}

# Query name -> (filter applied to the result, expected rows).
CASES = {
    "merged_directory": (
        "unitid <= 2",
        [
            (OPEN, "New name", "AA", 2, 2, "both"),
            (SILENT, "Gone", "BB", None, None, "prior"),
        ],
    ),
    "silent_exits": ("true", [(SILENT, 2016, 2017, 2018, True, "Gone", "BB", 40)]),
    "institution_rollup": (
        "unitid <= 3",
        [
            (OPEN, True, False, 9, 2024),
            (SILENT, False, True, 2, 2017),
            (DATED, True, True, 5, 2020),
        ],
    ),
    "exits_by_last_year": ("true", [(2017, 1, 1), (2020, 1, 0)]),
    "label_audit": ("true", [(18, 16, 7, 4, 1, 3, 1, 0, 1, 2, 2)]),
    "scope_filter_bias": (
        "as_of_year <= 2018",
        [(2016, 3, 1, 2, 0, 1), (2017, 3, 2, 2, 1, 0.5), (2018, 2, 1, 2, 1, 0)],
    ),
    "horizon_label_grid": (
        "as_of_year = 2020 AND horizon IN (1, 2, 5)",
        [
            (2020, 1, 2, True, 0, 0),
            (2020, 2, 2, True, 1, 0.5),
            (2020, 5, 2, False, None, None),
        ],
    ),
    "finance_coverage_by_year": (
        "survey_year = 2016 AND column_name = 'f2d01'",
        [(2016, "f2d01", 6, 1, 4, 1, 1, 1)],
    ),
    "enrollment_coverage_by_year": (
        "survey_year = 2017",
        [(2017, 5, 1, 3, 1, 1, 1, 0)],
    ),
    "file_layout_drift": (
        "column_name != 'unitid'",
        [
            ("a.csv", "finance", 2014, "f2d01", 2, False, 2, 1),
            ("a.csv", "finance", 2014, "f2i07", None, False, 2, 0),
            ("b.csv", "finance", 2015, "f2d01", None, False, 1, 0),
            ("b.csv", "finance", 2015, "f2i07", 1, True, 1, 1),
        ],
    ),
    "customer_decline_watchlist": (
        "true",
        [(1, 1, 20, -40, -0.8, 1999, True), (2, 2, 20, 10, 1, None, False)],
    ),
    "warning_lead_times": ("true", [(False, None, 1), (True, 3, 1)]),
    "watchlist_movers": (
        "true",
        [
            (2019, 1, DATED, None, None, 0.1, 0.8, 2, 2, 0, "low", "very high", 3),
            (2019, 2, OPEN, "New name", "AA", 0.3, 0.25, 1, 3, -2, "medium", "low", -1),
        ],
    ),
    "exit_dating_audit": (
        "true",
        [
            (OPEN, None, "open", 2024, None, "open", None),
            (SILENT, 2018, "silent", 2019, 2020, "delisted", -2),
            (DATED, 2022, "dated", 2020, 2021, "dated", 1),
        ],
    ),
    "register_history": (
        "unitid <= 2",
        [
            (OPEN, 1, 2014, 2015, None, None, 2, 2, True, None),
            (OPEN, 2, 2017, 2018, None, None, 2, 2, True, None),
            (OPEN, 3, 2019, 2020, None, None, 3, 2, False, "left"),
            (OPEN, 4, 2021, 2024, None, None, 2, 2, True, "entered"),
            (SILENT, 1, 2016, 2019, None, None, 2, 2, True, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("few"), dict.fromkeys(SCHEMAS, []) | TABLES
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, data_dir, CASES)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, results, name):
    condition, expected = CASES[name]
    assert (
        collect_sorted(spark.createDataFrame(results[name].result()).filter(condition))
        == expected
    )


def test_stage_summary_reveals_join_fan_out(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    panel = inputs.model_ready()
    matrix = inputs.members([2019])
    duplicate_keys_df = spark.range(2).selectExpr(f"{OPEN} AS unitid")
    joined_df = inputs.labeled().join(duplicate_keys_df, "unitid", "left")
    summary = audits.build_stage_summary(panel, panel, panel, joined_df, matrix, matrix)
    row_counts = dict(collect_sorted(summary, "stage", "row_count"))
    assert (row_counts["model_ready_panel"], row_counts["labeled_panel"]) == (18, 28)

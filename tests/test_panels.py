"""Hand-computed test cases for reconciliation, the enrollment pivot, labels and lookback features."""

from __future__ import annotations

from math import nan

import pytest

from panelrisk.functions.sql import with_sql_columns
from panelrisk.operators.lookback import LookbackSpec
from panelrisk.operators.profile import describe
from panelrisk.plans import directory, enrollment, features, finance, labels
from panelrisk.plans.study import FILINGS_PANEL, LABEL, STUDY, Study
from panelrisk.plans.wording import DEFAULT_CATALOG
from panelrisk.queries.inputs import Inputs
from panelrisk.sources.tables import AMOUNT_COLUMNS
from tests.support import (
    assert_same_rows,
    make_df,
    make_input_df,
    collect_sorted,
    stored,
)


def test_proxy_fills_only_nulls_and_uses_its_own_quality_flags(spark):
    fields = ("f2i05", "xf2i05", "f2a04", "xf2a04", "f2a05b", "xf2a05b")
    cases = {
        ("50", "R", "10", "C", "20", "C"): (50, True),
        ("0", "Z", "10", "R", "20", "R"): (0, False),
        (".", "Z", "10", "R", "20", "A"): (30, True),
        (None, "R", "10", "R", "20", "P"): (30, False),
        (None, None, "10", "R", None, "R"): (None, True),
        (None, None, "1e308", "r", "1e308", "R "): (None, False),
    }
    records = [
        dict(zip(fields, case), line_id=n, unitid=1) for n, case in enumerate(cases)
    ]
    panel = finance.model_ready(
        finance.parse_amounts(make_input_df(spark, "finance_filings", records))
    )
    actual = collect_sorted(
        panel, "line_id", "expendable_net_assets", "q_expendable_net_assets"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_enrollment_pivot_uses_first_valid_headcount_per_level(spark):
    rows_by_unitid = {
        1: [(1, 100.0, "R"), (2, 80.0, "R"), (4, 20.0, "R"), (3, 5.0, "R")],
        2: [(2, None, "R"), (2, 40.0, "R"), (2, 45.0, "R")],
        3: [(1, None, "R"), (3, 5.0, "R")],
        4: [(1, nan, "N"), (1, 0.0, None), (1, 7.0, "R")],
        5: [(1, None, "P"), (1, None, "A"), (4, 3.0, "R")],
    }
    fields = ("unitid", "line_id", "effylev", "efytotlt", "xeytotlt")
    records = [
        dict(zip(fields, (unitid, line_id, *row)))
        for unitid, rows in rows_by_unitid.items()
        for line_id, row in enumerate(rows)
    ]
    panel = enrollment.build_wide_panel(
        make_input_df(spark, "enrollment_counts", records[::-1])
    )
    assert collect_sorted(panel.drop("survey_year")) == [
        (1, 100, 80, 20, "R"),
        (2, None, 40, None, None),
        (4, 0, None, None, None),
        (5, None, None, 3, "P"),
    ]


def test_exits_cohorts_and_labels(spark):
    """Expected strings have one character per cohort: the label, '?' if unknown, '-' if not a member."""
    open_listing = {
        "closedat": "-2",
        "deathyr": -2,
        "cyactive": 1,
        "control": 2,
        "sector": 2,
    }
    null_codes = dict.fromkeys(open_listing) | {"closedat": " -2 "}
    cases = {
        "survivor": (range(2014, 2025), {}, None, "0000?"),
        "vanished": (range(2014, 2018), None, 2018, "11---"),
        "closes on the horizon": (
            range(2014, 2023),
            {"closedat": "5/1/2023"},
            2023,
            "0011-",
        ),
        "inactive but filing": (range(2014, 2025), {"cyactive": 3}, 2025, "0000?"),
        "for-profit": (range(2014, 2025), {"control": 3}, "excluded", "-----"),
        "files after closing": (
            range(2014, 2020),
            {"closedat": "06/30/2018"},
            2018,
            "11---",
        ),
        "null date": (range(2014, 2024), {"closedat": None}, 2024, "0001-"),
        "skips a year": ([2016, 2018, 2019, 2019, 2024], {}, None, "0-00?"),
        "struck off": (range(2014, 2022), {"deathyr": 2019}, 2022, "0111-"),
        "no codes": (range(2014, 2025), null_codes, None, "0000?"),
    }
    filings, listings = [], []
    for unitid, (years, overrides, *_) in enumerate(cases.values()):
        filings += [{"unitid": unitid, "survey_year": year} for year in years]
        listings += (
            []
            if overrides is None
            else [{"unitid": unitid, **open_listing, **overrides}]
        )
    history = labels.history(
        make_input_df(spark, "finance_filings", filings),
        make_input_df(spark, "directory_current", listings),
        STUDY.cohort_years,
    )
    exits = dict(
        collect_sorted(labels.get_in_scope_exits(history), "unitid", "exit_year")
    )
    members = collect_sorted(
        labels.build_cohort_members(history), "unitid", "as_of_year", LABEL
    )
    actual_labels = {
        (key, year): "?" if label is None else str(label)
        for key, year, label in members
    }
    for unitid, (name, (*_, exit_year, expected)) in enumerate(cases.items()):
        assert exits.get(unitid, "excluded") == exit_year, name
        assert (
            "".join(
                actual_labels.get((unitid, year), "-") for year in STUDY.cohort_years
            )
            == expected
        ), name


def test_null_closing_date_can_be_treated_as_open(spark):
    directory_df = make_input_df(spark, "directory_current", [{"unitid": 1}])
    assert directory.with_status(directory_df).first().closed_by_2024
    assert (
        not directory.with_status(directory_df, null_date_is_set=False)
        .first()
        .closed_by_2024
    )


def test_study_rejects_label_horizon_beyond_available_data():
    with pytest.raises(ValueError, match="2020 cohort"):
        Study(training_years=(2019, 2020))


def test_lookback_computes_last_mean_slope_and_change(spark):
    """Each history lists the values filed in each year of the three-year lookback window."""
    cases = [
        ([[100], [110], [130]], (130, 340 / 3, 15, 0.3)),
        ([[100], [120], [None]], (120, 110, 20, 0.2)),
        ([[100], [], [80]], (80, 90, -10, -0.2)),
        ([[None], [], [50]], (50, 50, None, None)),
        ([[0], [5], [10]], (10, 5, 5, None)),
        ([[-100], [-80], [-50]], (-50, -230 / 3, 25, 0.5)),
        ([[0.1, 0.1], [0.1], [0.1] * 4], (0.1, 0.1, 0, 0)),
        ([[], [10, 30, None], []], (30, 20, None, 2)),
        ([[10, 30], [], [40]], (40, 80 / 3, 10, 3)),
        ([[None], [None], [None]], (None, None, None, None)),
    ]
    rows = [
        (unitid, year, index - year * 10, value)
        for unitid, (history, _) in enumerate(cases)
        for year, values in enumerate([[999], *history, [999]], start=2013)
        for index, value in enumerate(values)
    ]
    panel = make_df(spark, "unitid int, survey_year int, line_id int, x double", rows)
    spec = LookbackSpec(FILINGS_PANEL, last=("x",), mean=("x",), trend=("x",))
    actual = collect_sorted(spec.windows(panel, [2016]), "unitid", *spec.features)
    assert [row[1:] for row in actual] == [
        pytest.approx(expected, abs=1e-12) for _, expected in cases
    ]
    assert actual[6][3] == 0, "equal values have a slope of exactly 0"


def test_mean_slope_and_stddev_avoid_overflow_and_underflow(spark):
    rows = [
        (1, 2014 + n, n, factor * 1e308, factor * 1e-200)
        for n, factor in enumerate([1, 1.2, 1.7])
    ]
    panel = make_df(
        spark,
        "unitid int, survey_year int, line_id int, huge double, tiny double",
        rows,
    )
    spec = LookbackSpec(FILINGS_PANEL, mean=("huge",), trend=("huge",))
    assert collect_sorted(spec.windows(panel, [2016]), *spec.features) == [
        pytest.approx((1.3e308, 0.35e308, 0.7))
    ]
    assert collect_sorted(
        describe(panel, ["huge", "tiny"]), "mean_value", "std_value"
    ) == [
        pytest.approx((1.3 * scale, 0.13**0.5 * scale), 1e-9, 0)
        for scale in (1e-200, 1e308)
    ]


def test_features_ignore_amounts_outside_lookback_window(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    outside_window = "survey_year NOT BETWEEN 2016 AND 2018"
    filings = with_sql_columns(
        inputs.filings(),
        **{col: f"if({outside_window}, '31337', {col})" for col in AMOUNT_COLUMNS},
    )
    headcounts = with_sql_columns(
        inputs.headcounts(), efytotlt=f"if({outside_window}, 31337, efytotlt)"
    )
    panels = finance.model_ready(
        finance.parse_amounts(filings)
    ), enrollment.build_wide_panel(headcounts)
    actual = features.build_feature_matrix(inputs.members([2018]), *panels, [2018])
    assert_same_rows(actual.toArrow(), inputs.matrix([2018]).toArrow())


def test_feature_names_and_order_match_catalog(sample_data):
    catalog = stored("feature_catalog", sample_data).sort_values("feature_no")
    assert features.FEATURES == tuple(catalog.feature)
    assert len(set(DEFAULT_CATALOG.wordings)) == 37

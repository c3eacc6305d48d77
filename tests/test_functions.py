"""Tests for scalar and aggregate expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from math import inf, log1p, nan
from random import Random

import pytest

from panelrisk.functions import numeric, parsing, scores
from panelrisk.functions.calendar import utc_month
from panelrisk.functions.sql import is_in_null_safe, literal
from tests.support import make_df


def evaluate(spark, expression: str, data_type: str, values) -> list:
    df = make_df(spark, f"place int, x {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.selectExpr("place", expression).collect())]


def assert_evaluates_to(spark, expression: str, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_double_accepts_only_finite_decimal_strings(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = dict.fromkeys(
        [" 12 ", "+12", "0012", "12.0", "12.", "1.2E+01", ".12e2"], 12.0
    )
    invalid = [
        "",
        ".",
        "1d",
        "12f",
        "0x1F",
        "1,200",
        "1_000",
        "$5",
        "(41)",
        "NaN",
        "inf",
        "1e999",
    ]
    invalid += [
        None,
        "1e",
        "--1",
        "1 2",
        "12\n",
        "\t12",
        "١٢",
        "9" * 400,
        "1" * 100_000 + "x",
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_double("x"),
        "string",
        valid | dict.fromkeys(invalid) | {"1e-999": 0.0},
    )


def test_parse_integer_preserves_precision_and_rejects_overflow(spark):
    bigints = {
        "9007199254740993": 2**53 + 1,
        " 9007199254740993.0": 2**53 + 1,
        f"{-(2**63)}": -(2**63),
    }
    invalid = dict.fromkeys(
        ["12.5", "pending", f"{2**63}", "1e30", "1e-30", "9007199254740993.5"]
    )
    valid = {"12.0": 12, "-2": -2, "+1.2e1 ": 12, "0e19": 0}
    assert_evaluates_to(
        spark, parsing.parse_integer("x", "bigint"), "string", valid | bigints | invalid
    )
    int_overflows = dict.fromkeys(["2147483648", "3e9"])
    assert_evaluates_to(
        spark, parsing.parse_integer("x", "int"), "string", valid | int_overflows
    )


def test_parse_mdy_date_accepts_only_month_day_year(spark):
    valid = dict.fromkeys(["5/1/2019", "05/01/2019"], date(2019, 5, 1))
    invalid = [
        "-2",
        " 5/1/2019",
        "2/29/2019",
        "13/1/2019",
        "0/1/2019",
        "5/1/19",
        "2019-05-01",
        None,
    ]
    invalid += ["5/1/2019 00:00", "5/1/2019\n", "12/31/1677", "1/1/2262"]
    boundaries = {"1/1/1678": date(1678, 1, 1), "12/31/2261": date(2261, 12, 31)}
    assert_evaluates_to(
        spark,
        parsing.parse_mdy_date("x"),
        "string",
        valid | boundaries | dict.fromkeys(invalid),
    )


def test_arithmetic_never_yields_nan_or_infinity(spark):
    finite_values = [0.0, -1.5, 5e-324, 1.7e308]
    values = [*finite_values, nan, inf, -inf, None]
    assert evaluate(spark, numeric.finite_or_null("x"), "double", values) == [
        *finite_values,
        *[None] * 4,
    ]
    assert_evaluates_to(
        spark,
        numeric.safe_ratio("1e300", "x"),
        "double",
        {2.0: 5e299, 0.0: None, 1e-300: None},
    )
    signed_logs = evaluate(spark, numeric.signed_log("x"), "double", [-9.0, 0.0, 9.0])
    assert signed_logs == pytest.approx([-log1p(9), 0, log1p(9)])


def test_log_buckets_preserve_order_and_bound_relative_error(spark):
    rng = Random(0)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)]
    values = sorted([*values, 0.0, *(1 + n / 1000 for n in range(100))])
    bucket_expr = numeric.log_bucket("x", 32)
    buckets = evaluate(spark, bucket_expr, "double", values)
    assert buckets == sorted(buckets)
    midpoints = evaluate(
        spark, numeric.log_bucket_midpoint(bucket_expr, 32), "double", values
    )
    assert midpoints == pytest.approx(values, rel=1 / 32, abs=0)


def test_risk_bands_include_upper_bound_and_bins_include_lower_bound(spark):
    bands = {0.0: "low", 0.25: "low", 0.2501: "medium", 0.5: "medium", 0.75: "high"}
    bands |= {1.01: "very high"} | dict.fromkeys([-0.01, 1.02, nan, None])
    assert_evaluates_to(spark, scores.risk_band("x"), "double", bands)
    assert_evaluates_to(
        spark,
        scores.equal_width_bin("x", 24),
        "double",
        {0.0: 1, 0.25: 7, 0.99: 24, 1.0: 24},
    )


def test_utc_month_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    cases = {
        datetime(2020, 1, 31, 23, 59, 59, 999_999, UTC): date(2020, 1, 1),
        datetime(2020, 2, 1, tzinfo=UTC): date(2020, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): date(1969, 12, 1),
    }
    assert_evaluates_to(spark, utc_month("x"), "timestamp", cases)


def test_literals_round_trip_through_sql(spark):
    values = ["it's", "back\\slash", 0.1, -1e-300, 7, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert_evaluates_to(
        spark,
        is_in_null_safe("x", ["R", "A"]),
        "string",
        {"A": True, "R ": False, None: False},
    )

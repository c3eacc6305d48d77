"""Expressions for validating, binning and sorting risk scores."""

from __future__ import annotations

from panelrisk.functions.sql import literal, null_unless

# Risk bands and their inclusive upper bounds. BAND_FLOOR is the exclusive lower bound of the first.
BAND_FLOOR = -0.01
RISK_BANDS = {"low": 0.25, "medium": 0.5, "high": 0.75, "very high": 1.01}


def is_probability(score: str) -> str:
    """Check whether the score is in [0, 1]. Null and NaN do not pass the check."""
    return f"({score} >= 0 AND {score} <= 1)"


def risk_band(score: str) -> str:
    """Return the name of the score's risk band, or null if the score is out of range."""
    branches = " ".join(
        f"WHEN {score} <= {literal(upper)} THEN {literal(name)}"
        for name, upper in RISK_BANDS.items()
    )
    return null_unless(f"{score} > {literal(BAND_FLOOR)}", f"CASE {branches} END")


def equal_width_bin(score: str, num_bins: int) -> str:
    """Return a probability's 1-based bin. Bins are [lower, upper), except the last includes 1."""
    return f"int(least(floor({score} * {num_bins}) + 1, {num_bins}))"


def rounded_sort_key(value: str, decimals: int) -> str:
    """Build a sort key that compares values rounded to ``decimals`` decimal places."""
    return f"rint({value} * 1e{decimals})"

"""Safe arithmetic expressions that return null instead of raising or producing NaN or infinity.

Spark sorts NaN above every number, so a single NaN would rank first on a watchlist.
"""

from __future__ import annotations

# Less than the natural log of the smallest positive double.
_LOG_OF_ZERO = -746

# Scaling by a power of two is exact. For any double, one of these keeps its square within range.
_SCALE_FACTORS = (1.0, 2.0**-600, 2.0**600)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite numbers and turns infinities into NaN. Unlike CASE, it
    # references its operand only once, so nested calls do not cause repeated evaluation.
    return f"nanvl(({value}) % double('Infinity'), double(NULL))"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide, returning null on a null operand, division by zero or overflow."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def scale_safe_aggregate(agg_func: str, value: str) -> str:
    """Aggregate with rescaling to avoid overflow or underflow in intermediate sums and squares.
    The aggregate must scale linearly with its input, like a mean or standard deviation.
    """
    candidates = [
        finite_or_null(f"{agg_func}({value} * {scale}D) / {scale}D")
        for scale in _SCALE_FACTORS
    ]
    return f"coalesce({', '.join(f'nullif({candidate}, 0D)' for candidate in candidates)}, {candidates[1]})"


def signed_log(value: str) -> str:
    """Apply ``log1p`` to the absolute value, preserving the sign."""
    return f"(signum({value}) * log1p(abs({value})))"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def log_bucket(value: str, resolution: int) -> str:
    """Return the value's log-scale bucket index, with ``resolution`` buckets per factor of e.

    The index is monotonic in the value, and fewer than 3,000 x ``resolution`` buckets cover all
    doubles. Bucket counts therefore form a bounded-size histogram that does not depend on row order
    or require the value range in advance.
    """
    unsigned_index = f"rint((ln(abs({value})) - {_LOG_OF_ZERO}) * {resolution})"
    return f"if({value} = 0, 0, int(signum({value}) * {unsigned_index}))"


def log_bucket_midpoint(bucket: str, resolution: int) -> str:
    """Return the geometric midpoint of a bucket produced by ``log_bucket``."""
    return f"(signum({bucket}) * exp(abs({bucket}) / {resolution} + {_LOG_OF_ZERO}))"

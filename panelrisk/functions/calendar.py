"""Calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations

_SECONDS_PER_DAY = 86_400


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC calendar month."""
    utc_date = f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    return f"trunc({utc_date}, 'month')"

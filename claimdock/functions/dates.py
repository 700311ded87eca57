"""SQL expressions for timestamps and dates, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

_SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"timestamp_ltz'{timestamp.astimezone(UTC).isoformat()}'"


def to_utc_date(timestamp: str) -> str:
    epoch_days = f"floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})"
    return f"date_from_unix_date(cast({epoch_days} as int))"


def trunc_to_month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def parse_date(text: str) -> str:
    """Parse an eight-digit yyyyMMdd date; return null if invalid or outside the years 1900-2099."""
    matches_format = rf"{text} rlike r'\A(19|20)[0-9]{{2}}[01][0-9][0-3][0-9]\z'"
    iso_date = f"concat_ws('-', left({text}, 4), substring({text}, 5, 2), substring({text}, 7, 2))"
    return f"if({matches_format}, try_cast({iso_date} as date), null)"

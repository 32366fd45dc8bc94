"""Date and time SQL helpers. Timestamps are stored as UTC ``timestamp_ntz`` in any session zone."""

from datetime import date, datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc(timestamp: str) -> str:
    """Convert a time-zone-aware timestamp expression to ``timestamp_ntz`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {EPOCH})"


NOW = to_utc("current_timestamp()")


def timestamp_literal(value: date | datetime) -> str:
    """Format a UTC datetime, or a date at midnight, as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def date_literal(value: date) -> str:
    """Format a date as a ``DATE`` literal."""
    return f"DATE '{value.isoformat()}'"


def earliest_first_priority(timestamp: str) -> str:
    """Build a priority expression that gives earlier timestamps higher values."""
    return f"({EPOCH} - {timestamp})"


def to_epoch_microseconds(timestamp: str) -> str:
    """Convert a timestamp expression to microseconds since the Unix epoch."""
    return f"(({timestamp} - {EPOCH}) DIV INTERVAL '0.000001' SECOND)"


def hours_between(start: str, end: str) -> str:
    """Build an expression for the fractional hours from ``start`` to ``end``."""
    return f"((({end} - {start}) DIV INTERVAL '0.000001' SECOND) / 3.6e9D)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a date or timestamp expression to the first day of its month."""
    return f"trunc(CAST({timestamp} AS DATE), 'MM')"


def ceil_to_day(timestamp: str) -> str:
    """Round a timestamp expression up to a date. A timestamp at midnight keeps its date."""
    date_expr = f"CAST({timestamp} AS DATE)"
    return f"date_add({date_expr}, CAST({timestamp} > {date_expr} AS INT))"

"""Wall-clock time arithmetic.

Report timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` would
convert them through the session time zone and shift them at DST changes; these expressions do not.
"""

from datetime import datetime

from radiocov.config import LOOK_BACK_HOURS, RETENTION_DAYS
from radiocov.functions.sql import literal
from radiocov.functions.text import full_match

EPOCH = datetime(1970, 1, 1)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?)?"


def midnight(time: str) -> str:
    return f"CAST(to_date({time}) AS timestamp_ntz)"


def month_start(time: str) -> str:
    """Truncate a timestamp to midnight on the first day of its month."""
    return f"CAST(trunc(to_date({time}), 'month') AS timestamp_ntz)"


def hour_start(time: str) -> str:
    return f"({midnight(time)} + make_dt_interval(0, hour({time})))"


def quarter_hour_start(time: str) -> str:
    return f"({hour_start(time)} + make_dt_interval(0, 0, minute({time}) - minute({time}) % 15))"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return f"CAST({end} - {start} AS decimal(18, 6))"


def hours_between(start: str, end: str) -> str:
    """Return the number of hours from ``start`` to ``end``, rounded down."""
    return f"CAST(floor({seconds_between(start, end)} / 3600) AS bigint)"


def to_utc_instant(time: str) -> str:
    """Interpret a wall-clock time as UTC, for windows and watermarks that need an instant."""
    return f"timestamp_seconds({seconds_between(literal(EPOCH), time)})"


def to_wall_clock(instant: str) -> str:
    """Convert an instant back to wall-clock time. Inverse of :func:`to_utc_instant`."""
    return f"({literal(EPOCH)} + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"


def parse_iso_time(text: str) -> str:
    """Parse an ISO 8601 timestamp, returning null if it is malformed or out of range."""
    return (
        f"IF({full_match(text, TIME_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"
    )


def format_timestamp_millis(time: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    text = f"CAST({time} AS string)"
    return f"concat(left({text}, 19), '.', rpad(substr({text}, 21), 3, '0'))"


def is_retained(starttime: str, as_of: datetime) -> str:
    """Check whether a period is within retention, counted from midnight of its start date."""
    return (
        f"({midnight(starttime)} + INTERVAL {RETENTION_DAYS} DAYS > {literal(as_of)})"
    )


def is_late(starttime: str, landed_at: str) -> str:
    """Check whether a report landed after its hour left the hourly runs' lookback window."""
    return (
        f"({landed_at} >= {hour_start(starttime)} + INTERVAL {LOOK_BACK_HOURS} HOURS)"
    )

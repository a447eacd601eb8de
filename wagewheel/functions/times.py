"""Date and time arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta


def time_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> str:
    return f"INTERVAL {micros(duration)} MICROSECONDS"


def micros_between(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND)"


def time_bucket_index(timestamp: str, bucket_size: timedelta) -> str:
    """Return the index of the fixed-size bucket containing ``timestamp``, increasing with time."""
    return f"(({timestamp} - {time_literal(datetime.min)}) DIV {interval_literal(bucket_size)})"


def month_start(timestamp: str) -> str:
    return f"trunc(CAST({timestamp} AS date), 'month')"


def month_label(timestamp: str) -> str:
    """Format the month as ``yyyy-MM``."""
    return f"substring_index(CAST(CAST({timestamp} AS date) AS string), '-', 2)"


def month_number(year: str, month: str) -> str:
    """Return months since year 0, consecutive across years; null if ``month`` is outside 1 to 12."""
    return f"IF({month} BETWEEN 1 AND 12, {year} * 12L + {month} - 1, NULL)"


def hour_start(timestamp: str) -> str:
    return f"(CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def time_of_day(timestamp: str) -> str:
    """Format the time as ``HH:mm:ss.SSSSSS``, always with six fractional digits."""
    time_part = f"substring_index(CAST({timestamp} AS string), ' ', -1)"
    return f"overlay('00:00:00.000000' PLACING {time_part} FROM 1)"


def truncate_to_seconds(timestamp: str) -> str:
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"

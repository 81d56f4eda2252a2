"""Column-level helpers built on Spark's built-in functions."""

from skyledger.functions.columns import (
    MISSING_TEXT,
    clock_timestamp,
    flag,
    hour_of,
    is_present,
    open_end,
    payload_kind,
    period_text,
    safe_ratio,
    sanitize_name,
    sanitize_name_py,
    surrogate_key,
    trim_spaces,
    utc_midnight,
    utc_text,
)

__all__ = [
    "MISSING_TEXT",
    "clock_timestamp",
    "flag",
    "hour_of",
    "is_present",
    "open_end",
    "payload_kind",
    "period_text",
    "safe_ratio",
    "sanitize_name",
    "sanitize_name_py",
    "surrogate_key",
    "trim_spaces",
    "utc_midnight",
    "utc_text",
]

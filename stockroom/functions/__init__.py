"""Column expressions shared by the jobs."""

from stockroom.functions.columns import (
    OPEN_END,
    changed_any,
    iso_date,
    month_start,
    open_end,
    standardize,
    trim_spaces,
    utc_day,
    utc_midnight,
    utc_timestamp,
)

__all__ = [
    "OPEN_END",
    "changed_any",
    "iso_date",
    "month_start",
    "open_end",
    "standardize",
    "trim_spaces",
    "utc_day",
    "utc_midnight",
    "utc_timestamp",
]

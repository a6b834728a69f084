"""Column rules used across layers.

All time arithmetic here is done on epoch values, so results do not depend
on the session time zone: a business date means 00:00:00 UTC of that day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a version's validity interval: 9999-12-31 23:59:59 UTC.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
_OPEN_END_SECONDS = 253402300799

# A business date must be written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_end() -> Column:
    """The open-end timestamp literal."""
    return F.timestamp_seconds(F.lit(_OPEN_END_SECONDS))


def utc_timestamp(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC (naive values are taken as UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def standardize(c: Column | str) -> Column:
    """Trim ASCII spaces, then lower-case. NULL stays NULL."""
    return F.lower(trim_spaces(c))


def iso_date(c: Column | str) -> Column:
    """Date of a text written exactly as a valid yyyy-MM-dd calendar date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_midnight(d: Column | str) -> Column:
    """00:00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of a date's month."""
    return F.trunc(_col(d), "month")


def changed_any(columns: list[str], left: str, right: str) -> Column:
    """True when any of the columns differs between two prefixed copies, NULL equal to NULL."""
    if not columns:
        return F.lit(False)
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in columns],
    )

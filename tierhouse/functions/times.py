"""Date and time helpers. Timestamps are UTC timestamp_ntz, so results never depend on the session or host time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import column

MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_EPOCH = "1970-01-01"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_utc(value: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def moment(value: datetime | str) -> Column:
    """Create a UTC timestamp_ntz literal."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC timestamp_ntz. A plain cast would use the session time zone."""
    return F.timestamp_add("microsecond", F.unix_micros(timestamp), moment(_EPOCH))


def from_utc_ntz(timestamp_ntz: str | Column) -> Column:
    """Convert a UTC timestamp_ntz to a timestamp. Inverse of `to_utc_ntz`."""
    return F.timestamp_seconds(seconds_between(moment(_EPOCH), timestamp_ntz))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the exact seconds from `start` to `end`, as a decimal with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(20,6)")


def month_start(value: str | Column) -> Column:
    return F.trunc(column(value).cast("date"), "month")


def quarter_start(value: str | Column) -> Column:
    return F.trunc(column(value).cast("date"), "quarter")

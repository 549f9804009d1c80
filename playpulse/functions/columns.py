"""Column expressions for event times, days and metric values.

Days are computed arithmetically from epoch milliseconds, so they are UTC days
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playpulse.schemas import VIEW_EVENT_TYPES

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000
# Epoch milliseconds of the years 1 to 9999; instants outside have no date.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_from_millis(millis: str | Column = "timestamp_ms") -> Column:
    """UTC calendar day of an epoch-millisecond instant (floor division, so negatives work).

    Null for instants outside the years 1 to 9999, so one absurd device clock can't stop a job.
    """
    known = F.when(col(millis).between(FIRST_MILLIS, LAST_MILLIS), col(millis))
    return F.date_from_unix_date(F.floor(known / F.lit(MILLIS_PER_DAY)).cast("int"))


def whole_second_from_millis(millis: str | Column = "timestamp_ms") -> Column:
    """The instant of an epoch-millisecond value, truncated down to a whole second; null outside the years 1 to 9999."""
    known = F.when(col(millis).between(FIRST_MILLIS, LAST_MILLIS), col(millis))
    return F.timestamp_seconds(F.floor(known / F.lit(1000)))


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_view_event(event_type: str | Column = "event_type") -> Column:
    """True for the four playback event types (exact, case-sensitive)."""
    return col(event_type).isin(*VIEW_EVENT_TYPES)


def metric_decimal(value: str | Column) -> Column:
    """A double rounded to six decimals from its shortest decimal text, halves away from zero."""
    return col(value).cast("string").try_cast("decimal(18,6)")

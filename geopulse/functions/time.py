"""Time parsing as Column expressions, independent of the session time zone.

Source fields carry time as epoch milliseconds, epoch seconds or the English
``created_at`` text with its own zone offset. Every parser here returns a
TIMESTAMP or NULL and never raises, so a bad value in one row cannot fail a job
that runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instants Spark can represent: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59.999999Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
MIN_EPOCH_MILLIS = MIN_EPOCH_SECONDS * 1000
MAX_EPOCH_MILLIS = MAX_EPOCH_SECONDS * 1000 + 999

# Text of an integer: an optional minus sign and decimal digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"

# English `EEE MMM dd HH:mm:ss Z yyyy`, e.g. `Tue Dec 31 00:14:22 -0700 2013`.
# The weekday must be an English abbreviation but is not checked against the date.
CREATED_AT_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)
# Datetime pattern for the text after the weekday.
CREATED_AT_TAIL_PATTERN = "MMM dd HH:mm:ss Z yyyy"

SECONDS_PER_DAY = 86400


def integer_value(text: Column) -> Column:
    """BIGINT of integer text that fits 64 bits, else NULL (exponents, junk, overflow)."""
    as_text = text.cast("string")
    return F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint"))


def from_epoch_millis(millis: Column, whole_seconds: bool = False) -> Column:
    """Timestamp of epoch milliseconds, NULL outside years 1-9999.

    With ``whole_seconds`` the instant is floored to the second, as the load
    does; otherwise milliseconds are kept, as the backfill does.
    """
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    ts = F.timestamp_millis(F.when(in_range, millis))
    if whole_seconds:
        ts = F.timestamp_seconds(F.unix_seconds(ts))
    return ts


def from_epoch_seconds(seconds: Column) -> Column:
    """Timestamp of epoch seconds, NULL outside years 1-9999."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def parse_created_at(text: Column) -> Column:
    """Instant of an English ``EEE MMM dd HH:mm:ss Z yyyy`` text with its own offset.

    The shape is checked with a regular expression first (strict: no missing
    offset, ISO form or trailing text), then the part after the weekday is
    parsed; impossible dates such as Feb 30 give NULL.
    """
    shaped = F.when(text.rlike(CREATED_AT_SHAPE), F.substring(text, 5, 64))
    ts = F.try_to_timestamp(shaped, F.lit(CREATED_AT_TAIL_PATTERN))
    seconds = F.unix_seconds(ts)
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_text(ts: Column) -> Column:
    """UTC calendar date as ``yyyy-MM-dd`` text."""
    return utc_day(ts).cast("string")


def day_of_epoch_seconds(seconds: int) -> int:
    """Days since 1970-01-01 of an epoch-seconds value (floor), for literal bounds."""
    return seconds // SECONDS_PER_DAY

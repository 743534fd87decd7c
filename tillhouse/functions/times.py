"""Timestamp parsing and date arithmetic.

All timestamps are ``timestamp_ntz``, and results are independent of the session time zone.
Unparseable strings yield null rather than raising an error.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_MIN_MICROS = (datetime(1, 1, 2) - _EPOCH) // timedelta(microseconds=1)
_MAX_MICROS = (datetime.max - _EPOCH) // timedelta(microseconds=1)

# Seconds in 1,000 years of 365 days. Epoch values this large are assumed to use a finer unit.
_EPOCH_UNIT_LIMIT = 31_536_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?\z"


def timestamp(moment: date | datetime) -> Column:
    """Create a timestamp literal. Dates are interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_local(utc_timestamp: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, accounting for daylight saving.

    ``convert_timezone`` gives the same result but resolves both time zones for every row.
    """
    since_epoch = F.to_timestamp_ntz(utc_timestamp) - timestamp(_EPOCH)
    instant = F.timestamp_seconds(since_epoch.cast("decimal(19,6)"))
    return _from_micros(F.unix_micros(F.from_utc_timestamp(instant, time_zone)))


def week_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(moment), "week")


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def days_crossed(start: Column | str, end: Column | str) -> Column:
    """Count day boundaries crossed, so 23:59 to 00:01 is one day. Negative if ``end`` is earlier."""
    return F.datediff(F.to_date(end), F.to_date(start))


def weeks_crossed(start: Column | str, end: Column | str) -> Column:
    """Count week boundaries (Monday 00:00) between two timestamps."""
    return (F.datediff(week_start(end), week_start(start)) / 7).cast("int")


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Count hour boundaries between two timestamps."""
    return days_crossed(start, end).cast("bigint") * 24 + F.hour(end) - F.hour(start)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries between two timestamps."""
    return hours_crossed(start, end) * 60 + F.minute(end) - F.minute(start)


def epoch_minute(moment: Column | str) -> Column:
    """Return minutes since the Unix epoch, uniquely identifying the calendar minute."""
    return minutes_crossed(timestamp(_EPOCH), moment)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds, numeric or string, to a UTC timestamp."""
    return _try_from_micros(millis.try_cast("decimal(30,3)") * 1000)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO date or timestamp, ignoring any time zone offset."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO string to a UTC timestamp, assuming UTC if it has no offset."""
    offset = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    text_with_offset = F.concat(
        parse_wall_clock(text).cast("string"),
        F.when(offset != "", offset).otherwise("Z"),
    )
    return _from_micros(F.unix_micros(text_with_offset.try_cast("timestamp_ltz")))


def parse_epoch_or_instant(text: Column) -> Column:
    """Parse an ISO string or integer epoch to UTC, inferring the epoch unit from its magnitude."""
    epoch = text.try_cast("decimal(25,0)")
    magnitude = F.abs(epoch)
    micros = (
        F.when(magnitude < _EPOCH_UNIT_LIMIT, epoch * 1_000_000)
        .when(magnitude < _EPOCH_UNIT_LIMIT * 1_000, epoch * 1_000)
        .when(magnitude < _EPOCH_UNIT_LIMIT * 1_000_000, epoch)
        .otherwise(epoch / 1_000)
    )
    is_epoch = text.rlike(r"^[+-]?\d+\z")
    return F.when(is_epoch, _try_from_micros(micros)).otherwise(
        parse_utc_timestamp(text)
    )


def _from_micros(micros: Column) -> Column:
    return timestamp(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def _try_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds, truncating fractions. Return null outside the years 1 to 9999."""
    truncated_micros = micros.try_cast("bigint")
    return _from_micros(
        F.when(truncated_micros.between(_MIN_MICROS, _MAX_MICROS), truncated_micros)
    )

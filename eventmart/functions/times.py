"""Column expressions for timezone-naive (wall-clock) timestamps.

Event timestamps have no time zone. Several Spark functions (``date_format``, ``date_trunc``, ``timestampdiff``,
``unix_micros``) convert them through the session time zone, which shifts values around daylight-saving
transitions. These helpers avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.columns import ColumnOrName, as_column

# Durations in microseconds, the unit of epoch_micros.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO 8601 timestamp. Group 1 captures the wall-clock time, excluding sub-microsecond digits and any zone suffix.
_ISO_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:(?<=\.\d{6})\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)

_EPOCH = date(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or a date (at midnight)."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_between(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    return (as_column(timestamp) >= timestamp_ntz_literal(start)) & (
        as_column(timestamp) < timestamp_ntz_literal(end)
    )


def try_parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string, returning null unless the entire string is a valid timestamp.

    The date and time may be separated by ``T`` or a space. Fractional seconds are truncated to microseconds,
    and any time zone suffix is ignored.
    """
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def event_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def date_key(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyyMMdd`` date key string."""
    day = event_date(timestamp)
    return F.lpad(
        (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).cast("string"), 8, "0"
    )


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyyMMddHHmmss`` string."""
    return F.regexp_replace(as_column(timestamp).cast("string"), r"\.\d+$|[-: ]", "")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    day = event_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of :func:`epoch_micros`."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def time_bucket_start(timestamp: ColumnOrName, bucket_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_micros`` and return it in epoch microseconds."""
    micros = epoch_micros(timestamp)
    return micros - F.pmod(micros, F.lit(bucket_micros))

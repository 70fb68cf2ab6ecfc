"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.text import is_full_match

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // MILLISECOND


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def floor_divide(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned, half-open period containing a timestamp."""
    if duration <= timedelta(0):
        raise ValueError(f"a period must have a positive length, not {duration}")
    return floor_divide(F.unix_micros(timestamp), micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index * micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned, half-open period."""
    return period_start(period_index(timestamp, duration), duration)


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(period_index(timestamp, DAY))


def format_time_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a filename-safe UTC string, such as ``20240304T211000Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = epoch + F.unix_micros(timestamp) * F.lit(timedelta(microseconds=1))
    return F.concat(F.translate(utc_ntz.cast("string"), " -:", "T"), F.lit("Z"))


def parse_time_label(label: Column) -> Column:
    """Parse a label produced by :func:`format_time_label` into a timestamp."""
    return F.to_timestamp(label, "yyyyMMdd'T'HHmmss[.SSSSSS]X")


def parse_instant(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` plus ``Z`` or an offset; return null otherwise."""
    return F.when(is_full_match(text, _ISO_INSTANT), text.try_cast("timestamp"))

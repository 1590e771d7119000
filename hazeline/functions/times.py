"""Timestamp parsing and formatting, independent of the session time zone. Invalid strings parse to null."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import as_column

_ISO_DATE_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_WITH_ZONE = _ISO_DATE_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"
_ISO_WITHOUT_ZONE = _ISO_DATE_TIME + r"\z"
_LOCAL_MINUTE = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset."""
    text = as_column(text)
    with_offset = F.when(text.rlike(_ISO_WITH_ZONE), text).when(
        text.rlike(_ISO_WITHOUT_ZONE), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_local_minute(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm`` string as ``timestamp_ntz``."""
    text = as_column(text)
    return F.when(text.rlike(_LOCAL_MINUTE), text.try_cast("timestamp_ntz"))


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by elapsed time. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def window_start_micros(instant: Column | str, window_duration: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the UTC-aligned tumbling window containing the timestamp."""
    epoch_micros = F.unix_micros(instant)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_duration)))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day = timedelta(days=1)
    return F.date_from_unix_date(
        (window_start_micros(instant, day) / to_micros(day)).cast("int")
    )


def calendar_features(timestamp_ntz: Column) -> dict[str, Column]:
    """Extract the ``month`` and ``hour`` model features from a ``timestamp_ntz`` column."""
    return {"month": F.month(timestamp_ntz), "hour": F.hour(timestamp_ntz)}


def clock_text(instant: Column | str) -> Column:
    """Format a timestamp as ``HH:mm:ss`` in UTC, or ``N/A`` if it is null."""
    return F.coalesce(
        F.substring(to_utc_ntz(instant).cast("string"), 12, 8), F.lit("N/A")
    )


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``, omitting fractional seconds when zero."""
    whole_seconds = F.translate(
        F.substring(to_utc_ntz(instant).cast("string"), 1, 19), " ", "T"
    )
    micros = F.pmod(F.unix_micros(instant), F.lit(1_000_000))
    fraction_suffix = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return F.concat(whole_seconds, fraction_suffix, F.lit("+00:00"))

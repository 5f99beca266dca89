"""Date and time expressions. Dates are in UTC, regardless of the session or system time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date with optional time, fractional seconds (up to six digits) and offset. The cast validates their ranges.
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIME = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_OFFSET}?)?\z"
)


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse an ISO 8601 string as a timestamp. The offset defaults to UTC and the time to midnight.

    Invalid non-null input returns null or, if `strict`, fails the job.
    """
    n_bytes = F.octet_length(text)
    lacks_offset = (n_bytes == len("YYYY-MM-DD HH:MM:SS")) | ~text.rlike(
        rf"{_OFFSET}\z"
    )
    suffix = (
        F.when(n_bytes == len("YYYY-MM-DD"), " 00:00:00Z")
        .when(lacks_offset, "Z")
        .otherwise("")
    )
    timestamp = F.when(
        text.rlike(_ISO_TIME), F.concat(text, suffix).try_cast("timestamp")
    )
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("Unreadable time: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the Unix epoch, for a `width` of whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_bucket(timestamp, timedelta(hours=1)) * 3600)


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC and defaulting to the current time."""
    if dt is None:
        return datetime.now(UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)

"""UTC date and time helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[T ][0-9]{2}:[0-9]{2}"
_ISO_SECONDS = r":[0-9]{2}(?:\.[0-9]+)?"
_ISO_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
# Convert ISO 8601 basic format to extended format, and decimal commas to decimal points.
_ISO_REWRITES = {
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})(?=T|\z)": "$1-$2-$3",
    r"(?<=T[0-9]{2}|T[0-9]{4})(?=[0-9]{2})": ":",
    ",": ".",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket_start(instant: Column | str, width: timedelta) -> Column:
    """Return the start of a timestamp's fixed-width time bucket, in epoch microseconds."""
    epoch_micros = F.unix_micros(instant)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY.total_seconds()).cast("int")
    )


def utc_epoch_day(instant: Column | str) -> Column:
    """Return UTC days since the Unix epoch. Null maps to a sentinel that sorts before all days."""
    return F.coalesce(
        F.floor(F.unix_seconds(instant) / DAY.total_seconds()), F.lit(-(2**31))
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    normalized = text
    for pattern, replacement in _ISO_REWRITES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    # Wrap the expression in an array so it appears once in the query plan instead of at each use.
    fallback_timestamp = F.transform(
        F.array(normalized), _parse_extended_iso_timestamp
    )[0]
    return F.coalesce(_parse_extended_iso_timestamp(text), fallback_timestamp)


def _parse_extended_iso_timestamp(text: Column) -> Column:
    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A{_ISO_DATE}{pattern}\z")

    with_seconds = F.regexp_replace(text, rf"({_ISO_TIME})(?!:)", "$1:00")
    full_timestamp = (
        F.when(matches_format(_ISO_TIME + _ISO_SECONDS + _ISO_OFFSET), text)
        .when(matches_format(_ISO_TIME + _ISO_OFFSET), with_seconds)
        .when(
            matches_format(f"{_ISO_TIME}(?:{_ISO_SECONDS})?"),
            F.concat(with_seconds, F.lit("Z")),
        )
        .when(matches_format(""), F.concat(text, F.lit("T00:00:00Z")))
    )
    return full_timestamp.try_cast("timestamp_ltz")

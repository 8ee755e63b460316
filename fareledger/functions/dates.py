"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    length,
    lit,
    lpad,
    make_date,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    timestamp_add,
    timestamp_seconds,
    transform,
    trunc,
    unix_seconds,
    weekofyear,
    when,
)

SECONDS_PER_DAY = 86_400

# Epoch values above this are treated as milliseconds, since as seconds they would fall after the year 5000.
MILLISECOND_THRESHOLD = 100_000_000_000

# Maximum epoch seconds that fit in a 64-bit microsecond timestamp, rounded down.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

# ISO 8601 in extended or basic format: a calendar, week or ordinal date, with an optional time and optional offset.
_ISO_TIME = (
    r"\A(?<date>\d{4}(?:-\d\d-\d\d|\d{4}|-W\d\d-[1-7]|W\d\d[1-7]|-?\d{3}))"
    r"(?:[T ](?<hour>[01]\d|2[0-3]|24(?![:.,0]*[1-9]))(?::?(?<minute>[0-5]\d)(?::?(?<second>[0-5]\d|(?<=59:?)60))?)?"
    r"(?:[.,](?<fraction>\d{1,12})\d*)?(?<offset>Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_ISO_PARTS = "${date}|${hour}|${minute}|${second}|${fraction}"
_ISO_OFFSET = r"[T ][\d:.,]+(Z|[+-].*)\z"

# The common format, which Spark can cast directly.
_PLAIN_ISO_TIME = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(timestamp), "week")


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the timestamp's date in the row's IANA time zone, or null if the time zone is null."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using buckets of width `seconds` counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds are within the supported timestamp range."""
    return seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values return null instead of failing the job."""
    return timestamp_seconds(when(is_valid_epoch(seconds), seconds))


def is_millisecond_epoch(
    epoch: Column, threshold: int = MILLISECOND_THRESHOLD
) -> Column:
    """Check whether an epoch value is large enough to be treated as milliseconds."""
    return epoch > threshold


def normalize_epoch(epoch: Column, threshold: int = MILLISECOND_THRESHOLD) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp truncated to whole seconds."""
    whole_seconds = call_function("div", epoch, lit(1000))
    return from_epoch_seconds(
        when(is_millisecond_epoch(epoch, threshold), whole_seconds).otherwise(epoch)
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp without time zone, ignoring any offset.

    Returns null if the string is invalid or lacks a complete date. 24:00 rolls over to the next day, and a leap
    second to the next minute.
    """
    parts = when(
        text.rlike(_ISO_TIME), split(regexp_replace(text, _ISO_TIME, _ISO_PARTS), r"\|")
    )
    fallback = transform(
        array(parts),
        lambda groups: _build_timestamp_ntz(*[groups[i] for i in range(5)]),
    )[0]
    return coalesce(
        regexp_extract(text, _PLAIN_ISO_TIME, 1).try_cast("timestamp_ntz"), fallback
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    offset = regexp_extract(text, _ISO_OFFSET, 1)
    time_zone = when(offset == "", "Z").otherwise(offset)
    return concat(parse_timestamp_ntz(text).cast("string"), time_zone).try_cast(
        "timestamp"
    )


def _build_timestamp_ntz(
    iso_date: Column, hour: Column, minute: Column, second: Column, fraction: Column
) -> Column:
    """Build a timestamp from ISO 8601 components.

    Missing components are empty strings. `fraction` applies to the smallest unit present.
    """
    hours, minutes, seconds = (
        lpad(part, 2, "0").cast("bigint") for part in (hour, minute, second)
    )
    unit_seconds = when(second != "", 1).when(minute != "", 60).otherwise(3600)
    picos = (hours * 3600 + minutes * 60 + seconds) * 10**12 + rpad(
        fraction, 12, "0"
    ).cast("bigint") * unit_seconds
    midnight = _parse_iso_date(replace(iso_date, lit("-"))).cast("timestamp_ntz")
    return timestamp_add(
        "MICROSECOND", call_function("div", picos, lit(10**6)), midnight
    )


def _parse_iso_date(text: Column) -> Column:
    """Parse a YYYYMMDD, YYYYDDD or YYYYWwwD date. Week 1 is the week containing 4 January."""
    year = substring(text, 1, 4).cast("int")
    week = substring(text, 6, 2).cast("int")
    weekday = substring(text, 8, 1).cast("int")
    week_date = date_add(
        trunc(make_date(year, lit(1), lit(4)), "week"), 7 * week + weekday - 8
    )
    ordinal_date = date_add(
        make_date(year, lit(1), lit(1)), substring(text, 5, 3).cast("int") - 1
    )
    return (
        when(text.contains("W"), when(weekofyear(week_date) == week, week_date))
        .when(length(text) == 7, when(F.year(ordinal_date) == year, ordinal_date))
        .otherwise(regexp_replace(text, "(....)(..)", "$1-$2-").try_cast("date"))
    )

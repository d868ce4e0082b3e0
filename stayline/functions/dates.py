"""Date and timestamp parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.functions.rules import first_match, lookup

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ANY_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?(?: ?[ap]m)?(?:z|[+-]\d\d(?::?\d\d)?)?"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\d[T ]{_TIME}(?:\.\d+)?"
_LOG_TIME = rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{{2}} \d\d {_TIME} [+-]\d{{4}} {_YEAR}\z"
# Hand-entered and spreadsheet date patterns, mapped to their year-month-day replacements.
_DATE_PATTERNS = {
    rf"({_YEAR})-(\d\d?)-(\d\d?)": "$1-$2-$3",
    rf"({_YEAR})/(\d\d?)/(\d\d?)": "$1-$2-$3",
    rf"(\d\d?)/(\d\d?)/({_YEAR})": "$3-$1-$2",
    rf"([a-z]+) (\d\d?),? ({_YEAR})": "$3-$1-$2",
    rf"(\d\d?)[- ]([a-z]+)[- ]({_YEAR})": "$3-$2-$1",
}


def parse_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd, yyyy/MM/dd or MM/dd/yyyy date. Return null if invalid.

    The first format may be followed by a space or a T and a time component, which is dropped.
    """
    iso = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]{_TIME})?\z"
    year_first = rf"\A{_YEAR}/\d\d/\d\d\z"
    month_first = rf"\A(\d\d)/(\d\d)/({_YEAR})\z"
    return first_match(
        [
            (text.rlike(iso), F.substring(text, 1, 10)),
            (text.rlike(year_first), F.replace(text, F.lit("/"), F.lit("-"))),
            (text.rlike(month_first), F.regexp_replace(text, month_first, "$3-$1-$2")),
        ]
    ).try_cast("date")


def parse_any_day(text: Column) -> Column:
    """Like ``parse_day``, but also without leading zeros, as January 5, 2025, or as 5-Jan-2025.

    English month names, full or of three letters, match in any case. Any form may go on with a time
    of day, which is dropped. With slashes, the month comes before the day.
    """
    cleaned = F.lower(F.trim(text))
    patterns = {
        rf"\A{pat}(?:(?:t|,? ){_ANY_TIME})?\z": repl
        for pat, repl in _DATE_PATTERNS.items()
    }
    ymd = first_match(
        (cleaned.rlike(pat), F.regexp_replace(cleaned, pat, repl))
        for pat, repl in patterns.items()
    )
    months = {
        name[:end]: str(n) for n, name in enumerate(MONTH_NAMES, 1) for end in (3, None)
    }
    date_parts = F.transform(F.split(ymd, "-"), lambda part: lookup(part, months, part))
    return F.array_join(date_parts, "-").try_cast("date")


def parse_log_time(text: Column) -> Column:
    """The instant written like ``Tue Mar 04 22:10:47 +0000 2025``, else null.

    The weekday has to be one, but need not fit the date.
    """
    without_weekday = F.substr(text, F.lit(5))
    timestamp = F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(text.rlike(_LOG_TIME), timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp such as ``2025-03-04T22:10:47+05:30``. Return null if invalid.

    Accepts fractional seconds and a space in place of the T. Z, or no offset, means UTC.
    """
    return first_match(
        [
            (text.rlike(rf"{_ISO_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text),
            (text.rlike(rf"{_ISO_TIME}\z"), F.concat(text, F.lit("Z"))),
        ]
    ).try_cast("timestamp_ltz")


# Parsers for the supported message log timestamp formats.
TIME_FORMATS = {"log": parse_log_time, "iso": parse_iso_time}


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: dt.date) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return F.lit(dt.datetime.combine(date, dt.time.min, dt.timezone.utc))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR

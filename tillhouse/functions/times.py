"""Date and TIMESTAMP_NTZ expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    when,
    year,
)

# Reject signed years, years longer than four digits and year zero, which Spark's casts accept.
_STARTS_WITH_YEAR = r"^\s*(?!0000)\d{4}(?!\d)"
_LEADING_DATE_AND_TIME = r"^\s*((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)"


def parse_purchase_date(timestamp: Column) -> Column:
    """Parse the leading ISO date, ignoring any time or time zone; null if missing or invalid."""
    return when(timestamp.rlike(_STARTS_WITH_YEAR), timestamp.try_cast("date"))


def parse_purchase_time(timestamp: Column) -> Column:
    """Parse the leading ISO date and time to second precision; null if missing or invalid."""
    return regexp_extract(timestamp, _LEADING_DATE_AND_TIME, 1).try_cast(
        "timestamp_ntz"
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    parts = year(time), month(time), day(time), hour(time)
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def format_iso_timestamp(time: Column) -> Column:
    """Format as ISO 8601 without a time zone, with six fractional digits or none for whole seconds."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    fraction = regexp_extract(text, r"\.\d+", 0)
    micros = when(fraction != "", rpad(fraction, 7, "0")).otherwise("")
    return concat(substring_index(text, ".", 1), micros)


def timestamp_ntz_literal(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal from a string."""
    return lit(text).cast("timestamp_ntz")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since 1970-01-01 00:00:00."""
    return (time - timestamp_ntz_literal("1970-01-01")).cast("long")

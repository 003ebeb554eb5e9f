"""Timestamp and UTC calendar expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, the precision of a Spark timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Validate strings first because Spark's cast is lenient: it also accepts a bare year or a time without a zone, for example.
_RECORD_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIME = (
    r"\A(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)[T ]"
    r"(?<hour>\d\d)((?<colon>:?)(?<minute>\d\d)(\k<colon>(?<second>\d\d)([.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(:?\d\d)?)\z"
)
# Matches a year and an optional dash, followed by either an ISO week and weekday or a day of the year.
_WEEK_OR_ORDINAL_DATE = r"\A(?!0000)(\d{4})(-?)(?:W(\d\d)\2([1-7])|(\d{3}))(?=[T ])"


def parse_record_time(text: Column) -> Column:
    """Parse a timestamp in the publishers' format. Return null for other formats and invalid timestamps."""
    return when(text.rlike(_RECORD_TIME), text.try_cast("timestamp"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone. Return null for other formats and invalid timestamps.

    Accepts calendar dates (`2025-03-04`), week dates (`2025-W10-2`) and ordinal dates (`2025-063`). Separators,
    seconds and minutes are optional, and fractional seconds may follow a period or a comma.
    """
    normalized = concat(
        _parse_week_or_ordinal_date(text).cast("string"),
        regexp_replace(text, _WEEK_OR_ORDINAL_DATE, ""),
    )
    return when(
        text.rlike(_WEEK_OR_ORDINAL_DATE), _parse_calendar_time(normalized)
    ).otherwise(_parse_calendar_time(text))


def _parse_week_or_ordinal_date(text: Column) -> Column:
    """Parse a leading week date or ordinal date. Return null if the week or day is out of range for the year."""
    year, week, weekday, ordinal = (
        regexp_extract(text, _WEEK_OR_ORDINAL_DATE, n).try_cast("int")
        for n in (1, 3, 4, 5)
    )
    # ISO week 1 contains 4 January, and each week belongs to the year of its Thursday.
    thursday = date_add(trunc(make_date(year, lit(1), lit(4)), "week"), 7 * week - 4)
    ordinal_date = date_add(make_date(year, lit(1), lit(1)), ordinal - 1)
    return when(F.year(thursday) == year, date_add(thursday, weekday - 4)).when(
        F.year(ordinal_date) == year, ordinal_date
    )


def _parse_calendar_time(text: Column) -> Column:
    extended_format = (
        "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
    )
    normalized = regexp_replace(
        regexp_replace(text, _ISO_TIME, extended_format), ":(?=[:.])", ":00"
    )
    return when(text.rlike(_ISO_TIME), normalized.try_cast("timestamp"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def floor_time(instant: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros` since the Unix epoch."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_time(instant, HOUR)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / (DAY // SECOND)).cast("int")
    )


def utc_week_start(instant: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(instant), "week")


def format_utc_timestamp(instant: Column | str, separator: str) -> Column:
    """Format a timestamp as `2025-03-04T05:06:07.089000+00:00`, omitting fractional seconds when they are zero."""
    micros_of_day = pmod(unix_micros(instant), lit(DAY))

    def format_field(unit: int, parent_unit: int, width: int) -> Column:
        return lpad(
            floor(micros_of_day % parent_unit / unit).cast("string"), width, "0"
        )

    time_of_day = concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    fraction = when(micros_of_day % SECOND == 0, "").otherwise(
        concat(lit("."), format_field(1, SECOND, 6))
    )
    return concat(
        utc_day(instant).cast("string"),
        lit(separator),
        time_of_day,
        fraction,
        lit("+00:00"),
    )

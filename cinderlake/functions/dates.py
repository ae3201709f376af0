"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

JULIAN_DAY_OF_1970 = 2440587.5
# 0001-01-01 and 9999-12-31, in days since the Unix epoch.
FIRST_DAY, LAST_DAY = -719162, 2932896


def try_date_from_ordinal(year: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a date from a year and a 1-based day of year, or return null if it is invalid."""
    year, day = as_column(year), as_column(day)
    date = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1)
    in_range = year.between(1, 9999) & day.between(1, 366)
    # Day 366 of a non-leap year would otherwise roll over into January.
    return F.when(in_range, F.when((day < 366) | (F.month(date) == 12), date))


def date_from_ordinal(year: ColumnOrName, day: ColumnOrName) -> Column:
    """Like ``try_date_from_ordinal``, but fail the query on a null argument or an invalid date."""
    message = F.format_string("There is no day %s in year %s", day, year)
    return F.coalesce(try_date_from_ordinal(year, day), F.raise_error(message))


def days_between(
    start: ColumnOrName, end: ColumnOrName, max_days: int | None = None
) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty array if ``end`` is earlier.

    The query fails if either date is null or unparseable, or if the interval exceeds ``max_days``.
    """
    start_date = as_column(start).try_cast("date")
    end_date = as_column(end).try_cast("date")
    days = F.when(end_date < start_date, F.array().cast("array<date>"))
    if max_days is not None:
        too_long_error = F.raise_error(f"An interval is longer than {max_days} days")
        days = days.when(F.datediff(end_date, start_date) >= max_days, too_long_error)
    invalid_date_error = F.raise_error("An interval needs two readable dates")
    return days.when(
        start_date <= end_date, F.sequence(start_date, end_date)
    ).otherwise(invalid_date_error)


def adjust_year_rollover(start: ColumnOrName, end: ColumnOrName) -> Column:
    """If ``end`` precedes ``start``, move it to the same day of year in the year after ``start``."""
    start, end = as_column(start), as_column(end)
    year_end = F.make_date(F.year(start), F.lit(12), F.lit(31))
    return F.when(end < start, F.date_add(year_end, F.dayofyear(end))).otherwise(end)


def julian_to_unix_day(julian_day: ColumnOrName) -> Column:
    """Convert a Julian day number to whole days since the Unix epoch."""
    return F.floor(as_column(julian_day) - JULIAN_DAY_OF_1970)


def julian_date(julian_day: ColumnOrName) -> Column:
    """Convert a Julian day number to a date, returning null outside the years 1 to 9999."""
    unix_day = julian_to_unix_day(julian_day)
    return F.when(
        unix_day.between(FIRST_DAY, LAST_DAY),
        F.date_from_unix_date(unix_day.cast("int")),
    )


def julian_timestamp(julian_day: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Build a UTC timestamp from a Julian day and an HHmm time. Invalid times default to midnight."""
    unix_day = julian_to_unix_day(julian_day)
    minutes = unix_day * 1440 + F.coalesce(minute_of_day(hhmm), F.lit(0))
    return F.when(
        unix_day.between(FIRST_DAY, LAST_DAY), F.timestamp_seconds(minutes * 60)
    )


def minute_of_day(hhmm: ColumnOrName) -> Column:
    """Parse a strict HHmm time into minutes since midnight, or return null if it is invalid."""
    hhmm = as_column(hhmm)
    minutes = hhmm.substr(1, 2).try_cast("int") * 60 + hhmm.substr(3, 2).try_cast("int")
    return F.when(hhmm.rlike(r"^(?:[01]\d|2[0-3])[0-5]\d\z"), minutes)


def period_number(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of periods between the Unix epoch and a timestamp, rounded down."""
    micros = F.unix_micros(timestamp)
    period = F.lit(period_micros)
    return F.call_function("div", micros - F.pmod(micros, period), period)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))

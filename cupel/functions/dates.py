"""Date functions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    get,
    lit,
    make_date,
    raise_error,
    trunc,
    when,
)

from cupel.functions.numbers import divide_whole

# Days per month in a non-leap year, indexed by month number.
_MONTH_DAYS = [0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_int_date(date_int: Column, strict: bool = False) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid.

    With ``strict``, an eight-character value that is not a valid date, such as 20230230, fails the job.
    """
    # Arithmetic is six times faster than string parsing. Spark inlines this expression into every filter on its
    # result, so it is also kept short enough for the generated code to stay within the JVM's compilation size limit.
    year = divide_whole(date_int, 10_000)
    month = divide_whole(date_int, 100) % 100
    day = date_int % 100
    is_leap_day = (
        date_int % when(date_int % 1_000_000 == 229, 4_000_000).otherwise(40_000) == 229
    )
    is_valid = day.between(1, get(lit(_MONTH_DAYS), month.cast("int"))) | is_leap_day
    parsed = when(
        date_int.between(10_000_000, 99_999_999) & is_valid, make_date(year, month, day)
    )
    if not strict:
        return parsed
    invalid_date_error = raise_error(
        concat(lit("impossible date: "), date_int.cast("string"))
    )
    return parsed.when(_has_eight_characters(date_int), invalid_date_error)


def _has_eight_characters(number: Column) -> Column:
    return number.between(10_000_000, 99_999_999) | number.between(
        -9_999_999, -1_000_000
    )


def is_impossible_date(date_int: Column) -> Column:
    """Return true if a value has eight characters, counting any minus sign, but is not a valid yyyyMMdd date."""
    return _has_eight_characters(date_int) & parse_int_date(date_int).isNull()


def null_future_dates(date_col: Column, as_of: datetime) -> Column:
    """Replace dates after ``as_of`` with null. No lower bound is applied."""
    return when(date_col <= lit(as_of.date()), date_col)


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for use in month arithmetic and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def completed_years(birthdate: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``, or null before birth. In non-leap years a 29 February birthday falls on 1 March."""

    def to_date_int(date_col: Column) -> Column:
        return (
            F.year(date_col).cast("bigint") * 10_000
            + F.month(date_col) * 100
            + dayofmonth(date_col)
        )

    return when(
        birthdate <= as_of,
        divide_whole(to_date_int(as_of) - to_date_int(birthdate), 10_000).cast("int"),
    )

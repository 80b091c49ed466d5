"""Date expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions import ColumnOrName, as_column


def date_from_int(column: str) -> Column:
    """Convert a ``yyyyMMdd`` integer column to a date, returning null for invalid values.

    Arithmetic is about four times as fast as casting to a string and parsing it.
    """
    quoted = f"`{column}`"
    year = f"int({quoted} div 10000)"
    month = f"int({quoted} div 100) % 100"
    day = f"int({quoted} % 100)"
    return F.expr(f"""
        CASE WHEN {quoted} >= 10000101 AND {quoted} <= 99991231 AND {month} >= 1 AND {month} <= 12 THEN
            CASE WHEN {day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))))
                THEN make_date({year}, {month}, {day})
            END
        END""")


def strict_date_from_int(column: str) -> Column:
    """Like ``date_from_int``, but fail the job on an eight-character value that is not a valid date (e.g. 20230230)."""
    date_str = F.col(column).cast("string")
    error = F.raise_error(F.concat(F.lit(f"{column} is no calendar day: "), date_str))
    return F.coalesce(date_from_int(column), F.when(F.length(date_str) == 8, error))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since year 0, so that subtraction gives a difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def age_in_years(birthdate: ColumnOrName, today: date) -> Column:
    """Return the age in whole years as of ``today``."""
    birthdate = as_column(birthdate)
    is_before_birthday = (
        F.month(birthdate) * 100 + F.dayofmonth(birthdate)
        > today.month * 100 + today.day
    )
    return today.year - F.year(birthdate) - is_before_birthday.cast("int")

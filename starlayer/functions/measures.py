"""Arithmetic on amounts, quantities and prices. Monetary values are whole units, multiplied as 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions import ColumnOrName, as_column


def wide(number: ColumnOrName) -> Column:
    """Cast to long so that multiplying two 32-bit integers cannot overflow."""
    return as_column(number).cast("long")


def total(number: ColumnOrName) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and truncate toward zero, returning null on division by zero."""
    return F.call_function(
        "div", as_column(dividend), F.nullif(as_column(divisor), F.lit(0))
    )


def margin(
    amount: ColumnOrName, quantity: ColumnOrName, unit_cost: ColumnOrName
) -> Column:
    """Return the sales amount minus the cost of goods sold."""
    return wide(amount) - wide(quantity) * wide(unit_cost)

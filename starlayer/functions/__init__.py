"""Column expressions. All use Spark's built-in functions and run in generated JVM code."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def isolate_codegen(value: Column) -> Column:
    """Return an equivalent expression that Spark compiles into a separate generated method.

    Whole-stage codegen inlines a stage's expressions into one loop, which the JVM stops optimising if it gets too big.
    Subexpression elimination moves an expression referenced twice out of the loop and evaluates it once per row.
    """
    return F.least(value, value)


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, it would be re-evaluated for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]

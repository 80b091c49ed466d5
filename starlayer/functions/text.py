"""String normalization and code lookup expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlayer.functions import ColumnOrName, as_column

UNKNOWN = "n/a"


def normalize_key(text: ColumnOrName) -> Column:
    """Normalize a string key for joining, grouping and sorting by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(text))


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a code or label for lookup by uppercasing it and trimming leading and trailing spaces."""
    return F.upper(F.trim(text))


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def normalize_if_string(df: DataFrame, column: str) -> Column:
    """Apply ``normalize_key`` to a string column; return any other column unchanged."""
    return normalize_key(column) if column in get_string_columns(df) else F.col(column)


def map_code_to_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up a code's label, ignoring case and surrounding spaces. Unmapped codes return null."""
    map_args = [
        F.lit(text) for key, label in labels.items() for text in (key.upper(), label)
    ]
    return F.try_element_at(F.create_map(*map_args), normalize_code(code))


def has_stray_space(text: ColumnOrName, strict: bool = False) -> Column:
    """Check for leading spaces. Trailing spaces don't affect joins, so they are only flagged when ``strict`` is set."""
    return (as_column(text) if strict else F.rtrim(text)) != F.trim(text)


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null."""
    return F.when(F.trim(text) != "", as_column(text))

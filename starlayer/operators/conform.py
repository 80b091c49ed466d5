"""Enforce declared schemas and string length limits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.functions.text import get_string_columns
from starlayer.schemas import LOAD_TIMESTAMP_COLUMN, MAX_TEXT_LENGTH


def conform_to_schema(
    df: DataFrame, schema: StructType, max_length: int | None = MAX_TEXT_LENGTH
) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to their declared types.

    Raises ``ValueError`` if a declared column is missing. Strings are never truncated: a value over ``max_length``
    characters fails the job, unless the limit is None.
    """
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"The table lacks declared columns: {', '.join(missing_cols)}")
    typed_df = df.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
    if max_length is None:
        return typed_df
    return typed_df.withColumns(
        {
            name: _enforce_max_length(name, max_length)
            for name in get_string_columns(typed_df)
        }
    )


def _enforce_max_length(column: str, max_length: int) -> Column:
    length_error = F.raise_error(f"{column} is longer than {max_length} characters")
    return F.when(F.length(column) > max_length, length_error).otherwise(F.col(column))


def split_by_max_length(
    df: DataFrame, max_length: int = MAX_TEXT_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose strings are all at most ``max_length`` characters, and the remaining rows."""
    within_limit = F.lit(True)
    for name in get_string_columns(df):
        within_limit &= F.coalesce(F.length(name), F.lit(0)) <= max_length
    return df.filter(within_limit), df.filter(~within_limit)


def find_overlong_values(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Return ``column_name``, ``value`` and ``value_length`` for every string over ``max_length`` characters."""
    unpivoted_df = df.unpivot([], get_string_columns(df), "column_name", "value")
    return unpivoted_df.withColumn("value_length", F.length("value")).filter(
        F.col("value_length") > max_length
    )


def load_timestamp(load_ts: datetime | None = None) -> Column:
    """Return ``load_ts`` as a ``timestamp_ntz``, unaffected by time zone settings. Defaults to the query start time."""
    return (
        F.localtimestamp()
        if load_ts is None
        else F.lit(load_ts.isoformat()).cast("timestamp_ntz")
    )


def with_load_timestamp(df: DataFrame, load_ts: datetime | None = None) -> DataFrame:
    """Add the load timestamp column."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, load_timestamp(load_ts))

"""Projection, filtering, grouping and sorting with the warehouse's string comparison and null semantics."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_if_string


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping`` (old name to new name), in mapping order."""
    return df.select(
        *[F.col(old_name).alias(new_name) for old_name, new_name in mapping.items()]
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, the filter is pushed down to the file scan."""
    return df.filter(reduce(operator.and_, [F.isnotnull(key) for key in keys]))


def filter_current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the current versions, i.e. rows with a null end date."""
    return df.filter(F.isnull(end_col))


def filter_any(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows that satisfy at least one condition. A condition that evaluates to null is not satisfied."""
    return df.filter(reduce(operator.or_, conditions))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where`` but without predicate pushdown, for conditions on expensive derived columns.

    Spark pushes a filter below its input projection, inlining a column's expression at every reference. The generated
    method can then exceed the JVM's compilation limit. ``explode`` drops the same rows and is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], include_null: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``. String keys are returned in normalized form.

    With ``include_null``, keys containing a null are reported even if they occur only once.
    """
    grouped = df.groupBy(*[normalize_if_string(df, key).alias(key) for key in keys])
    counts_df = grouped.agg(F.count("*").alias("duplicate_count"))
    null_conditions = [F.isnull(key) for key in keys] if include_null else []
    return filter_any(counts_df, F.col("duplicate_count") > 1, *null_conditions)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each distinct combination of values, including nulls, with its ``row_count``.

    Strings are grouped by their normalized form and represented by the minimum original value.
    """
    grouped = df.groupBy(
        *[normalize_if_string(df, col).alias(f"_{col}") for col in cols]
    )
    min_values = [F.min(col).alias(col) for col in cols]
    return grouped.agg(*min_values, F.count("*").alias("row_count")).select(
        *cols, "row_count"
    )


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls first, comparing strings by their normalized form."""
    return df.orderBy(*[normalize_if_string(df, col) for col in cols])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's mapping key."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )

"""Parsing and validation rules for individual lines of a CSV feed.

Fields are split on every comma and mapped to columns by position. Quotes are literal, whitespace is preserved,
and only empty fields are null. Spark's CSV reader is more permissive: it skips blank lines, accepts
loosely formatted numbers and dates, and does not report which field failed to parse.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.functions import isolate_codegen
from starlayer.operators.relational import filter_without_pushdown
from starlayer.schemas import BIGINT, DATE, INT, TEXT, MAX_TEXT_LENGTH, TIMESTAMP


class FieldFormat(NamedTuple):
    """Regexes for a non-empty field: ``required`` must match, and the stricter ``plain`` guarantees a valid cast."""

    required: str
    plain: str
    reason: str


_TEXT_PATTERN = f"[^,]{{1,{MAX_TEXT_LENGTH}}}"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SAFE_DATE_PATTERN = "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
_TIME_PATTERN = "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

FIELD_FORMATS = {
    TEXT: FieldFormat(_TEXT_PATTERN, _TEXT_PATTERN, "too_long"),
    INT: FieldFormat(_INTEGER_PATTERN, "-?[0-9]{1,9}", "bad_number"),
    BIGINT: FieldFormat(_INTEGER_PATTERN, "-?[0-9]{1,18}", "bad_number"),
    DATE: FieldFormat(_DATE_PATTERN, _SAFE_DATE_PATTERN, "bad_date"),
    TIMESTAMP: FieldFormat(
        _DATE_PATTERN + _TIME_PATTERN, _SAFE_DATE_PATTERN + _TIME_PATTERN, "bad_date"
    ),
}


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Strip one trailing carriage return from ``line_text`` and split it into a ``fields`` array column."""
    without_cr = F.expr(
        "if(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
    )
    return lines_df.withColumn("line_text", without_cr).withColumn(
        "fields", F.split("line_text", ",")
    )


def cast_fields(schema: StructType) -> list[Column]:
    """Cast ``fields`` to the schema columns. The values are not meaningful for lines that fail validation."""
    columns = []
    for i, field in enumerate(schema):
        cast_sql = f"if(get(fields, {i}) != '', try_cast(get(fields, {i}) AS {field.dataType.simpleString()}), NULL)"
        columns.append(isolate_codegen(F.expr(cast_sql)).alias(field.name))
    return columns


def is_fast_path_valid(schema: StructType) -> Column:
    """Check whether a single regex match proves ``line_text`` valid. This fast path covers nearly all lines."""
    return F.expr(
        _full_match_sql(
            "line_text",
            ",".join(
                f"(?:{FIELD_FORMATS[field.dataType].plain})?+" for field in schema
            ),
        )
    )


def first_validation_error(schema: StructType) -> Column:
    """Return the ``reason`` and ``column_name`` of the first error in ``fields``, or null for a valid or empty line."""
    when_clauses = [
        "WHEN line_text = '' THEN NULL",
        f"WHEN size(fields) != {len(schema)} THEN ('field_count' AS reason, string(NULL) AS column_name)",
    ]
    for i, field in enumerate(schema):
        field_sql, (pattern, _, reason) = (
            f"get(fields, {i})",
            FIELD_FORMATS[field.dataType],
        )
        is_valid_sql = f"{_full_match_sql(field_sql, pattern)} AND try_cast({field_sql} AS {field.dataType.simpleString()}) IS NOT NULL"
        when_clauses.append(
            f"WHEN NOT ({field_sql} = '' OR {is_valid_sql}) THEN ('{reason}' AS reason, '{field.name}' AS column_name)"
        )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def rejected_lines(
    archive_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the given feeds' archived lines that fail validation, with their source location and rejection reason."""
    feed = F.col("feed")
    lines_df = split_fields(
        archive_df.filter(feed.isin(*schemas) & (F.col("line_no") != 1))
    )
    passes_fast_path = F.coalesce(
        *[
            F.when(feed == name, is_fast_path_valid(schema))
            for name, schema in schemas.items()
        ]
    )
    error_cols = [
        isolate_codegen(F.when(feed == name, first_validation_error(schema)))
        for name, schema in schemas.items()
    ]
    candidates_df = lines_df.filter(~passes_fast_path).withColumn(
        "fault", F.array_min(F.array(*error_cols))
    )
    return filter_without_pushdown(candidates_df, F.isnotnull("fault")).select(
        "file_name", "line_no", "feed", "fault.*", "line_text"
    )

"""Column-level data cleansing operators.

Each operator is a projection without a shuffle. It replaces columns in place and passes all others through.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import isolate_codegen
from starlayer.functions.dates import date_from_int, strict_date_from_int
from starlayer.functions.measures import integer_divide, wide
from starlayer.functions.text import UNKNOWN, map_code_to_label

OnInvalid = Literal["error", "null"]
Spellings = Mapping[str, Sequence[str]]


class KeyPart(NamedTuple):
    """A substring of a composite key: its 1-based start, its length, and the separator that replaces its hyphens."""

    start: int
    length: int | None = None
    separator: str = "-"


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({col: F.trim(col) for col in cols})


def decode_codes(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Map codes to labels, ignoring case and surrounding spaces. Null and unmapped codes become ``default``."""
    return df.withColumn(
        col, F.coalesce(map_code_to_label(col, mapping), F.lit(default))
    )


def unify_synonyms(
    df: DataFrame, col: str, groups: Spellings, default: str = UNKNOWN
) -> DataFrame:
    """Map each synonym in ``groups`` to its canonical label, and any other value to ``default``."""
    return decode_codes(df, col, _build_label_lookup(groups), default)


def standardize_values(
    df: DataFrame, col: str, groups: Spellings, blank_label: str = UNKNOWN
) -> DataFrame:
    """Map known synonyms to their labels and trim other values. Null and blank values become ``blank_label``."""
    labels = {**_build_label_lookup(groups), "": blank_label}
    return df.withColumn(
        col, F.coalesce(map_code_to_label(col, labels), F.trim(col), F.lit(blank_label))
    )


def _build_label_lookup(groups: Spellings) -> dict[str, str]:
    return {
        synonym: label for label, synonyms in groups.items() for synonym in synonyms
    }


def split_composite_key(
    df: DataFrame, col: str, parts: Mapping[str, KeyPart]
) -> DataFrame:
    """Split a composite key into named columns by position. A part may overwrite the key column itself."""
    part_exprs = {}
    for name, part in parts.items():
        substring = F.substr(
            col, F.lit(part.start), None if part.length is None else F.lit(part.length)
        )
        part_exprs[name] = (
            substring
            if part.separator == "-"
            else F.replace(substring, F.lit("-"), F.lit(part.separator))
        )
    return df.withColumns(part_exprs)


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix``, matched case-insensitively."""
    has_prefix = F.upper(F.substring(col, 1, len(prefix))) == prefix.upper()
    return df.withColumn(
        col,
        F.when(has_prefix, F.substr(col, F.lit(len(prefix) + 1))).otherwise(F.col(col)),
    )


def remove_characters(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Remove all occurrences of each character in ``chars``."""
    return df.withColumn(
        col, reduce(lambda text, char: F.replace(text, F.lit(char)), chars, F.col(col))
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a per-column default."""
    return df.withColumns(
        {col: F.coalesce(col, F.lit(value)) for col, value in defaults.items()}
    )


def truncate_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to dates, dropping the time of day."""
    return df.withColumns({col: F.col(col).cast("date") for col in cols})


def int_columns_to_date(
    df: DataFrame, cols: Sequence[str], on_invalid: OnInvalid = "error"
) -> DataFrame:
    """Convert ``yyyyMMdd`` integers to dates.

    A value that is not eight characters long is treated as missing and becomes null. An eight-character
    value that is not a valid date fails the job, or becomes null with ``on_invalid="null"``.
    """
    converters = {"error": strict_date_from_int, "null": date_from_int}
    if on_invalid not in converters:
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    return df.withColumns(
        {col: isolate_codegen(converters[on_invalid](col)) for col in cols}
    )


def null_future_dates(df: DataFrame, cols: Sequence[str], as_of: date) -> DataFrame:
    """Set dates strictly after ``as_of`` to null."""
    return df.withColumns(
        {col: F.when(F.col(col) <= F.lit(as_of), F.col(col)) for col in cols}
    )


def repair_amount(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Recompute the amount as quantity times absolute price. If either is null, keep the amount only if positive."""
    positive_amount = F.when(F.col(amount) > 0, wide(amount))
    return df.withColumn(
        amount, F.coalesce(wide(qty) * F.abs(wide(price)), positive_amount)
    )


def repair_price(
    df: DataFrame, amount: str, qty: str, price: str, derive: bool = False
) -> DataFrame:
    """Set a zero price to null if the quantity is zero or null, leaving other errors to the data quality checks.

    With ``derive``, repair as much as possible: take the absolute price, recompute the amount from it, and
    derive a zero or missing price from the amount. The added ``price_derived`` column flags derived prices.
    """
    if not derive:
        has_price_or_qty = (F.col(price) != 0) | (F.col(qty) != 0)
        return df.withColumn(price, F.when(has_price_or_qty, F.col(price)))
    abs_price_df = df.withColumn(price, F.nullif(F.abs(wide(price)), F.lit(0)))
    derived_price = integer_divide(amount, qty)
    return repair_amount(abs_price_df, amount, qty, price).withColumns(
        {
            price: F.coalesce(price, derived_price),
            "price_derived": F.isnull(price) & derived_price.isNotNull(),
        }
    )


def prefer_source(
    df: DataFrame, out: str, cols: Sequence[str], missing: str = UNKNOWN
) -> DataFrame:
    """Coalesce ``cols`` into ``out``, treating ``missing`` as null and using it as the fallback."""
    candidates = [F.nullif(F.col(col), F.lit(missing)) for col in cols]
    return df.withColumn(out, F.coalesce(*candidates, F.lit(missing)))

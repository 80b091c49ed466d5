"""Profile a table to generate candidate data quality rules, which ``quality_rules`` then evaluates.

Only aggregates are collected to the driver: a few quantiles per column, and the values, formats and lengths that
cover at least ``common_share`` of the rows. A column has at most 1 / ``common_share`` of each.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import get_string_columns
from starlayer.operators.grouping import reduce_by_key
from starlayer.schemas import BIGINT, DATE, INT, TIMESTAMP

# Default frequency threshold. Rarer values, formats and lengths are treated as invalid.
MIN_COMMON_SHARE = 0.005
# Lower and upper quantiles that bound a column's typical range.
RANGE_QUANTILES = [0.02, 0.98]

# Column scales: plain numbers, dates, or dates encoded as yyyyMMdd integers.
NUMBERS = "numbers"
DAYS = "days"
DAY_NUMBERS = "day_numbers"

_FORMAT_PATTERNS = {"a": r"\p{L}+", "9": "[0-9]+", " ": " ", "-": "-"}


@dataclass(frozen=True)
class Rule:
    """A candidate rule. Unless ``determinant`` is set, ``text`` is a SQL predicate that valid rows satisfy.

    With a ``determinant``, the rule is a functional dependency: rows with the same determinant value must have the
    same value in ``column``. Each repeated determinant value counts as one case.
    """

    kind: str
    column: str
    text: str
    determinant: str | None = None


class Span(NamedTuple):
    """The typical value range of a column. Bounds for both date scales are stored as date ordinals."""

    column: str
    scale: str
    low: int
    high: int

    def range_rule(self) -> Rule:
        """Build a range rule with a margin for growth, keeping a positive or non-negative lower bound that way."""
        margin = (self.high - self.low) // 4
        low, high = self.low - margin, self.high + margin
        if self.low >= 0:
            low = max(low, min(self.low, 1))
        return Rule(
            "range",
            self.column,
            f"{self.column} BETWEEN {self._literal(low)} AND {self._literal(high)}",
        )

    def resembles(self, other: "Span") -> bool:
        """Return whether two ranges share a scale and mostly overlap, making an ordering rule plausible."""
        overlap = min(self.high, other.high) - max(self.low, other.low)
        return self.scale == other.scale and 2 * overlap > max(
            self.high, other.high
        ) - min(self.low, other.low)

    def _literal(self, value: int) -> str:
        if self.scale == NUMBERS:
            return str(value)
        iso_date = date.fromordinal(min(value, date.max.toordinal())).isoformat()
        return f"DATE '{iso_date}'" if self.scale == DAYS else iso_date.replace("-", "")


def generate_candidate_rules(
    df: DataFrame, common_share: float = MIN_COMMON_SHARE
) -> list[Rule]:
    """Generate all candidate rules. ID columns get no numeric rules, as they are not measures and grow unbounded."""
    id_columns = [
        column for column in df.columns if column.lower().rpartition("_")[2] == "id"
    ]
    return [
        *[Rule("not_null", column, f"{column} IS NOT NULL") for column in df.columns],
        *[
            Rule("unpadded", column, f"{column} = trim({column})")
            for column in get_string_columns(df)
        ],
        *_generate_text_rules(df, common_share),
        *_generate_numeric_rules(_compute_typical_ranges(df.drop(*id_columns))),
        *[
            Rule("dependency", b, f"{a} determines {b}", determinant=a)
            for a, b in permutations(df.columns, 2)
        ],
    ]


def _generate_text_rules(df: DataFrame, common_share: float) -> Iterator[Rule]:
    """Yield rules from each string column's common values, formats and lengths, ignoring padding and blanks."""
    if not get_string_columns(df):
        return
    unpivoted = df.unpivot([], get_string_columns(df), "column", "value").withColumn(
        "value", F.trim("value")
    )
    value_counts = reduce_by_key(
        unpivoted.filter("value != ''"),
        unpivoted.columns,
        lambda rows: rows.groupBy(*unpivoted.columns).count(),
    )
    profile_exprs = {
        "value_list": F.upper("value"),
        "format": F.regexp_replace(
            F.regexp_replace("value", r"\p{L}+", "a"), "[0-9]+", "9"
        ),
        "length": F.length("value").cast("string"),
    }
    profiles = value_counts.withColumns(profile_exprs).unpivot(
        ["column", "count"], list(profile_exprs), "kind", "form"
    )
    counts = profiles.groupBy("column", "kind", "form").agg(
        F.sum("count").alias("rows")
    )
    common = counts.filter(F.col("rows") >= common_share * df.count())
    for column, kind, forms in sorted(
        common.groupBy("column", "kind").agg(F.collect_list("form")).collect()
    ):
        if kind == "format":
            patterns = [
                "".join(_FORMAT_PATTERNS.get(c, re.escape(c)) for c in form)
                for form in sorted(forms)
            ]
            yield Rule(
                kind,
                column,
                f"trim({column}) RLIKE {_quote_sql_string('^(' + '|'.join(patterns) + ')$')}",
            )
        elif kind == "length":
            lengths = sorted(map(int, forms))
            yield Rule(
                kind,
                column,
                f"length(trim({column})) BETWEEN {lengths[0]} AND {lengths[-1]}",
            )
        else:
            yield Rule(
                kind,
                column,
                f"upper(trim({column})) IN ({', '.join(map(_quote_sql_string, sorted(forms)))})",
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _compute_typical_ranges(df: DataFrame) -> list[Span]:
    """Compute the typical range of each integer and date column. Integers are dates if both bounds parse as yyyyMMdd."""
    date_columns = [
        field.name for field in df.schema if field.dataType in (DATE, TIMESTAMP)
    ]
    numeric_exprs = {
        field.name: F.col(field.name)
        for field in df.schema
        if field.dataType in (INT, BIGINT)
    }
    numeric_exprs |= {
        column: F.expr(f"datediff({column}, DATE '0001-01-01') + 1")
        for column in date_columns
    }
    if not numeric_exprs:
        return []

    def build_span(column: str, low: int, high: int) -> Span:
        if column in date_columns:
            return Span(column, DAYS, max(low, 1), max(high, 1))
        ordinals = [_parse_date_ordinal(low), _parse_date_ordinal(high)]
        return (
            Span(column, NUMBERS, low, high)
            if None in ordinals
            else Span(column, DAY_NUMBERS, *ordinals)
        )

    quantiles = df.agg(
        *[
            F.percentile_approx(expr, RANGE_QUANTILES, 1000)
            for expr in numeric_exprs.values()
        ]
    ).first()
    return [
        build_span(column, *bounds)
        for column, bounds in zip(numeric_exprs, quantiles, strict=True)
        if bounds
    ]


def _parse_date_ordinal(number: int) -> int | None:
    try:
        return (
            date.fromisoformat(str(number)).toordinal()
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


def _generate_numeric_rules(spans: list[Span]) -> Iterator[Rule]:
    """Yield range and date rules per column, ordering rules for similar pairs, and product rules for numeric triples."""
    for span in spans:
        yield span.range_rule()
        if span.scale == DAY_NUMBERS:
            yield _build_valid_date_rule(span.column)
    for a, b in permutations(spans, 2):
        if a.resembles(b):
            yield Rule("order", a.column, f"{a.column} <= {b.column}")
    numeric_columns = [span.column for span in spans if span.scale == NUMBERS]
    for target in numeric_columns:
        for a, b in combinations(
            [column for column in numeric_columns if column != target], 2
        ):
            yield Rule("product", target, f"{target} = double({a}) * {b}")


def _build_valid_date_rule(column: str) -> Rule:
    is_valid_date = f"length({column}) = 8 AND try_to_date(string({column}), 'yyyyMMdd') IS NOT NULL"
    return Rule(
        "calendar_day",
        column,
        f"CASE WHEN {column} > 0 THEN {is_valid_date} WHEN {column} <= 0 THEN false END",
    )

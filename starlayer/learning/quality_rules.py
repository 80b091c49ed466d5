"""Infer data quality rules from patterns in the loaded data and validate them against newer rows."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.learning.rule_candidates import (
    MIN_COMMON_SHARE,
    Rule,
    generate_candidate_rules,
)
from starlayer.operators.grouping import reduce_by_key
from starlayer.operators.relational import drop_null_keys, union_all
from starlayer.operators.sizing import is_large, estimate_rows_per_task
from starlayer.session import run_concurrently, create_small_dataframe

# Minimum pass rate over applicable cases, used both to suggest a rule and to validate it.
CONFIDENCE = 0.95
# Minimum sample size. Results based on fewer cases are inconclusive.
MIN_CASES = 20

RESULT_COLUMNS = (
    "table_name string, kind string, column_name string, rule string, loaded_cases bigint, "
    "loaded_violations bigint, next_cases bigint, next_violations bigint, verdict string"
)


class RuleStats(NamedTuple):
    """Counts of the cases a rule applies to and the cases that violate it."""

    cases: int
    violations: int

    def verdict(self) -> str:
        """Return ``holds`` or ``breaks`` based on the pass rate, or ``untried`` if there are too few cases."""
        if self.cases < MIN_CASES:
            return "untried"
        return (
            "holds"
            if self.cases - self.violations >= CONFIDENCE * self.cases
            else "breaks"
        )


def suggest_rules(
    loaded: Mapping[str, DataFrame],
    incoming: Mapping[str, DataFrame],
    common_share: float = MIN_COMMON_SHARE,
) -> DataFrame:
    """Learn rules from each ``loaded`` table and validate them against its ``incoming`` extract, if any.

    A value, format or length is considered valid if it covers at least ``common_share`` of the rows.
    """
    spark = next(iter(loaded.values())).sparkSession

    def profile_table(name: str) -> list[tuple]:
        learned = learn_rules(loaded[name], common_share)
        incoming_stats = (
            evaluate_rules(incoming[name], list(learned)) if name in incoming else {}
        )
        results = [
            (rule, stats, incoming_stats.get(rule, RuleStats(0, 0)))
            for rule, stats in learned.items()
        ]
        return [
            (name, r.kind, r.column, r.text, *old, *new, new.verdict())
            for r, old, new in results
        ]

    table_results = run_concurrently(
        spark, [partial(profile_table, name) for name in loaded]
    )
    return create_small_dataframe(
        spark, [row for rows in table_results for row in rows], RESULT_COLUMNS
    )


def learn_rules(
    df: DataFrame, common_share: float = MIN_COMMON_SHARE
) -> dict[Rule, RuleStats]:
    """Return the candidate rules that hold in ``df``, with their statistics."""
    stats_by_rule = evaluate_rules(df, generate_candidate_rules(df, common_share))
    return {
        rule: stats
        for rule, stats in stats_by_rule.items()
        if stats.verdict() == "holds"
    }


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> dict[Rule, RuleStats]:
    """Compute per-rule statistics with one query for all row-level rules and one for all functional dependencies."""
    row_rules = [rule for rule in rules if not rule.determinant]
    dependencies = [rule for rule in rules if rule.determinant]
    counts = {}
    if row_rules:
        counts |= zip(
            row_rules,
            df.agg(
                *[_count_cases_and_violations(rule.text) for rule in row_rules]
            ).first(),
            strict=True,
        )
    if dependencies:
        groups = _check_group_agreement(
            df, {rule.determinant for rule in dependencies}
        ).groupBy("_determinant")
        rows = groups.agg(
            *[
                _count_cases_and_violations(column).alias(column)
                for column in df.columns
            ]
        ).collect()
        by_determinant = {row["_determinant"]: row.asDict() for row in rows}
        counts |= {
            rule: by_determinant.get(rule.determinant, {}).get(rule.column, (0, 0))
            for rule in dependencies
        }
    return {rule: RuleStats(*rule_counts) for rule, rule_counts in counts.items()}


def _count_cases_and_violations(predicate: str) -> Column:
    """Count the rows where a SQL predicate is non-null (cases) and where it is false (violations)."""
    return F.expr(
        f"(count(int({predicate})) AS cases, coalesce(sum(1 - int({predicate})), 0) AS violations)"
    )


def _check_group_agreement(df: DataFrame, determinants: set[str]) -> DataFrame:
    """Return one row per repeated determinant value, flagging whether each column is constant within that group.

    Determinants are checked in a single pass, except those with too many distinct values for one task.
    """
    hashes = [
        F.when(F.isnotnull(column), F.xxhash64(column)).alias(column)
        for column in df.columns
    ]
    agreement_flags = [
        (F.min(column) == F.max(column)).alias(column) for column in df.columns
    ]

    def check_groups(keyed_df: DataFrame) -> DataFrame:
        groups = keyed_df.groupBy("_determinant", "_value").agg(
            F.count("*").alias("_rows"), *agreement_flags
        )
        return groups.filter("_rows > 1").drop("_value")

    def check_determinant(determinant: str) -> DataFrame:
        key_columns = [
            F.lit(determinant).alias("_determinant"),
            F.col(determinant).alias("_value"),
        ]
        non_null_df = drop_null_keys(df, [determinant])
        return reduce_by_key(
            non_null_df,
            [determinant],
            lambda rows: check_groups(rows.select(*key_columns, *hashes)),
        )

    high_cardinality = _get_high_cardinality_columns(df, sorted(determinants))
    results = run_concurrently(
        df.sparkSession,
        [partial(check_determinant, determinant) for determinant in high_cardinality],
    )
    if low_cardinality := sorted(determinants.difference(high_cardinality)):
        keyed_df = (
            df.select(*hashes)
            .unpivot(df.columns, low_cardinality, "_determinant", "_value")
            .dropna(subset="_value")
        )
        results.append(check_groups(keyed_df))
    return union_all(results)


def _get_high_cardinality_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    if not is_large(df):
        return []
    counts = df.agg(*map(F.approx_count_distinct, columns)).first()
    return [
        column
        for column, count in zip(columns, counts, strict=True)
        if count > estimate_rows_per_task(df)
    ]

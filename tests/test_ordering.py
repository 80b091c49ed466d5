"""Tests that row numbers, running totals, quantiles and version order match plain Python regardless of partitioning."""

from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, groupby
from math import ceil

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlayer.operators.ordering import (
    assign_surrogate_key,
    exact_quantiles,
    rank_within_groups,
    with_running_total,
)
from starlayer.operators.versions import (
    derive_validity,
    latest_per_key,
    get_superseded_rows,
)
from starlayer.session import session_settings, create_small_dataframe
from tests.support import row_multiset

few_examples = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
small_number = st.none() | st.integers(0, 3)
tied_rows = st.lists(
    st.tuples(small_number, small_number, st.integers(-2, 2)), min_size=20, max_size=60
)


@pytest.fixture(scope="module", autouse=True)
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "key int, step int, value int"
    ).repartition(5)


def nulls_first(row):
    return [(value is not None, value) for value in row]


@few_examples
@given(tied_rows)
def test_surrogate_keys_are_consecutive_in_sort_order(spark, rows):
    numbered_df = assign_surrogate_key(
        table(spark, rows), "number", ["key", "step", "value"], start=10
    )
    assert row_multiset(numbered_df) == Counter(
        (n, *row) for n, row in enumerate(sorted(rows, key=nulls_first), 10)
    )


@few_examples
@given(tied_rows)
def test_running_totals_accumulate_across_range_partitions(spark, rows):
    totals_df = with_running_total(
        table(spark, rows), "total", "value", ["key", "step", "value"], rank="rank"
    )
    expected_totals = accumulate(value for _, _, value in sorted(rows, key=nulls_first))
    assert row_multiset(totals_df.select("rank", "total")) == Counter(
        enumerate(expected_totals, 1)
    )


@few_examples
@given(tied_rows)
def test_ranks_restart_in_each_group(spark, rows):
    groups = groupby(sorted(rows, key=nulls_first), lambda row: row[0])
    expected_rows = Counter(
        (n, *row) for _, group_rows in groups for n, row in enumerate(group_rows, 1)
    )
    assert (
        row_multiset(
            rank_within_groups(table(spark, rows), "rank", ["key"], ["step", "value"])
        )
        == expected_rows
    )


@few_examples
@given(tied_rows)
def test_quantiles_are_exact(spark, rows):
    quantiles = {"median": Fraction(1, 2), "high": Fraction(4, 5)}
    expected_rows = Counter()
    for key in {key for key, step, _ in rows if step is not None}:
        steps = sorted(
            step for row_key, step, _ in rows if row_key == key and step is not None
        )
        expected_rows[
            key,
            len(steps),
            *[steps[ceil(q * len(steps)) - 1] for q in quantiles.values()],
        ] = 1
    assert (
        row_multiset(exact_quantiles(table(spark, rows), ["key"], "step", quantiles))
        == expected_rows
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    duplicates_df = spark.range(0, 40_000, 1, 8).select((F.col("id") % 1).alias("same"))
    numbered_df = assign_surrogate_key(duplicates_df, "number", ["same"])
    assert len(numbered_df.inputFiles()) >= 4
    assert numbered_df.agg(
        F.min("number"), F.max("number"), F.count_distinct("number")
    ).first() == (1, 40_000, 40_000)


@few_examples
@given(tied_rows)
def test_latest_and_superseded_rows_are_complementary(spark, rows):
    newest_first = sorted(
        rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])
    )
    latest_rows = Counter({row[0]: row for row in reversed(newest_first)}.values())
    assert (
        row_multiset(latest_per_key(table(spark, rows), ["key"], "step", ["value"]))
        == latest_rows
    )
    assert (
        row_multiset(
            get_superseded_rows(table(spark, rows), ["key"], "step", ["value"])
        )
        == Counter(rows) - latest_rows
    )


@few_examples
@given(tied_rows)
def test_version_ends_one_day_before_next_version_starts(spark, rows):
    versions = [
        (k, None if s is None else datetime(2024, 2, 29) + timedelta(hours=17 * s), v)
        for k, s, v in rows
    ]
    expected_rows = Counter()
    for _, group_rows in groupby(sorted(versions, key=nulls_first), lambda row: row[0]):
        history = list(group_rows)
        end_dates = [
            start and start.date() - timedelta(1) for _, start, _ in history[1:]
        ] + [None]
        expected_rows.update(
            (*row, end) for row, end in zip(history, end_dates, strict=True)
        )
    df = create_small_dataframe(
        spark, versions, "key int, start timestamp_ntz, id int"
    ).repartition(5)
    assert (
        row_multiset(derive_validity(df, ["key"], "start", "end", ["id"]))
        == expected_rows
    )

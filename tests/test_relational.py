"""Tests for filtering, grouping and sorting under the warehouse's collation and null semantics."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlayer.operators.relational import (
    value_counts,
    find_duplicate_keys,
    sort_rows,
    filter_without_pushdown,
)
from starlayer.session import create_small_dataframe
from tests.support import row_multiset, column


@pytest.fixture
def names(spark):
    return create_small_dataframe(
        spark, [("b ",), ("B",), (" b",), ("a",), ("C",), (None,)], "name string"
    )


def test_duplicate_keys_ignore_case_and_include_single_null_only_when_requested(names):
    assert find_duplicate_keys(names, ["name"]).collect() == [("B", 2)]
    assert row_multiset(
        find_duplicate_keys(names, ["name"], include_null=True)
    ) == Counter([("B", 2), (None, 1)])


def test_value_counts_report_min_variant_and_sort_case_insensitively(names):
    counts_df = sort_rows(value_counts(names, ["name"]), ["name"])
    assert counts_df.collect() == [(None, 1), (" b", 1), ("a", 1), ("B", 2), ("C", 1)]


def test_filter_without_pushdown_matches_regular_filter(names):
    filtered_df = filter_without_pushdown(names.union(names), F.length("name") == 1)
    assert filtered_df.columns == ["name"]
    assert column(filtered_df, "name") == ["B", "a", "C"] * 2

"""Tests for connected components, string similarity, frequent itemsets and sampling, using brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product
from math import prod

import pytest
from pyspark.sql import functions as F

from starlayer.operators.components import connected_components, link_by_shared_values
from starlayer.operators.itemsets import find_frequent_itemsets
from starlayer.operators.sampling import sample_per_group
from starlayer.operators.similarity import find_similar_pairs
from starlayer.session import create_small_dataframe
from tests.support import row_multiset


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_connected_components_on_long_chains_and_random_edges(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected_rows = Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        row_multiset(
            connected_components(
                create_small_dataframe(spark, edges, "node bigint, parent bigint")
            )
        )
        == expected_rows
    )


def test_shared_value_produces_one_edge_per_id(spark):
    df = spark.range(3000).withColumn("mark", F.when(F.col("id") >= 1000, "shared"))
    assert row_multiset(link_by_shared_values(df, "id", ["mark"])) == Counter(
        (node, 1000) for node in range(1001, 3000)
    )


def test_finds_each_pair_within_edit_distance_two_exactly_once(spark):
    rng = random.Random(0)

    def apply_random_edit(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", "a", "é", "𝒳"])
            + text[position + rng.randrange(2) :]
        )

    blocks = {
        0: {
            "".join(letters)
            for size in range(1, 7)
            for letters in product("ab", repeat=size)
        }
    }
    for length in (5, 7, 11, 12, 13, 40):
        variants = ["".join(rng.choices("abcdé𝒳", k=length))]
        for _ in range(40):
            variants.append(apply_random_edit(rng.choice(variants)))
        blocks[length] = set(variants)
    distances = {
        (block, a, b): edit_distance(a, b)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
    }
    rows = [(block, text) for block, texts in blocks.items() for text in texts] * 2
    actual = find_similar_pairs(
        create_small_dataframe(spark, rows, "block int, name string"), ["block"], "name"
    ).collect()
    assert Counter(
        (block, *sorted((a, b)), distance) for block, a, b, distance in actual
    ) == Counter(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(0)
    baskets = [
        set(rng.choices(range(12), k=rng.randrange(1, 7))) for _ in range(60)
    ] + [set(range(8, 24))] * 3
    counts = Counter(
        items
        for basket in baskets
        for n in range(1, 5)
        for items in combinations(sorted(basket), n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2 + [(None, 1), (99, None)]
    df = create_small_dataframe(spark, rows, "cart int, article int")
    actual = find_frequent_itemsets(
        df, "cart", "article", min_baskets=2, min_share=Fraction(1, 25), max_size=4
    ).collect()
    assert sorted((tuple(items), n) for items, n, _ in actual) == sorted(
        (items, n) for items, n in counts.items() if len(items) > 1 and n >= 3
    )
    for items, n, lift in actual:
        assert lift == pytest.approx(
            n / len(baskets) / prod(counts[item,] / len(baskets) for item in items)
        )


def test_sampling_treats_duplicates_as_separate_rows_and_ignores_partitioning(spark):
    rows = [
        (group, value)
        for group in range(300)
        for value in [None] * 10 + [0] * 5 + list(range(1, 16))
    ]
    df = create_small_dataframe(spark, [*rows, (-1, 7), (-1, 7)], "lot int, value int")
    sample = row_multiset(sample_per_group(df, "lot", quota=6))
    assert sample == row_multiset(sample_per_group(df.repartition(7), "lot", quota=6))
    assert sample.pop((-1, 7)) == 2
    assert not sample - Counter(rows)
    assert Counter(group for group, _ in sample.elements()) == dict.fromkeys(
        range(300), 6
    )
    value_counts = Counter(value for _, value in sample.elements())
    assert [value_counts[None] / 1800, value_counts[0] / 1800] == pytest.approx(
        [10 / 30, 5 / 30], abs=0.035
    )


def test_slot_pruning_does_not_change_sample_with_many_duplicates(spark, monkeypatch):
    value = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 3 == 1, F.col("id") % 500)
        .otherwise(F.col("id"))
    )
    df = spark.range(300_000).select(
        (F.col("id") % 2).alias("lot"), value.alias("value")
    )
    sample = row_multiset(sample_per_group(df, "lot", quota=200, size="rows"))
    assert sample[0, -1, 150_000] + sample[1, -1, 150_000] == pytest.approx(
        400 / 3, abs=30
    )

    monkeypatch.setattr("starlayer.operators.sampling.SLOTS", 1)
    assert row_multiset(sample_per_group(df, "lot", quota=200, size="rows")) == sample

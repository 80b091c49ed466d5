"""Tests for join key matching and skew handling."""

import re
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from starlayer.operators.joins import (
    HOT_KEY_ROWS,
    Lookup,
    enrich,
    find_orphans,
    join_lookup,
    join_skewed_lookup,
    semi_join,
)
from starlayer.operators.pairs import expand_group_pairs
from starlayer.operators.periods import join_valid_version
from starlayer.plans.views import publish_gold, read_published_star
from starlayer.plans.warehouse import create_scratch_warehouse
from starlayer.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES, SILVER_SCHEMAS
from starlayer.session import session_settings, create_small_dataframe
from starlayer.sources.scratch import materialize
from tests.support import row_multiset, final_plan, rows_per_task

# Simulate terabyte scale on a few hundred kilobytes: disable automatic broadcast joins and lower the skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def make_skewed_df(spark, num_rows):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, num_rows, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_string_join_keys_ignore_only_case_and_trailing_spaces(spark):
    df = create_small_dataframe(
        spark, [("k1 ",), (" K1",), ("K2",), (None,)], "key string"
    )
    lookup_df = create_small_dataframe(
        spark, [("K1", 1), ("k2", 2), ("K2 ", 3), (None, 4)], "id string, found int"
    )
    expected_rows = [("k1 ", 1), (" K1", None), ("K2", 2), ("K2", 3), (None, None)]
    assert row_multiset(enrich(df, lookup_df, ("key", "id"), ["found"])) == Counter(
        expected_rows
    )


def test_find_orphans_returns_each_row_with_an_unmatched_key_once(spark):
    fact_df = create_small_dataframe(
        spark, [(1, 1), (1, 9), (9, 1), (None, 9)], "a int, b int"
    )
    dimension = Lookup(create_small_dataframe(spark, [(1,)], "id int"), "id", [])
    assert row_multiset(
        find_orphans(fact_df, {"a": dimension, "b": dimension})
    ) == Counter([(1, 9), (9, 1), (None, 9)])


@pytest.mark.parametrize(
    ("own_type", "lookup_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_int_and_bigint_join_keys_match(spark, own_type, lookup_type):
    def make_keys_df(data_type):
        return create_small_dataframe(
            spark, [(1,), (2**40 if data_type == "bigint" else 2,)], f"key {data_type}"
        )

    assert join_lookup(
        make_keys_df(own_type), make_keys_df(lookup_type), ["key"], "inner"
    ).collect() == [(1,)]


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    df = make_skewed_df(spark, 90_000)
    min_df = df.groupBy("key").agg(F.min("value").alias("smallest"))
    with session_settings(spark, LARGE_SCALE_CONF):
        above_min_df = (
            join_lookup(df, min_df, ["key"])
            .groupBy("key")
            .agg(F.expr("count_if(value > smallest) AS n"))
        )
        hot_keys_df = above_min_df.filter("n > 0")
        assert "skew=true" in final_plan(hot_keys_df)
        assert hot_keys_df.collect() == [(0, 29_999)]


def test_fact_view_uses_skew_join_for_hot_customer(spark):
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    silver_tables = {
        SALES: make_skewed_df(spark, 90_000).selectExpr(
            "key AS sls_cust_id", "value AS sls_ord_num", "value AS sls_prd_key"
        ),
        CUSTOMERS: spark.range(1000).toDF("cst_id"),
    }
    for name, df in silver_tables.items():
        warehouse.silver(name).replace(df.to(SILVER_SCHEMAS[name]))
    publish_gold(warehouse)
    with session_settings(spark, LARGE_SCALE_CONF):
        summary_df = read_published_star(warehouse).fact_sales.agg(
            F.count("customer_key"), F.max("order_number")
        )
        assert "skew=true" in final_plan(summary_df)
        assert summary_df.collect()[0][0] == 30_000 + 666


def test_fact_view_splits_hot_customer_dimension_key_across_tasks(spark):
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    silver_tables = {
        SALES: spark.range(3).toDF("sls_cust_id"),
        CUSTOMERS: spark.range(2).selectExpr("id AS cst_id", "string(id) AS cst_key"),
        LOCATIONS: spark.range(8 * HOT_KEY_ROWS).selectExpr(
            "'0' AS cid", "string(id % 2) AS cntry"
        ),
    }
    for name, df in silver_tables.items():
        warehouse.silver(name).replace(df.to(SILVER_SCHEMAS[name]))
    publish_gold(warehouse)
    with session_settings(spark, LARGE_SCALE_CONF):
        fact_rows = (
            read_published_star(warehouse)
            .fact_sales.select("customer_key", F.spark_partition_id())
            .collect()
        )
    assert Counter(key for key, _ in fact_rows) == Counter(
        [*range(1, 8 * HOT_KEY_ROWS + 2), None]
    )
    assert (
        max(Counter(partition_id for _, partition_id in fact_rows).values())
        < 3 * HOT_KEY_ROWS
    )


def test_fact_view_splits_hot_product_dimension_key_across_tasks(spark):
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    silver_tables = {
        SALES: spark.range(2).selectExpr("string(id) AS sls_prd_key"),
        PRODUCTS: spark.range(8 * HOT_KEY_ROWS).selectExpr(
            "id AS prd_id", "'0' AS prd_key"
        ),
    }
    for name, df in silver_tables.items():
        warehouse.silver(name).replace(df.to(SILVER_SCHEMAS[name]))
    publish_gold(warehouse)
    with session_settings(spark, LARGE_SCALE_CONF):
        fact_rows = (
            read_published_star(warehouse)
            .fact_sales.select("product_key", F.spark_partition_id())
            .collect()
        )
    assert Counter(key for key, _ in fact_rows) == Counter(
        [*range(1, 8 * HOT_KEY_ROWS + 1), None]
    )
    assert (
        max(Counter(partition_id for _, partition_id in fact_rows).values())
        < 4 * HOT_KEY_ROWS
    )


def test_millions_of_duplicate_keys_are_never_broadcast(spark):
    duplicates_df = materialize(
        spark.range(3_000_000).selectExpr("7L AS key", "'same' AS value")
    )
    df = make_skewed_df(spark, 3_000_000).drop("value")
    semi_join_plan = final_plan(semi_join(df, duplicates_df.select("key")))
    assert re.search(r"BroadcastExchange.*\n.*HashAggregate", semi_join_plan)
    match_count_df = join_skewed_lookup(df, duplicates_df, ["key"]).agg(
        F.count("value")
    )
    assert re.search(
        r"SortMergeJoin.*_piece", final_plan(match_count_df)
    ) and match_count_df.collect() == [(3_000_000,)]


def test_pairs_within_and_between_groups_are_emitted_once(spark):
    groups = {
        "large": range(23),
        "small": range(100, 104),
        "lone": [200],
        "unlinked": range(300, 309),
    }
    member_rows = [
        (group, member) for group, members in groups.items() for member in members
    ]
    members_df = create_small_dataframe(spark, member_rows, "group string, member int")
    links = [
        ("large", "large", 0),
        ("small", "large", 1),
        ("lone", "lone", 2),
        ("lone", "small", 3),
        ("lone", "?", 4),
    ]
    pairs_df = expand_group_pairs(
        create_small_dataframe(
            spark, links, "group_a string, group_b string, link int"
        ),
        members_df,
        tile_size=2,
    )
    expected_pairs = {
        0: combinations(range(23), 2),
        1: product(range(23), groups["small"]),
        3: product(groups["small"], [200]),
    }
    assert row_multiset(pairs_df) == Counter(
        (*pair, link) for link, pairs in expected_pairs.items() for pair in pairs
    )


def test_large_group_pairs_are_distributed_across_tasks(spark):
    members_df = spark.range(2000).selectExpr("0 AS `group`", "id AS member")
    with session_settings(spark, LARGE_SCALE_CONF):
        pair_counts = rows_per_task(
            expand_group_pairs(
                create_small_dataframe(spark, [(0, 0)], "group_a int, group_b int"),
                members_df,
            )
        )
    assert (
        sum(pair_counts) == 2000 * 1999 // 2 and max(pair_counts) < sum(pair_counts) / 7
    )


def test_skewed_lookup_join_splits_hot_key_and_keeps_unmatched_rows(spark):
    df = create_small_dataframe(spark, [(0,), (1,), (3,), (None,)], "key bigint")
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = join_skewed_lookup(
            df, make_skewed_df(spark, 9 * HOT_KEY_ROWS), ["key"]
        )
        joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.key for row in joined_rows) == {
        0: 3 * HOT_KEY_ROWS,
        1: 1,
        3: 1,
        None: 1,
    }
    assert len({row.value for row in joined_rows} - {None}) == 3 * HOT_KEY_ROWS + 1
    assert max(Counter(row.task for row in joined_rows).values()) < 1.1 * HOT_KEY_ROWS


@pytest.mark.parametrize("page_size", [3, 100])
def test_point_in_time_join_selects_version_valid_on_row_date(spark, page_size):
    def day(offset):
        return date(2024, 1, 1) + timedelta(offset)

    versions = [("a", day(4 * n), day(4 * n + 2), n) for n in range(10)]
    versions += [
        ("b", day(5), None, 1),
        ("b", day(5), None, 2),
        ("b", day(9), day(8), 3),
        (None, day(0), None, 4),
    ]
    rows = [(key, day(n)) for key in ("a", "b", "c", None) for n in range(-1, 42)] + [
        ("a", None)
    ] * 2

    def get_expected_cost(key, as_of):
        valid_versions = [
            (s, cost)
            for k, s, e, cost in versions
            if key and as_of and k == key and s <= as_of <= (e or as_of)
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = join_valid_version(
        create_small_dataframe(spark, rows, "key string, day date"),
        "key",
        "day",
        create_small_dataframe(
            spark, versions, "key string, first date, last date, cost int"
        ),
        ("first", "last"),
        page_size,
    )
    assert row_multiset(joined_df.select("key", "day", "cost")) == Counter(
        (*row, get_expected_cost(*row)) for row in rows
    )

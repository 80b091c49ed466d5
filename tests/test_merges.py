"""Tests that incremental merges are idempotent, safe to interrupt and limited to the affected partitions."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starlayer.plans import customer_keys, merges
from starlayer.plans.silver import clean_sales, clean_table
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CLEANED_SCHEMAS,
    CUSTOMERS,
    DELTAS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.session import create_small_dataframe
from starlayer.sources.extracts import RUN_TIME, read_extract
from starlayer.sources.tables import Table
from tests.support import assert_same_table, row_multiset, expected


def load(warehouse, name, raw_df):
    warehouse.silver(name).replace(clean_table(name, raw_df, RUN_TIME))


def sales(spark, *order_lines):
    rows = [
        (order_number, "P", customer_id, day, day, day, 1, 1, 1)
        for order_number, customer_id, day in order_lines
    ]
    return create_small_dataframe(spark, rows, BRONZE_SCHEMAS[SALES])


@pytest.mark.parametrize(
    ("name", "merge", "statement"),
    [
        (CUSTOMERS, merges.merge_customers, "merge_customer_delta"),
        (PRODUCTS, merges.merge_products, "merge_product_delta"),
        (SALES, merges.merge_sales, "merge_sales_delta"),
        (DEMOGRAPHICS, merges.MERGE_FUNCTIONS[DEMOGRAPHICS], "merged_demographics"),
        (LOCATIONS, merges.MERGE_FUNCTIONS[LOCATIONS], "merged_locations"),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, warehouse, awkward_extracts, monkeypatch, name, merge, statement
):
    load(warehouse, name, read_extract(spark, awkward_extracts, name))
    rows_before = row_multiset(warehouse.read_silver(name))
    delta_df = read_extract(spark, awkward_extracts, DELTAS[name])
    original_publish = Table.publish

    def fail_on_silver_publish(table, *args):
        if "/silver/" in table.folder.path:
            raise InterruptedError
        original_publish(table, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "publish", fail_on_silver_publish)
        merge(warehouse, delta_df, RUN_TIME)
    assert row_multiset(warehouse.read_silver(name)) == rows_before

    columns = CLEANED_SCHEMAS[name].names
    for _ in range(2):
        merge(warehouse, delta_df, RUN_TIME)
        merged = warehouse.read_silver(name).select(*columns).toArrow()
        assert_same_table(merged, expected(awkward_extracts, statement).select(columns))
    assert row_multiset(
        warehouse.rejected_rows(name, merges.NO_KEY).read()
    ) == row_multiset(delta_df.filter(F.isnull(columns[0])))


@pytest.mark.parametrize("name", [CUSTOMERS, PRODUCTS, LOCATIONS])
def test_small_delta_across_all_buckets_does_not_rewrite_existing_files(
    spark, warehouse, small_extracts, name
):
    load(warehouse, name, read_extract(spark, small_extracts, name))
    files_before = set(warehouse.read_silver(name).inputFiles())
    merges.MERGE_FUNCTIONS[name](
        warehouse, read_extract(spark, small_extracts, DELTAS[name]), RUN_TIME
    )
    assert len(files_before) == 4 and files_before < set(
        warehouse.read_silver(name).inputFiles()
    )


def test_order_date_change_rewrites_only_affected_month_partitions(spark, warehouse):
    load(
        warehouse,
        SALES,
        sales(
            spark,
            ("A", 1, 20240105),
            ("B", 1, 20240205),
            ("B", 1, None),
            (None, 1, 20240305),
        ),
    )
    table = warehouse.silver(SALES)
    january_files = table.read([202401]).inputFiles()
    merges.merge_sales(warehouse, sales(spark, ("B", 1, 20240306)), RUN_TIME)
    expected_rows = [
        ("A", date(2024, 1, 5)),
        (None, date(2024, 3, 5)),
        ("B", date(2024, 3, 6)),
    ]
    assert row_multiset(table.read().select("sls_ord_num", "sls_order_dt")) == Counter(
        expected_rows
    )
    assert table.read([202401]).inputFiles() == january_files


def test_quarantine_accumulates_null_key_rows_across_deltas(spark, warehouse):
    deltas = [
        sales(spark, (None, customer_id, 20240105), (None, customer_id, 20240105))
        for customer_id in (1, 2)
    ]
    for delta_df in deltas:
        merges.merge_sales(warehouse, delta_df, RUN_TIME)
    assert row_multiset(
        warehouse.rejected_rows(SALES, merges.NO_KEY).read()
    ) == row_multiset(deltas[0]) + row_multiset(deltas[1])


def test_reassigning_version_to_another_product_reopens_previous_version(
    spark, warehouse
):
    def create_versions(*versions):
        rows = [
            (product_id, key, None, 1, "M", datetime(year, 1, 1), None)
            for product_id, key, year in versions
        ]
        return create_small_dataframe(spark, rows, BRONZE_SCHEMAS[PRODUCTS])

    load(
        warehouse,
        PRODUCTS,
        create_versions(
            (1, "AA-BB-X", 2020), (2, "AA-BB-X", 2022), (3, "AA-BB-Y", 2021)
        ),
    )
    merges.merge_products(warehouse, create_versions((2, "AA-BB-Y", 2022)), RUN_TIME)
    history_df = warehouse.read_silver(PRODUCTS).select(
        "prd_id", "prd_key", "prd_end_dt"
    )
    assert row_multiset(history_df) == Counter(
        [(1, "X", None), (2, "Y", None), (3, "Y", date(2021, 12, 31))]
    )


def test_surrogate_keys_are_stable_and_backfill_rewrites_only_unmatched_rows(
    spark, warehouse
):
    def create_customer_ids(*values):
        return create_small_dataframe(
            spark, [(value,) for value in values], "cst_id bigint"
        )

    customer_keys.extend_key_map(
        warehouse, create_customer_ids(50, 30, 30, None), load_no=1
    )
    sales_df = sales(
        spark,
        ("A", 50, None),
        ("B", 10, None),
        ("B", 10, None),
        ("C", 99, None),
        ("D", None, None),
    )
    customer_keys.write_keyed_sales(warehouse, clean_sales(sales_df))
    fact_table = customer_keys.keyed_sales(warehouse)
    resolved_files = set(fact_table.read([0]).inputFiles())
    for load_no in (2, 3):
        customer_keys.extend_key_map(warehouse, create_customer_ids(10, 50), load_no)
        customer_keys.backfill_customer_keys(warehouse)

    assert row_multiset(customer_keys.get_key_map_table(warehouse).read()) == Counter(
        [(30, 1, 1), (50, 2, 1), (10, 3, 2)]
    )
    expected_rows = [("A", 2), ("B", 3), ("B", 3), ("C", None), ("D", None)]
    assert row_multiset(
        fact_table.read().select("sls_ord_num", "customer_key")
    ) == Counter(expected_rows)
    assert resolved_files <= set(fact_table.read().inputFiles())

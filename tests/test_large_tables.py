"""Tables too large to broadcast produce the same results as small ones, with bounded task sizes and few shuffles."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from starlayer import schemas
from starlayer.learning.quality_rules import evaluate_rules
from starlayer.learning.recommendations import recommend_products
from starlayer.learning.rule_candidates import Rule
from starlayer.operators.joins import join_dimension, split_possible_matches
from starlayer.operators.periods import join_valid_version
from starlayer.plans import gold
from starlayer.plans.customer_keys import extend_key_map, keyed_sales, write_keyed_sales
from starlayer.plans.purge import (
    _anonymize_sales_table,
    _find_exclusive_customer_numbers,
    count_personal_data_rows,
)
from starlayer.plans.silver import clean_sales
from starlayer.plans.snapshots import with_order_year, compute_yearly_totals
from starlayer.plans.views import publish_gold, read_published_star
from starlayer.plans.warehouse import create_scratch_warehouse
from starlayer.quality.audits import find_orphan_keys
from starlayer.quality.gate import _validate_customers
from starlayer.reports.customers import summarize_customer_activity
from starlayer.reports.products import compute_product_performance
from starlayer.reports.restatement import _join_sales_to_master_data
from starlayer.reports.sales import compute_category_rollup
from starlayer.session import session_settings
from starlayer.sources.extracts import RUN_TIME
from starlayer.sources.patches import build_patch, patched
from starlayer.sources.scratch import materialize
from starlayer.streaming.master_data import (
    integrate_customer_streams,
    integrated_customers,
)
from starlayer.streaming.running import replay
from starlayer.streaming.sales import append_facts, streamed_fact_table
from tests.support import row_multiset, final_plan, recorded_plans, rows_per_task

# Lower the size thresholds so that a few thousand rows are planned like many millions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.files.maxPartitionBytes": "256k",
    "spark.sql.shuffle.partitions": "2",
}
LINES, KEYS = 12_000, 3_000


@pytest.fixture(scope="module")
def raw_sales(spark):
    # Synthetic skewed data: one hot key each for order, product and customer, plus null and unmatched keys.
    sales_df = spark.range(0, LINES, 1, 2).selectExpr(
        "CASE WHEN id % 7 = 0 THEN 'hot' WHEN id % 41 > 0 THEN sha2(string(id div 2), 256) END AS sls_ord_num",
        "CASE WHEN id % 3 = 0 THEN md5('0') WHEN id % 43 > 0 THEN md5(string(id % 3011)) END AS sls_prd_key",
        "CASE WHEN id % 4 = 0 THEN 7 WHEN id % 47 > 0 THEN id div 2 % 3019 END AS sls_cust_id",
        *[
            f"int(20220101 + id % 2 * 10000 + id % 33) AS sls_{date_type}_dt"
            for date_type in ("order", "ship", "due")
        ],
        "int(id % 90) AS sls_sales",
        "int(nullif(id % 5, 0)) AS sls_quantity",
        "int(id % 11) AS sls_price",
    )
    return materialize(sales_df.to(schemas.BRONZE_SCHEMAS[schemas.SALES]))


@pytest.fixture(scope="module")
def star(spark, raw_sales):
    ids_df = spark.range(0, KEYS, 1, 1)
    customers_df = ids_df.selectExpr(
        "id + 1 AS customer_key",
        "id AS customer_id",
        "md5(string(id)) AS customer_number",
        "date_from_unix_date(int(id)) AS birthdate",
    )
    products_df = ids_df.selectExpr(
        "id + 1 AS product_key",
        "md5(string(id)) AS product_number",
        "string(id % 3) AS category",
        "3 AS product_cost",
    )
    dimensions = materialize(customers_df), materialize(products_df)
    return gold.StarSchema(
        *dimensions, materialize(gold.fact_sales(clean_sales(raw_sales), *dimensions))
    )


def capture_large_table_plans(spark, job) -> str:
    """Return the job's query plans under LARGE_TABLE_CONF, asserting that its output matches a default run."""
    expected_rows = row_multiset(job())
    with session_settings(spark, LARGE_TABLE_CONF), recorded_plans(spark) as plans:
        assert expected_rows and row_multiset(job()) == expected_rows
    return "\n".join(plans)


def max_shuffle_partitions(key: str, plans: str) -> int:
    """Return the largest partition count among shuffles whose first hash key is `key`, or 0 if there are none."""
    return max(
        map(
            int, re.findall(rf"Exchange hashpartitioning\({key}#.*?, (\d+)\), ", plans)
        ),
        default=0,
    )


def test_dimension_join_spreads_hot_keys_and_fans_out_on_duplicate_keys(
    spark, raw_sales, star
):
    keys_df = star.dim_customers.selectExpr(
        "customer_id AS sls_cust_id", "customer_key"
    )
    dim_df = materialize(keys_df.union(keys_df.filter("sls_cust_id IN (7, 9)")))
    expected_rows = row_multiset(
        raw_sales.join(dim_df, "sls_cust_id", "left").select(
            *raw_sales.columns, "customer_key"
        )
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert (
            row_multiset(join_dimension(raw_sales, dim_df, ["sls_cust_id"], raw_sales))
            == expected_rows
        )
        assert (
            max(
                rows_per_task(
                    join_dimension(raw_sales, keys_df, ["sls_cust_id"], raw_sales)
                )
            )
            < LINES / 4
        )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, raw_sales):
    is_match = F.expr("sls_cust_id IS NULL OR sls_cust_id % 10 = 1")
    with session_settings(spark, LARGE_TABLE_CONF):
        candidates_df, unmatched_df = split_possible_matches(
            raw_sales,
            raw_sales.filter(is_match).select(F.col("sls_cust_id").cast("int")),
        )
        assert (
            unmatched_df.filter(is_match).isEmpty()
            and candidates_df.filter(~is_match).count() < LINES / 50
        )
        assert row_multiset(candidates_df.union(unmatched_df)) == row_multiset(
            raw_sales
        )


def test_unpatched_rows_are_read_without_a_shuffle(spark, raw_sales):
    resent_df = raw_sales.filter("sls_ord_num IS NULL OR sls_ord_num < '3'")
    patch_df = materialize(
        build_patch(
            resent_df.select("sls_ord_num"), resent_df.filter("sls_price > 4"), 1
        )
    )
    plan = capture_large_table_plans(
        spark, lambda: patched(raw_sales, patch_df, "sls_ord_num")
    )
    assert "Exchange" not in plan.partition("FileScan")[0]


def test_stored_star_schema_joins_dimension_attributes_in_bounded_tasks(spark, star):
    plans = capture_large_table_plans(
        spark,
        lambda: gold.StoredStarSchema(**vars(star)).flat_sales(
            ["birthdate", "category"]
        ),
    )
    assert (
        max_shuffle_partitions("customer_key", plans) > 6
        and max_shuffle_partitions("product_key", plans) > 6
    )


def test_stable_surrogate_keys_are_joined_to_sales_in_bounded_tasks(
    spark, warehouse, raw_sales
):
    extend_key_map(warehouse, spark.range(KEYS).toDF("cst_id"), load_no=1)

    def write_and_read_sales():
        write_keyed_sales(warehouse, clean_sales(raw_sales))
        return keyed_sales(warehouse).read()

    assert (
        max_shuffle_partitions(
            "sls_cust_id", capture_large_table_plans(spark, write_and_read_sales)
        )
        > 6
    )


def test_orders_are_rolled_up_in_bounded_tasks(spark, star):
    facts_df = star.fact_sales.selectExpr(
        "*", "product_key % 3 AS category", "product_key % 5 AS subcategory"
    )
    assert (
        max_shuffle_partitions(
            "order_number",
            capture_large_table_plans(spark, lambda: compute_category_rollup(facts_df)),
        )
        > 6
    )


def test_yearly_totals_detect_orphan_keys_without_shuffling_the_fact_table(spark, star):
    customers_df = star.dim_customers.filter("customer_key > 9")
    star_with_orphans = gold.StarSchema(
        customers_df, star.dim_products, with_order_year(star.fact_sales)
    )
    linked_count = star.fact_sales.filter(
        "customer_key > 9 AND product_key IS NOT NULL"
    ).count()
    with session_settings(spark, LARGE_TABLE_CONF):
        totals_df = compute_yearly_totals(star_with_orphans)
        assert not re.search("SortMergeJoin|ShuffledHashJoin", final_plan(totals_df))
        assert totals_df.agg(F.sum("fact_rows"), F.sum("linked_rows")).first() == (
            LINES,
            linked_count,
        )


def test_quality_gate_validates_customers_without_shuffling_them(spark, star):
    customers_df = materialize(
        star.dim_customers.union(star.dim_customers.filter("customer_id = 5"))
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        validated_df = _validate_customers(customers_df)
        assert "hashpartitioning" not in final_plan(validated_df)
        assert [
            (row.customer_id, row.reasons)
            for row in validated_df.collect()
            if row.reasons
        ] == [(5, ["repeated_id"])] * 2


def test_recommendations_shuffle_join_on_product_number_only_once(spark, raw_sales):
    order_lines_df = gold.to_order_lines(clean_sales(raw_sales))
    plans = capture_large_table_plans(
        spark, lambda: recommend_products(order_lines_df, date(2024, 1, 1))
    )
    assert (
        len(re.findall(r"(?:SortMerge|ShuffledHash)Join.*\bproduct_number#", plans))
        == 1
    )


def test_product_performance_counts_orders_and_customers_in_bounded_tasks(spark, star):
    assert (
        max_shuffle_partitions(
            "product_key",
            capture_large_table_plans(spark, lambda: compute_product_performance(star)),
        )
        > 12
    )


def test_large_sales_micro_batch_looks_up_surrogate_keys_in_bounded_tasks(
    spark, warehouse, raw_sales, star
):
    with session_settings(spark, LARGE_TABLE_CONF), recorded_plans(spark) as plans:
        replay(
            partial(append_facts, warehouse, star.dim_customers, star.dim_products),
            {"lines": raw_sales},
            batches=1,
        )
    assert row_multiset(streamed_fact_table(warehouse).read()) == row_multiset(
        star.fact_sales
    )
    assert max_shuffle_partitions("_match", "\n".join(plans)) > 6


def test_orphan_key_audit_aggregates_foreign_keys_before_joining(
    spark, raw_sales, star
):
    silver_tables = {
        schemas.SALES: raw_sales,
        schemas.CUSTOMERS: star.dim_customers.selectExpr("customer_id AS cst_id"),
        schemas.PRODUCTS: star.dim_products.selectExpr(
            "product_number AS prd_key", "'a' AS cat_id", "NULL prd_end_dt"
        ),
        schemas.CATEGORIES: star.dim_products.selectExpr("category AS id"),
    }
    unmatched_df = raw_sales.filter(f"sls_cust_id IS NULL OR sls_cust_id >= {KEYS}")
    with session_settings(spark, LARGE_TABLE_CONF):
        orphan_keys_df = (
            find_orphan_keys(silver_tables.get).filter("kind = 'customer'").drop("kind")
        )
        assert "partial_count" in final_plan(orphan_keys_df).partition("Join")[2]
        assert row_multiset(orphan_keys_df) == row_multiset(
            unmatched_df.groupBy(F.col("sls_cust_id").cast("string")).count()
        )


@pytest.mark.parametrize("page_size", [1, 100])
def test_point_in_time_join_runs_in_bounded_tasks(spark, star, page_size):
    validity_exprs = (
        "explode(array(DATE '2022-01-09', DATE '2023-01-05')) AS first",
        "DATE '2023-01-20' AS last",
    )
    versions_df = materialize(
        star.dim_products.selectExpr("product_key", "product_number", *validity_exprs)
    )
    job = partial(
        join_valid_version,
        star.fact_sales,
        "product_key",
        "order_date",
        versions_df,
        ("first", "last"),
    )
    assert (
        max_shuffle_partitions(
            "product_key", capture_large_table_plans(spark, partial(job, page_size))
        )
        > 6
    )


def test_restated_sales_join_master_data_in_bounded_tasks(spark, raw_sales, star):
    warehouse = create_scratch_warehouse(spark)
    warehouse.silver(schemas.SALES).replace(
        clean_sales(raw_sales).to(schemas.SILVER_SCHEMAS[schemas.SALES])
    )
    master_data = {
        "country": star.dim_customers.selectExpr(
            "customer_id", "customer_key % 4 AS country"
        ),
        "category": star.dim_products.selectExpr(
            "upper(product_number) AS product_number", "category"
        ),
    }
    plans = capture_large_table_plans(
        spark, lambda: _join_sales_to_master_data(warehouse, master_data)
    )
    assert (
        max_shuffle_partitions("customer_id", plans) > 6
        and max_shuffle_partitions("product_number", plans) > 6
    )


def test_large_micro_batch_looks_up_customers_without_shuffling_them(spark, star):
    source_specs = {
        "records": (
            schemas.CUSTOMERS,
            "customer_id AS cst_id",
            "nullif(customer_number, md5('1')) AS cst_key",
        ),
        "demographics": (
            schemas.DEMOGRAPHICS,
            "md5(string(customer_key)) AS cid",
            "birthdate AS bdate",
        ),
        "locations": (
            schemas.LOCATIONS,
            "md5(string(nullif(customer_id div 2, 3))) AS cid",
            "'DE' AS cntry",
        ),
    }
    tables = {
        name: materialize(
            star.dim_customers.selectExpr(*exprs).to(schemas.BRONZE_SCHEMAS[table])
        )
        for name, (table, *exprs) in source_specs.items()
    }

    def run_integration():
        warehouse = create_scratch_warehouse(spark, buckets=2)
        replay(
            partial(integrate_customer_streams, warehouse, RUN_TIME), tables, batches=2
        )
        return integrated_customers(warehouse).read()

    assert not re.search(
        r"Exchange hashpartitioning.*\bnumber#",
        capture_large_table_plans(spark, run_integration),
    )


def test_high_cardinality_functional_dependencies_are_evaluated_in_bounded_tasks(
    spark, raw_sales
):
    rules = [
        Rule("dependency", "sls_cust_id", "", column)
        for column in ("sls_ord_num", "sls_prd_key", "sls_price")
    ]
    expected_results = evaluate_rules(raw_sales, rules)
    with session_settings(spark, LARGE_TABLE_CONF), recorded_plans(spark) as plans:
        assert evaluate_rules(raw_sales, rules) == expected_results
    assert max_shuffle_partitions("sls_ord_num", "\n".join(plans)) > 6


def test_customer_activity_counts_orders_and_products_in_bounded_tasks(spark, star):
    assert (
        max_shuffle_partitions(
            "customer_key",
            capture_large_table_plans(
                spark, lambda: summarize_customer_activity(star, date(2025, 1, 1))
            ),
        )
        > 12
    )


@pytest.fixture(scope="module")
def published(spark, raw_sales):
    # Synthetic data: each customer has zero, one or several rows in each ERP table, and every product is duplicated.
    ids_df = spark.range(0, KEYS, 1, 1)
    silver_tables = {
        schemas.SALES: clean_sales(raw_sales),
        schemas.CUSTOMERS: ids_df.selectExpr(
            "id AS cst_id", "md5(string(id)) AS cst_key", "string(id) AS cst_lastname"
        ),
        schemas.PRODUCTS: ids_df.selectExpr(
            "id div 2 AS prd_id", "md5(string(id div 2)) AS prd_key"
        ),
        schemas.DEMOGRAPHICS: ids_df.selectExpr(
            "upper(md5(string(id % 1700))) AS cid", "string(id % 3) AS gen"
        ),
        schemas.LOCATIONS: ids_df.selectExpr(
            "md5(string(nullif(id % 1300 * 2, 4))) || ' ' AS cid", "'DE' AS cntry"
        ),
    }
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    for name, df in silver_tables.items():
        warehouse.silver(name).replace(df.to(schemas.SILVER_SCHEMAS[name]))
    publish_gold(warehouse)
    return warehouse


def test_view_row_counts_do_not_sort_sales_or_read_name_columns(spark, published):
    with session_settings(spark, LARGE_TABLE_CONF):
        counts_df = count_personal_data_rows(published).filter("layer = 'gold'")
        assert len(counts_df.collect()) == 2
        plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Sort .*\b(sls_cust_id|sls_prd_key|sought)#", plan)
    assert re.search(r"ShuffledHashJoin.*\bsought#", plan)
    assert "cst_key" in plan and "cst_lastname" not in plan


def test_view_row_counts_do_not_generate_surrogate_keys(published):
    counts_df = (
        count_personal_data_rows(published).filter("layer = 'gold'").drop("layer")
    )
    assert not re.search(
        r"Window|range_no", counts_df._jdf.queryExecution().optimizedPlan().toString()
    )
    for name, row_count, identified_count in counts_df.collect():
        keys = [
            row.customer_key
            for row in getattr(read_published_star(published), name).collect()
        ]
        assert (row_count, identified_count) == (
            len(keys),
            len(keys) - keys.count(None),
        )


def test_fact_view_key_lookup_prunes_erp_customer_attributes(published):
    plan = (
        read_published_star(published)
        .fact_sales._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "cid#" in plan and not re.search(r"\b(bdate|gen|cntry)#", plan)


def test_customer_numbers_to_purge_are_found_in_a_single_scan(spark):
    # Synthetic records. Customers 1 and 2 are purged; 3 is retained and shares a customer number with 2.
    # A record with a null ID does not prevent its number from being purged.
    rows = [
        (1, "a"),
        (1, "A "),
        (1, "b"),
        (2, "b"),
        (2, "c"),
        (2, None),
        (3, "C "),
        (3, "d"),
        (None, "a"),
    ]
    customers_df = materialize(
        spark.createDataFrame(rows, "cst_id bigint, cst_key string")
    )
    numbers_df = _find_exclusive_customer_numbers(
        customers_df, spark.range(1, 3).toDF("cst_id")
    )
    assert sorted(numbers_df.collect()) == [("A",), ("B",)]
    assert final_plan(numbers_df).count("FileScan") == 1


def test_views_assign_duplicate_rows_the_same_keys_as_build_star_schema(published):
    expected_star = gold.build_star_schema(published.read_silver)
    for name, view in vars(read_published_star(published)).items():
        assert row_multiset(view) == row_multiset(getattr(expected_star, name))


@pytest.mark.parametrize("buckets", [None, 2])
def test_bulk_anonymization_does_not_shuffle_unaffected_sales(
    spark, raw_sales, buckets
):
    table = create_scratch_warehouse(spark, buckets=buckets).silver(schemas.SALES)
    table.replace(clean_sales(raw_sales).to(table.schema))
    purge_ids_df = materialize(spark.range(0, 10 * KEYS, 10).toDF("cst_id"))
    expected_rows = row_multiset(
        table.read().withColumn(
            "sls_cust_id", F.expr("if(sls_cust_id % 10 = 0, NULL, sls_cust_id)")
        )
    )
    with session_settings(spark, LARGE_TABLE_CONF), recorded_plans(spark) as plans:
        _anonymize_sales_table(table, purge_ids_df)
    assert row_multiset(table.read()) == expected_rows
    (write_plan,) = [plan for plan in plans if "WriteFiles" in plan]
    assert not re.search(
        r"Exchange.*\bsls_cust_id#", write_plan.partition("FileScan")[0]
    )

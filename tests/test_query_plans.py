"""Regression tests for the physical plan properties that matter at scale."""

import re

import pytest

from starlayer.registry import discover_queries
from starlayer.session import session_settings
from tests.support import assert_same_table, expected, final_plan, recorded_plans

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    [
        "silver_sales",
        "silver_demographics",
        "silver_locations",
        "rejected_feed_lines",
        "check_product_cost",
    ],
)
def test_row_level_transformations_do_not_shuffle(spark, small_extracts, name):
    assert "Exchange" not in final_plan(QUERIES[name](spark, small_extracts))


def test_single_column_check_uses_column_pruning_and_predicate_pushdown(
    spark, small_extracts
):
    plan = final_plan(QUERIES["check_raw_due_date"](spark, small_extracts))
    assert "ReadSchema: struct<sls_due_dt:int>" in plan
    assert "LessThan(sls_due_dt,19000101)" in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("check_product_cost", "LessThan(prd_cost,0)"),
        ("check_birthdate_range", "LessThan(bdate,1924-01-01)"),
        ("rfm_scores", "LessThanOrEqual(sls_order_dt,20250101)"),
        ("daily_volume_check", "LessThanOrEqual(sls_order_dt,20250101)"),
    ],
)
def test_range_filters_on_cleaned_columns_are_pushed_down(
    spark, small_extracts, name, pushed
):
    with recorded_plans(spark) as plans:
        QUERIES[name](spark, small_extracts).collect()
    assert any(pushed in plan for plan in plans)


@pytest.mark.parametrize(
    "name",
    [
        "check_fact_links",
        "gold_quality_report",
        "silver_quality_report",
        "layer_reconciliation",
    ],
)
def test_check_scans_sales_once_with_at_most_two_joins(spark, small_extracts, name):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, large_table_conf), recorded_plans(spark) as plans:
        QUERIES[name](spark, small_extracts).collect()
    (plan,) = [plan for plan in plans if "crm_sales_details" in plan]
    assert (
        plan.count("crm_sales_details") == 1
        and len(re.findall(r"\w+Join\b", plan)) <= 2
    )


def test_star_writes_and_updates_do_not_sort_by_partition_column(spark, small_extracts):
    with recorded_plans(spark) as plans:
        QUERIES["deltas_to_star"](spark, small_extracts)
    write_plans = "\n".join(plan for plan in plans if "WriteFiles" in plan)
    for partition_col in ("month", "bucket", "order_year"):
        assert (
            f"AS {partition_col}#" in write_plans
            and f"Sort [{partition_col}#" not in write_plans
        )


def test_restatement_loads_and_merges_edge_case_sales_without_sorting_by_month(
    spark, awkward_extracts
):
    with recorded_plans(spark) as plans:
        result = QUERIES["sales_restatement"](spark, awkward_extracts).toArrow()
    load_plan, merge_plan = [
        plan for plan in plans if "WriteFiles" in plan and "AS month#" in plan
    ]
    assert "Sort [month#" not in load_plan + merge_plan
    assert_same_table(result, expected(awkward_extracts, "sales_restatement"))


def test_customers_are_partially_deduplicated_before_shuffle(spark, small_extracts):
    before_shuffle = final_plan(
        QUERIES["silver_customers"](spark, small_extracts)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle


def test_joining_small_dimensions_does_not_shuffle_sales(spark, small_extracts):
    assert "ShuffleQueryStage" not in final_plan(
        QUERIES["fact_sales"](spark, small_extracts)
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "check_sales_date_order",
        "shipping_performance",
        "open_backlog_daily",
    ],
)
def test_sales_codegen_methods_are_small_enough_for_jit(
    spark, small_extracts, capsys, name
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, small_extracts).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 4000
    )


@pytest.mark.parametrize(
    "name",
    [
        "check_fact_links",
        "sales_at_product_version",
        "product_abc_classes",
        "price_outliers",
    ],
)
def test_large_tables_avoid_broadcast_and_single_partition_plans(
    spark, small_extracts, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(QUERIES[name](spark, small_extracts))
    assert not [
        operator
        for operator in ("Broadcast", "SinglePartition", "Cartesian", "Python")
        if operator in plan
    ]

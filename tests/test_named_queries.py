"""Test named queries against their reference SQL on typical data, edge cases and empty tables.

The edge cases also run with a hot key in every table, using the physical plans chosen for large tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starlayer.plain_sql import has_plain_sql
from starlayer.registry import discover_queries
from starlayer.session import session_settings
from tests.support import assert_same_table, expected

QUERIES = discover_queries()

# Disable broadcast joins and AQE partition coalescing.
NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(
    scope="module",
    params=[
        "small_extracts",
        "awkward_extracts",
        "lopsided_extracts",
        "empty_extracts",
    ],
)
def data_dir(request, spark):
    with session_settings(
        spark, NO_OPTIMIZATIONS_CONF if request.param == "lopsided_extracts" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because each leaves most cores idle at this size."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in QUERIES.items()
            if name in selected
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_plain_sql(name)])
def test_query_without_reference_sql_runs(name, results):
    assert results[name].result().num_columns > 0


@pytest.mark.parametrize("name", ["check_sales_consistency", "profile_coded_values"])
def test_sorted_query_matches_reference_row_order(name, results, data_dir):
    assert results[name].result().to_pylist() == expected(data_dir, name).to_pylist()


@pytest.mark.parametrize(
    ("name", "statement", "free_column"),
    [
        ("load_bronze", "bronze_load_counts", "seconds"),
        ("load_bronze_restart", "bronze_restart_counts", "error"),
    ],
)
def test_load_report_has_expected_counts(
    name, statement, free_column, results, data_dir
):
    assert_same_table(
        results[name].result().drop_columns(free_column), expected(data_dir, statement)
    )


@pytest.mark.parametrize("name", ["deltas_to_star"])
def test_incremental_star_matches_full_rebuild_except_surrogate_keys(
    name, results, data_dir
):
    facts = results[name].result()
    assert_same_table(
        facts.drop_columns(["customer_key", "product_key"]),
        expected(data_dir, "sales_after_deltas"),
    )
    for surrogate_key, business_key in {
        "customer_key": "customer_id",
        "product_key": "product_number",
    }.items():
        assert (
            facts[surrogate_key].is_null().to_pylist()
            == facts[business_key].is_null().to_pylist()
        )

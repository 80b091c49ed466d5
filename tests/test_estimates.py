"""Tests that approximate queries and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starlayer.quality import queries as quality
from starlayer.reports import queries as reports
from tests.support import expected, arrow_to_tuples


@pytest.fixture(params=["large_extracts", "awkward_extracts"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir):
    exact_query = """
        SELECT period, count(*), count(DISTINCT sls_cust_id)
        FROM (
            SELECT sls_cust_id, unnest([strftime(sls_order_dt, '%Y-%m'), strftime(sls_order_dt, '%Y'), 'all']) AS period
            FROM result WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
        ) GROUP BY period ORDER BY period"""
    expected_rows = [
        (period, line_count, pytest.approx(buyer_count, rel=0.03, abs=1))
        for period, line_count, buyer_count in arrow_to_tuples(
            expected(data_dir, "silver_sales", exact_query)
        )
    ]
    assert (
        sorted(reports.approx_distinct_buyers(spark, data_dir).collect())
        == expected_rows
    )


def test_order_value_quantiles(spark, data_dir):
    exact_query = "SELECT year(order_date), list_sort(list(sales_amount)) FROM result WHERE order_date NOT NULL GROUP BY 1"
    values = dict(arrow_to_tuples(expected(data_dir, "order_headers", exact_query)))
    estimates = reports.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (y, p) for y in sorted(values) for p in (25, 50, 75, 90, 99)
    ]
    for year, percentile, order_count, value in estimates:
        lower_rank = bisect_left(values[year], value)
        upper_rank = bisect_right(values[year], value)
        tolerance = 0.002 * order_count + 1
        assert order_count == len(values[year]) and lower_rank < upper_rank
        assert (
            lower_rank - tolerance
            <= percentile / 100 * order_count
            <= upper_rank + tolerance
        )


def test_heavy_keys(spark, data_dir):
    query = "SELECT sls_cust_id::VARCHAR, upper(rtrim(sls_prd_key)) FROM result"
    keys = arrow_to_tuples(expected(data_dir, "silver_sales", query))
    exact_counts = Counter(
        pair
        for row in keys
        for pair in zip(("sls_cust_id", "sls_prd_key"), row, strict=True)
    )
    approx_counts = {
        (name, value): count
        for name, value, count in quality.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= 0.01 * len(keys)
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert key[1] is not None and exact_counts[key] >= 0.005 * len(keys)
        assert abs(count - exact_counts[key]) <= 0.002 * len(keys)


def test_source_overlap(spark, data_dir):
    def get_distinct_keys(statement_name, key):
        query = f"SELECT DISTINCT upper(rtrim({key}::VARCHAR, ' ')) FROM result WHERE {key} IS NOT NULL"
        return set(arrow_to_tuples(expected(data_dir, statement_name, query)))

    customer_numbers = get_distinct_keys("full_refresh", "cst_key")
    key_sets = {
        "customer_demographics": (
            customer_numbers,
            get_distinct_keys("silver_demographics", "cid"),
        ),
        "customer_location": (
            customer_numbers,
            get_distinct_keys("silver_locations", "cid"),
        ),
        "sales_customer": (
            get_distinct_keys("silver_sales", "sls_cust_id"),
            get_distinct_keys("silver_customers", "cst_id"),
        ),
        "sales_product": (
            get_distinct_keys("silver_sales", "sls_prd_key"),
            get_distinct_keys("silver_products", "prd_key"),
        ),
    }
    estimates = {
        relationship: sizes
        for relationship, *sizes in quality.approx_source_overlap(
            spark, data_dir
        ).collect()
    }
    assert estimates == {
        relationship: pytest.approx(
            [len(left), len(right), len(left & right)], abs=0.03 * len(left | right)
        )
        for relationship, (left, right) in key_sets.items()
    }
    assert all(
        overlap <= min(left, right) for left, right, overlap in estimates.values()
    )


def test_audit_sample_fills_quota_for_each_stratum(spark, data_dir):
    strata_query = """
        SELECT CASE WHEN sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL THEN 'bad_date'
            WHEN sls_sales IS DISTINCT FROM raw.sls_sales THEN 'repaired_amount' ELSE 'other' END AS stratum, raw.*
        FROM result WHERE NOT is_delta"""
    population = expected(data_dir, "sales_records", strata_query).drop_columns(
        "is_delta"
    )
    stratum_sizes = Counter(population["stratum"].to_pylist())
    sample = quality.sample_sales_for_audit(spark, data_dir).toArrow()
    assert Counter(arrow_to_tuples(sample.select([0, 1]))) == {
        (name, size): min(size, 200) for name, size in stratum_sizes.items()
    }
    assert not Counter(arrow_to_tuples(sample.drop_columns("stratum_rows"))) - Counter(
        arrow_to_tuples(population)
    )

    def fraction_shipped_after_cutoff(table):
        pdf = table.to_pandas()
        return (pdf.sls_ship_dt > 20230601).groupby(pdf.stratum).mean().to_dict()

    assert fraction_shipped_after_cutoff(sample) == pytest.approx(
        fraction_shipped_after_cutoff(population), abs=0.12
    )

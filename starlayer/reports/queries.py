"""Named report queries over a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans.from_extracts import (
    build_silver_from_extracts,
    flat_sales,
    create_loaded_warehouse,
    read_deltas,
    read_order_lines,
    star,
)
from starlayer.plans.gold import SURROGATE_KEYS, build_dimensions
from starlayer.plans.warehouse import create_scratch_warehouse
from starlayer.reports import (
    customers,
    estimates,
    fulfilment,
    products,
    restatement,
    sales,
)
from starlayer.schemas import SALES
from starlayer.sources.extracts import RUN_TIME


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, flagging orders whose lines have conflicting customers or dates."""
    return sales.roll_up_orders(read_order_lines(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with year-to-date, prior-month and prior-year amounts."""
    return sales.compute_monthly_trend(read_order_lines(spark, data_dir))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a stored monthly summary with the delta extracts, separating order and master data effects."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    restatement.write_summary(warehouse)
    return restatement.restate(warehouse, read_deltas(spark, data_dir), RUN_TIME)


def sales_by_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, category and subcategory, with subtotals and a grand total."""
    return sales.compute_category_rollup(
        flat_sales(spark, data_dir, sales.CATEGORY_LEVELS)
    )


def sales_by_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by every combination of country, gender and marital status."""
    return sales.compute_demographics_cube(
        star(spark, data_dir, sales.DEMOGRAPHIC_COLUMNS)
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and year."""
    silver = build_silver_from_extracts(spark, data_dir)
    return sales.rank_top_products(
        silver(SALES),
        *build_dimensions(silver, [*SURROGATE_KEYS, "country", "product_name"])
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, order counts, spending and first and last order dates."""
    return customers.summarize_customer_activity(
        star(spark, data_dir, ["birthdate"]), RUN_TIME.date()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return customers.compute_cohort_retention(read_order_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    today = RUN_TIME.date()
    return customers.score_rfm(
        customers.compute_rfm_measures(
            read_order_lines(spark, data_dir, until=today), today
        )
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product's orders, buyers, revenue, margin and share of category revenue."""
    return products.compute_product_performance(
        star(spark, data_dir, ["category", "product_cost"])
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.classify_products_abc(read_order_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four products that are frequently ordered together, with their lift."""
    return products.ordered_together(read_order_lines(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping times and late shipment counts by country and order month."""
    return fulfilment.compute_shipping_times(flat_sales(spark, data_dir, ["country"]))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog: unshipped line count, unshipped amount and overdue line count."""
    return fulfilment.compute_daily_backlog(read_order_lines(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches."""
    warehouse = create_scratch_warehouse(spark)
    estimates.write_buyer_sketches(warehouse, read_order_lines(spark, data_dir))
    return estimates.estimate_buyers_per_period(warehouse)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value for each year."""
    return estimates.estimate_order_value_quantiles(order_headers(spark, data_dir))

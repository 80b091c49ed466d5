"""Named queries that run the models on a directory of Parquet extracts, holding out the latest rows as a test set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starlayer.learning.categories import suggest_categories
from starlayer.learning.forecast import forecast_demand, aggregate_monthly_demand
from starlayer.learning.quality_rules import suggest_rules
from starlayer.learning.recommendations import recommend_products
from starlayer.learning.repeat_buyers import score_repeat_buyers
from starlayer.learning.segments import segment_customers
from starlayer.plans.from_extracts import flat_sales, read_order_lines
from starlayer.plans.queries import dim_products
from starlayer.reports.customers import compute_rfm_measures
from starlayer.schemas import BRONZE_SCHEMAS, CRM_DELTAS
from starlayer.sources.extracts import RUN_TIME, read_extract

SALES_HOLDOUT_START = date(2024, 7, 1)
PRODUCTS_HOLDOUT_START = date(2024, 1, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        compute_rfm_measures(
            read_order_lines(spark, data_dir, until=RUN_TIME.date()), RUN_TIME.date()
        )
    )


def repeat_buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of buying again within six months, along with the actual outcome."""
    return score_repeat_buyers(read_order_lines(spark, data_dir), SALES_HOLDOUT_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer has not yet purchased."""
    return recommend_products(
        read_order_lines(spark, data_dir, until=SALES_HOLDOUT_START),
        SALES_HOLDOUT_START,
    )


def suggest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the product name for new products and those with an unmatched category code."""
    return suggest_categories(dim_products(spark, data_dir), PRODUCTS_HOLDOUT_START)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month demand forecast per category, along with the actual demand."""
    demand = aggregate_monthly_demand(
        flat_sales(spark, data_dir, ["category"]), SALES_HOLDOUT_START
    )
    return forecast_demand(demand, SALES_HOLDOUT_START)


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn format, range, value-list and dependency rules from the feeds and validate them on the delta extracts."""
    loaded = {name: read_extract(spark, data_dir, name) for name in BRONZE_SCHEMAS}
    return suggest_rules(
        loaded,
        {
            name: read_extract(spark, data_dir, delta)
            for name, delta in CRM_DELTAS.items()
        },
    )

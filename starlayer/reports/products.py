"""Product reports: sales performance, ABC classification and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.measures import margin, total
from starlayer.operators.grouping import aggregate_with_distinct_counts
from starlayer.operators.itemsets import find_frequent_itemsets
from starlayer.operators.joins import join_lookup
from starlayer.operators.ordering import with_running_total
from starlayer.operators.relational import drop_null_keys
from starlayer.plans.gold import StarSchema
from starlayer.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_product_performance(star: StarSchema) -> DataFrame:
    """Compute orders, buyers, revenue, margin and share of category revenue for each current product."""
    has_margin_inputs = F.isnotnull("sales_amount") & F.isnotnull("quantity")
    distinct_counts = {"order_count": "order_number", "customer_count": "customer_key"}
    sum_aggs = {name: (F.sum, F.col(name)) for name in ("quantity", "sales_amount")}
    extra_aggs = {
        "costable_amount": (F.sum, F.when(has_margin_inputs, F.col("sales_amount"))),
        "costable_quantity": (F.sum, F.when(has_margin_inputs, F.col("quantity"))),
        "last_order_date": (F.max, F.col("order_date")),
    }
    metric_cols = [*distinct_counts, *sum_aggs]
    product_sales = aggregate_with_distinct_counts(
        star.fact_sales, "product_key", distinct_counts, sum_aggs | extra_aggs
    )
    report = star.dim_products.join(product_sales, "product_key", "left").select(
        "product_key",
        "product_number",
        "category",
        *metric_cols,
        margin("costable_amount", "costable_quantity", "product_cost").alias("margin"),
        "last_order_date",
    )
    products = materialize(report.fillna(0, [*metric_cols, "margin"]))
    category_totals = products.groupBy("category").agg(
        F.sum("sales_amount").alias("category_amount")
    )
    joined = join_lookup(products, category_totals, ["category"], nulls_match=True)
    return joined.select(
        *products.columns,
        F.try_divide("sales_amount", "category_amount").alias("category_share"),
    )


def classify_products_abc(lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    by_product = drop_null_keys(lines, ["product_number"]).groupBy("product_number")
    revenue = by_product.agg(total("sales_amount").alias("sales_amount")).filter(
        "sales_amount > 0"
    )
    sort_order = [F.desc("sales_amount"), "product_number"]
    ranked = with_running_total(
        revenue, "cumulative_amount", "sales_amount", sort_order, rank="sales_rank"
    )
    total_revenue = ranked.agg(total("sales_amount")).first()[0]

    def compute_threshold(percent: int) -> int:
        return (total_revenue * percent + 99) // 100

    preceding_revenue = F.col("cumulative_amount") - F.col("sales_amount")
    abc_class = F.when(
        preceding_revenue < compute_threshold(CLASS_A_PERCENT), "A"
    ).when(preceding_revenue < compute_threshold(CLASS_B_PERCENT), "B")
    return ranked.select(
        "product_number",
        "sales_amount",
        "sales_rank",
        "cumulative_amount",
        abc_class.otherwise("C").alias("abc_class"),
    )


def ordered_together(
    lines: DataFrame,
    min_orders: int = 3,
    min_support: Fraction = Fraction(1, 2000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` products that meet both ``min_orders`` and ``min_support``."""
    itemsets = find_frequent_itemsets(
        lines, "order_number", "product_number", min_orders, min_support, max_size
    )
    product_cols = [
        F.get("items", position).alias(f"product_{position + 1}")
        for position in range(max_size)
    ]
    return itemsets.select(*product_cols, "basket_count", "lift")

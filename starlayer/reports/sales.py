"""Sales reports by order, month, category, customer demographics and country.

``lines`` is the output of ``starlayer.plans.gold.to_order_lines``, and ``facts`` that of ``flat_sales``. Reports on
facts or on a ``StarSchema`` count every fact row, including join fan-out from duplicate dimension rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.dates import month_start
from starlayer.functions.measures import total
from starlayer.operators.grouping import reduce_by_key
from starlayer.operators.joins import resolve_keys
from starlayer.operators.relational import drop_null_keys, filter_without_pushdown
from starlayer.plans.gold import (
    FACT_COLUMNS,
    SURROGATE_KEYS,
    StarSchema,
    build_dimension_lookups,
)

CATEGORY_LEVELS = ["category", "subcategory"]
DEMOGRAPHIC_COLUMNS = ["country", "gender", "marital_status"]


def country() -> Column:
    """Return the customer's country in upper case, since the sources use inconsistent casing."""
    return F.upper("country").alias("country")


def roll_up_orders(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order number. ``conflicting`` flags orders with multiple customers or dates."""
    has_conflict = (F.min("customer_id") != F.max("customer_id")) | (
        F.min("order_date") != F.max("order_date")
    )
    by_order = drop_null_keys(lines, ["order_number"]).groupBy("order_number")
    return by_order.agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("last_shipping_date"),
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        total("sales_amount").alias("sales_amount"),
        F.coalesce(has_conflict, F.lit(False)).alias("conflicting"),
    )


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly orders, buyers and sales, with year-to-date, prior-month and prior-year amounts."""
    by_month = filter_without_pushdown(lines, F.isnotnull("order_date")).groupBy(
        month_start("order_date").alias("month")
    )
    monthly_totals = by_month.agg(
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("sales_amount").alias("sales_amount"),
    )

    def get_lagged(lag: int, metric: str) -> Column:
        return F.max(F.when(F.col("lag") == lag, F.col(metric)))

    # Emit each month at offsets of 0, 1 and 12 months, so missing months need no special handling.
    exploded = monthly_totals.withColumn("lag", F.explode(F.lit([0, 1, 12])))
    with_prior_periods = exploded.groupBy(
        F.add_months("month", "lag").alias("order_month")
    ).agg(
        *[
            get_lagged(0, metric).alias(metric)
            for metric in ("order_count", "customer_count", "sales_amount")
        ],
        get_lagged(1, "sales_amount").alias("previous_month_amount"),
        get_lagged(12, "sales_amount").alias("previous_year_amount"),
    )
    ytd_window = Window.partitionBy(F.year("order_month")).orderBy("order_month")
    return with_prior_periods.filter(F.isnotnull("sales_amount")).select(
        "order_month",
        "order_count",
        "customer_count",
        "sales_amount",
        F.sum("sales_amount").over(ytd_window).alias("year_to_date"),
        "previous_month_amount",
        "previous_year_amount",
    )


def compute_category_rollup(facts: DataFrame) -> DataFrame:
    """Roll up sales by year and ``CATEGORY_LEVELS`` with subtotals. ``depth`` is the number of grouping columns.

    A distinct count would shuffle every order once per depth. Instead, orders are pre-aggregated into cells (one
    per year, category and subcategory), and only an order's first cell in each group adds to the order count.
    """
    levels = ["order_year", *CATEGORY_LEVELS]
    sum_aggs = [
        total(measure).alias(measure)
        for measure in ("fact_rows", "quantity", "sales_amount")
    ]

    def aggregate_order_cells(lines: DataFrame) -> DataFrame:
        with_row_count = lines.withColumn("fact_rows", F.lit(1))
        return _with_first_changed_depth(
            with_row_count.groupBy("order_number", *levels).agg(*sum_aggs), levels
        )

    with_year = facts.withColumn("order_year", F.year("order_date"))
    projected = with_year.select("order_number", *levels, "quantity", "sales_amount")
    order_cells = reduce_by_key(
        projected, ["order_number"], aggregate_order_cells, store=True
    )
    partial_totals = order_cells.groupBy(*levels, "first_new_depth").agg(
        F.count("order_number").alias("orders"), *sum_aggs
    )

    depth = len(levels) - F.bit_count(F.grouping_id())
    order_count = total(F.when(F.col("first_new_depth") <= depth, F.col("orders")))
    totals = partial_totals.rollup(*levels).agg(
        depth.alias("depth"), order_count.alias("order_count"), *sum_aggs
    )
    return totals.select(
        "depth", *levels, "fact_rows", "order_count", "quantity", "sales_amount"
    )


def _with_first_changed_depth(order_cells: DataFrame, levels: list[str]) -> DataFrame:
    """Sort each order's cells and add the first rollup depth at which a cell differs from the previous one.

    The window size is bounded by the number of years and categories, regardless of an order's line count.
    """
    previous_cell = F.lag(F.struct(*levels)).over(
        Window.partitionBy("order_number").orderBy(*levels)
    )
    changed_depth = F.when(F.isnull("previous"), 0)
    for depth, level in enumerate(levels, 1):
        changed_depth = changed_depth.when(
            ~F.equal_null(level, f"previous.{level}"), depth
        )
    return order_cells.withColumn("previous", previous_cell).withColumn(
        "first_new_depth", changed_depth
    )


def compute_demographics_cube(star: StarSchema) -> DataFrame:
    """Aggregate sales by every combination of country, gender and marital status.

    ``rolled_up`` is the grouping ID bitmask: 4, 2 and 1 respectively for each column that is aggregated out.
    Facts are pre-aggregated per customer, so the cube's eightfold expansion applies to customers, not sales rows.
    """
    customer_totals = star.fact_sales.groupBy("customer_key").agg(
        F.count("*").alias("rows"), F.sum("sales_amount").alias("amount")
    )
    customers = star.dim_customers.withColumn("country", country())
    cube = customer_totals.join(customers, "customer_key", "left").cube(
        *DEMOGRAPHIC_COLUMNS
    )
    totals = cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("fact_rows"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("amount").alias("sales_amount"),
    )
    return totals.select(
        "rolled_up", *DEMOGRAPHIC_COLUMNS, "fact_rows", "customer_count", "sales_amount"
    )


def rank_top_products(
    sales: DataFrame, customers: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by sales per country and year, breaking ties by the lowest product key.

    Spark applies the ``top_n`` limit within each task before the shuffle, so large countries do not cause skew.
    """
    lookups = build_dimension_lookups(customers, products, [*SURROGATE_KEYS, "country"])
    matched_sales = drop_null_keys(
        resolve_keys(sales, lookups), SURROGATE_KEYS
    ).withColumnsRenamed(FACT_COLUMNS)
    dated_sales = filter_without_pushdown(matched_sales, F.isnotnull("order_date"))
    product_totals = dated_sales.groupBy(
        country(), F.year("order_date").alias("order_year"), "product_key"
    ).agg(total("sales_amount").alias("sales_amount"))
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        F.desc("sales_amount"), "product_key"
    )
    top_products = product_totals.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).filter(F.col("sales_rank") <= top_n)
    return top_products.join(products, "product_key").select(
        "country",
        "order_year",
        "sales_rank",
        "product_key",
        "product_number",
        "product_name",
        "sales_amount",
    )

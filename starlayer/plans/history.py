"""Historical and point-in-time views that the current-state star schema cannot provide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.measures import margin
from starlayer.functions.text import normalize_key
from starlayer.operators.joins import can_broadcast, join_lookup, semi_join
from starlayer.operators.periods import join_valid_version
from starlayer.operators.relational import (
    drop_null_keys,
    project_rename,
    filter_without_pushdown,
)
from starlayer.operators.versions import latest_per_key, build_scd2_history
from starlayer.plans.silver import CUSTOMER_TIEBREAK, clean_customer_values
from starlayer.sources.scratch import materialize

# Columns compared to detect a changed product.
PRODUCT_TRACKED_COLUMNS = [
    "product_id",
    "product_name",
    "category_id",
    "product_cost",
    "product_line",
    "product_start_date",
]


def build_customer_history(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history with contiguous validity periods, excluding undated records."""
    daily_keys = ["cst_id", "cst_create_date"]
    daily_df = latest_per_key(
        drop_null_keys(raw_df, daily_keys),
        daily_keys,
        "cst_create_date",
        CUSTOMER_TIEBREAK,
    )
    history_df = build_scd2_history(
        clean_customer_values(daily_df),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_TIEBREAK,
    )
    return history_df.select(
        "cst_id", "version_no", *CUSTOMER_TIEBREAK, "valid_from", "valid_to"
    )


def sales_at_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each cleaned sale to the product version valid on its order date and compute the margin at that cost.

    Returns one row per sale. When validity periods overlap, e.g. for a product number listed under two categories,
    the version is chosen by latest start date, then highest id, then highest cost.
    """
    versions_df = products.select(
        normalize_key("prd_key").alias("product"),
        F.col("prd_start_dt").alias("version_start"),
        "prd_end_dt",
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("unit_cost"),
    )
    column_mapping = {
        "sls_ord_num": "order_number",
        "sls_prd_key": "product_number",
        "sls_order_dt": "order_date",
        "sls_sales": "sales_amount",
        "sls_quantity": "quantity",
    }
    lines_df = project_rename(sales, column_mapping).withColumn(
        "product", normalize_key("product_number")
    )
    joined_df = join_valid_version(
        lines_df, "product", "order_date", versions_df, ("version_start", "prd_end_dt")
    )
    return joined_df.select(
        *column_mapping.values(),
        "product_id",
        "version_start",
        "unit_cost",
        margin("sales_amount", "quantity", "unit_cost").alias("margin"),
    )


def join_customer_as_of_order(lines_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each order line to the customer version from ``build_customer_history`` valid on its order date.

    Returns one row per order line. The star schema attributes all past sales to a customer's current state;
    here, the version columns are null if the sale predates the customer's first record.
    """
    column_mapping = {
        "cst_id": "customer_id",
        "cst_marital_status": "marital_status",
        "cst_gndr": "gender",
    }
    version_columns = ["version_no", "valid_from", "marital_status", "gender"]
    versions_df = history_df.withColumnsRenamed(column_mapping).select(
        "customer_id", "valid_to", *version_columns
    )
    joined_df = join_valid_version(
        lines_df, "customer_id", "order_date", versions_df, ("valid_from", "valid_to")
    )
    return joined_df.select(
        "order_number", "customer_id", "order_date", "sales_amount", *version_columns
    )


def backfill_order_dates(sales: DataFrame) -> DataFrame:
    """Return the cleaned order lines, filling a null ``order_date`` with the earliest date in the same order.

    Only undated lines go through the join; dated lines are unioned directly into the result.
    """
    lines_df = sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        F.col("sls_order_dt").alias("order_date"),
    )
    dated_df = filter_without_pushdown(lines_df, F.isnotnull("order_date"))
    undated_df = materialize(
        filter_without_pushdown(lines_df, F.isnull("order_date")).drop("order_date")
    )
    order_keys_df = undated_df.select("sls_ord_num")
    # Pre-filtering only pays off if it needs no shuffle; partial aggregation handles skewed orders either way.
    candidates_df = (
        semi_join(lines_df, order_keys_df) if can_broadcast(order_keys_df) else lines_df
    )
    earliest_dates_df = candidates_df.groupBy("sls_ord_num").agg(
        F.min("order_date").alias("order_date")
    )
    date_source = F.when(F.isnull("order_date"), "none").otherwise("order")
    backfilled_df = join_lookup(
        undated_df, earliest_dates_df, ["sls_ord_num"]
    ).withColumn("date_source", date_source)
    return dated_df.withColumn("date_source", F.lit("own")).unionByName(backfilled_df)


def diff_product_dimensions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the product numbers added, removed, changed or only renumbered between two dimension builds.

    Duplicate product numbers within a dimension are resolved to the row with the smallest surrogate key.
    """
    joined_df = _deduplicate_by_product_number(old_df, "old").join(
        _deduplicate_by_product_number(new_df, "new"), "product_number", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old.content") != F.col("new.content"), "changed")
        .when(F.col("old.product_key") != F.col("new.product_key"), "renumbered")
    )
    return joined_df.filter(change_type.isNotNull()).select(
        "product_number",
        change_type.alias("change"),
        *[F.col(f"{side}.product_key").alias(f"{side}_key") for side in ("old", "new")],
        *[
            F.col(f"{side}.content.product_cost").alias(f"{side}_cost")
            for side in ("old", "new")
        ],
    )


def _deduplicate_by_product_number(products: DataFrame, struct_name: str) -> DataFrame:
    grouped = drop_null_keys(products, ["product_number"]).groupBy(
        normalize_key("product_number").alias("product_number")
    )
    return grouped.agg(
        F.min(
            F.struct("product_key", F.struct(*PRODUCT_TRACKED_COLUMNS).alias("content"))
        ).alias(struct_name)
    )

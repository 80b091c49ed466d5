"""The gold layer: a customer dimension, a product dimension and a sales fact.

Dimensions are materialized when built, which fixes their surrogate keys and gives Spark accurate size statistics.
Spark cannot prune columns across that step, so callers that need only some columns list them in ``wanted``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_if_string, normalize_key
from starlayer.operators.cleanse import prefer_source
from starlayer.operators.joins import (
    Lookup,
    PreparedJoin,
    enrich,
    integrate_sources,
    join_dimension,
    make_key_resolver,
    resolve_keys,
)
from starlayer.operators.ordering import assign_surrogate_key
from starlayer.operators.relational import (
    filter_current_rows,
    drop_null_keys,
    project_rename,
    filter_without_pushdown,
)
from starlayer.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.session import run_concurrently
from starlayer.sources.extracts import Layer
from starlayer.sources.scratch import materialize

# Silver column names mapped to business names, in gold table column order.
CUSTOMER_COLUMNS = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMNS = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "product_cost",
    "prd_line": "product_line",
    "prd_start_dt": "product_start_date",
}
FACT_COLUMNS = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

SURROGATE_KEYS = ("product_key", "customer_key")
ALL_DIMENSION_COLUMNS = (
    *SURROGATE_KEYS,
    *CUSTOMER_COLUMNS.values(),
    *PRODUCT_COLUMNS.values(),
)

# SQL sort expressions for surrogate key assignment. Rows that tie on all of them are identical.
CUSTOMER_SORT_ORDER = ["customer_id", "country", "gender", "birthdate"]
PRODUCT_SORT_ORDER = [
    "product_start_date",
    "upper(rtrim(product_number))",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "product_cost",
    "product_line",
]


@dataclass(frozen=True)
class StarSchema:
    """Dimension and fact tables that were built together, so their surrogate keys are consistent."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def flat_sales(self, wanted: Collection[str]) -> DataFrame:
        """Return the sales fact denormalized with the ``wanted`` customer and product columns."""
        sales_df = self.fact_sales
        source_df = sales_df if isinstance(self, StoredStarSchema) else None
        for key, dimension_df in {
            "customer_key": self.dim_customers,
            "product_key": self.dim_products,
        }.items():
            if attribute_cols := _filter_column_names(dimension_df.drop(key), wanted):
                sales_df = join_dimension(
                    sales_df,
                    dimension_df.select(key, *attribute_cols),
                    [key],
                    source_df,
                )
        return sales_df


class StoredStarSchema(StarSchema):
    """A star schema read from files, so its fact table is cheap to rescan."""


class BuiltStarSchema(StarSchema):
    """A star schema whose fact keys come directly from its dimensions, so every non-null foreign key has a match."""


def _filter_column_names(df: DataFrame, wanted: Collection[str]) -> list[str]:
    return [name for name in df.columns if name in wanted]


def integrate_customers(
    customers_df: DataFrame, demographics_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Build the customer dimension without its surrogate key. Multiple ERP matches fan out into multiple rows.

    CRM is the system of record for gender; the ERP value is only a fallback.
    """
    erp_lookups = [
        Lookup(demographics_df, "cid", ["bdate", "gen"]),
        Lookup(locations_df, "cid", ["cntry"]),
    ]
    return (
        customers_df.transform(integrate_sources, "cst_key", erp_lookups)
        .transform(prefer_source, "cst_gndr", ["cst_gndr", "gen"])
        .transform(project_rename, CUSTOMER_COLUMNS)
    )


def dim_customers(
    silver: Layer, wanted: Collection[str] = ALL_DIMENSION_COLUMNS
) -> DataFrame:
    """Build the dimension of CRM customers with their ERP birth date and country, keyed consecutively from 1."""
    customers_df = integrate_customers(
        silver(CUSTOMERS), silver(DEMOGRAPHICS), silver(LOCATIONS)
    )
    return _materialize_dimension(
        customers_df, "customer_key", CUSTOMER_SORT_ORDER, {"customer_id", *wanted}
    )


def current_products(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Build the product dimension without its surrogate key. Multiple category matches fan out into multiple rows."""
    return (
        filter_current_rows(products_df, "prd_end_dt")
        .transform(
            enrich, categories_df, ("cat_id", "id"), ["cat", "subcat", "maintenance"]
        )
        .transform(project_rename, PRODUCT_COLUMNS)
    )


def dim_products(
    silver: Layer, wanted: Collection[str] = ALL_DIMENSION_COLUMNS
) -> DataFrame:
    """Build the dimension of current product versions with their categories, keyed consecutively from 1."""
    products_df = current_products(silver(PRODUCTS), silver(CATEGORIES))
    return _materialize_dimension(
        products_df, "product_key", PRODUCT_SORT_ORDER, {"product_number", *wanted}
    )


def _materialize_dimension(
    df: DataFrame,
    surrogate_key: str,
    sort_order: Sequence[str],
    wanted: Collection[str],
) -> DataFrame:
    """Materialize the ``wanted`` columns of a dimension, sorting only if they include the surrogate key."""
    if surrogate_key not in wanted:
        return materialize(df.select(*_filter_column_names(df, wanted)))
    # Sort expressions after the last requested one would only break ties between identical output rows.
    sort_exprs = sort_order[
        : max(position for position, expr in enumerate(sort_order, 1) if expr in wanted)
    ]
    projected_df = df.select(*_filter_column_names(df, {*wanted, *sort_exprs}))
    keyed_df = assign_surrogate_key(
        projected_df, surrogate_key, [F.expr(expr) for expr in sort_exprs]
    )
    return keyed_df.select(*_filter_column_names(keyed_df, wanted))


def build_dimensions(
    silver: Layer, wanted: Collection[str] = ALL_DIMENSION_COLUMNS
) -> list[DataFrame]:
    """Build the customer and product dimensions concurrently."""
    spark = silver(CATEGORIES).sparkSession
    return run_concurrently(
        spark,
        [lambda: dim_customers(silver, wanted), lambda: dim_products(silver, wanted)],
    )


def build_dimension_lookups(
    customers_df: DataFrame,
    products_df: DataFrame,
    wanted: Collection[str] = SURROGATE_KEYS,
) -> dict[str, Lookup]:
    """Map each business key in the sales to a dimension lookup for the ``wanted`` columns."""
    return {
        "sls_prd_key": Lookup(
            products_df, "product_number", _filter_column_names(products_df, wanted)
        ),
        "sls_cust_id": Lookup(
            customers_df, "customer_id", _filter_column_names(customers_df, wanted)
        ),
    }


def fact_sales(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Join cleaned order lines to the surrogate keys of their customer and current product.

    Unmatched lines are kept with a null key. Lines with multiple matches fan out into one row per match.
    """
    return prepare_fact_join(customers_df, products_df)(sales_df)


def prepare_fact_join(customers_df: DataFrame, products_df: DataFrame) -> PreparedJoin:
    """Return a reusable ``fact_sales`` join for processing multiple sales batches against the same dimensions."""
    key_resolver = make_key_resolver(build_dimension_lookups(customers_df, products_df))
    return lambda sales_df: project_rename(key_resolver(sales_df), FACT_COLUMNS)


def build_fact_without_fanout(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build a fact table that preserves the sales rows and totals even if dimensions have duplicate business keys.

    Each line gets the minimum matching surrogate key and the number of matching rows from each dimension.
    """
    lookups = {
        "sls_prd_key": _build_min_key_lookup(
            products_df, "product_number", "product_key", "product_matches"
        ),
        "sls_cust_id": _build_min_key_lookup(
            customers_df, "customer_id", "customer_key", "customer_matches"
        ),
    }
    match_count_cols = {
        "product_matches": "product_matches",
        "customer_matches": "customer_matches",
    }
    return project_rename(
        resolve_keys(sales_df, lookups), FACT_COLUMNS | match_count_cols
    ).fillna(0, list(match_count_cols))


def _build_min_key_lookup(
    dimension_df: DataFrame, business_key: str, surrogate_key: str, match_count_col: str
) -> Lookup:
    grouped = dimension_df.groupBy(
        normalize_if_string(dimension_df, business_key).alias(business_key)
    )
    return Lookup(
        grouped.agg(
            F.min(surrogate_key).alias(surrogate_key),
            F.count("*").alias(match_count_col),
        ),
        business_key,
        [surrogate_key, match_count_col],
    )


def build_star_schema(
    silver: Layer, wanted: Collection[str] = ALL_DIMENSION_COLUMNS
) -> BuiltStarSchema:
    """Build the star schema from the silver layer. The dimensions are computed eagerly and the fact lazily."""
    customers_df, products_df = build_dimensions(silver, {*SURROGATE_KEYS, *wanted})
    return BuiltStarSchema(
        customers_df, products_df, fact_sales(silver(SALES), customers_df, products_df)
    )


def flat_sales(silver: Layer, wanted: Collection[str]) -> DataFrame:
    """Denormalize the sales like ``StarSchema.flat_sales``, but directly from the silver layer.

    Each dimension is joined only once, and surrogate keys are generated only if listed in ``wanted``.
    """
    lookups = build_dimension_lookups(*build_dimensions(silver, wanted), wanted)
    return resolve_keys(
        silver(SALES).drop(LOAD_TIMESTAMP_COLUMN), lookups
    ).withColumnsRenamed(FACT_COLUMNS)


def to_order_lines(sales_df: DataFrame) -> DataFrame:
    """Project cleaned sales to business column names and business keys, for analyses that need no dimension join."""
    fact_cols = [
        F.col(old_name).alias(new_name)
        for old_name, new_name in FACT_COLUMNS.items()
        if old_name in sales_df.columns
    ]
    business_keys = [
        normalize_key("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
    ]
    return sales_df.select(*business_keys, *fact_cols)


def filter_dated_purchases(
    order_lines_df: DataFrame, before: date | None = None
) -> DataFrame:
    """Keep the ``to_order_lines`` rows that have a customer ID and an order date, earlier than ``before`` if given."""
    date_filter = (
        F.isnotnull("order_date") if before is None else F.col("order_date") < before
    )
    return filter_without_pushdown(
        drop_null_keys(order_lines_df, ["customer_id"]), date_filter
    )

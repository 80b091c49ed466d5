"""One preview query per operator, applied to the table and columns the warehouse uses it on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_key
from starlayer.operators import cleanse, conform, joins, ordering, relational, versions
from starlayer.operators.joins import Lookup
from starlayer.plans import gold, silver
from starlayer.plans.from_extracts import build_silver_from_extracts, restore_feed_files
from starlayer.plans.warehouse import create_scratch_warehouse, trial_warehouse
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CLEANED_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.sources import catalog, feeds, tables
from starlayer.sources.extracts import RUN_TIME, read_extract


def _read_silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_silver_from_extracts(spark, data_dir)(name).drop(LOAD_TIMESTAMP_COLUMN)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the product CSV files into typed rows."""
    files = restore_feed_files(spark, data_dir, [PRODUCTS])
    return feeds.read_feed(
        spark, files[PRODUCTS], BRONZE_SCHEMAS[PRODUCTS], max_errors=None
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze customer table with the extract and return its contents."""
    table = create_scratch_warehouse(spark).bronze(CUSTOMERS)
    tables.full_refresh(read_extract(spark, data_dir, CUSTOMERS), table)
    return table.read()


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the bronze customer table for export, leaving the name columns null."""
    warehouse = create_scratch_warehouse(spark)
    source = warehouse.bronze(CUSTOMERS)
    target = warehouse.table("exports", CUSTOMERS, BRONZE_SCHEMAS[CUSTOMERS])
    source.replace(read_extract(spark, data_dir, CUSTOMERS))
    tables.copy_table(
        source,
        target,
        [
            name
            for name in source.schema.names
            if name not in silver.CUSTOMER_NAME_COLUMNS
        ],
    )
    return target.read()


def with_load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run time to the raw locations as the load timestamp."""
    return conform.with_load_timestamp(
        read_extract(spark, data_dir, LOCATIONS), RUN_TIME
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current products through a view published before its silver table was loaded."""
    with trial_warehouse(spark) as warehouse:
        table = warehouse.silver(PRODUCTS)
        view = warehouse.sql_name("gold", "current_products")
        table.register()
        column_list = ", ".join(CLEANED_SCHEMAS[PRODUCTS].names)
        catalog.publish_view(
            spark,
            view,
            f"SELECT {column_list} FROM {table.sql_name} WHERE prd_end_dt IS NULL",
        )
        table.replace(build_silver_from_extracts(spark, data_dir)(PRODUCTS))
        return spark.table(view)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver customer columns and rename them to their business names."""
    column_mapping = {
        old: new
        for old, new in gold.CUSTOMER_COLUMNS.items()
        if old in CLEANED_SCHEMAS[CUSTOMERS].names
    }
    return relational.project_rename(
        _read_silver(spark, data_dir, CUSTOMERS), column_mapping
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw customer records with a null ID."""
    return relational.drop_null_keys(
        read_extract(spark, data_dir, CUSTOMERS), ["cst_id"]
    )


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver products to their current versions."""
    return relational.filter_current_rows(
        _read_silver(spark, data_dir, PRODUCTS), "prd_end_dt"
    )


def rows_matching_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales lines whose amount, quantity or price is null or not positive."""
    conditions = [
        condition
        for measure in silver.SALES_MEASURE_COLUMNS
        for condition in (F.isnull(measure), F.col(measure) <= 0)
    ]
    return relational.filter_any(read_extract(spark, data_dir, SALES), *conditions)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the name columns of the raw customer records."""
    return cleanse.trim_columns(
        read_extract(spark, data_dir, CUSTOMERS), silver.CUSTOMER_NAME_COLUMNS
    )


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product line codes to labels in the raw product versions."""
    return cleanse.decode_codes(
        read_extract(spark, data_dir, PRODUCTS), "prd_line", silver.PRODUCT_LINES
    )


def unify_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize gender values in the raw demographics."""
    return cleanse.unify_synonyms(
        read_extract(spark, data_dir, DEMOGRAPHICS), "gen", silver.ERP_GENDERS
    )


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country codes to names in the raw locations."""
    return cleanse.standardize_values(
        read_extract(spark, data_dir, LOCATIONS), "cntry", silver.COUNTRIES
    )


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw product key into product number and category code."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    return cleanse.split_composite_key(products_df, "prd_key", silver.PRODUCT_KEY_PARTS)


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the ERP prefix from customer IDs in the raw demographics."""
    return cleanse.strip_prefix(
        read_extract(spark, data_dir, DEMOGRAPHICS), "cid", silver.ERP_CUSTOMER_PREFIX
    )


def remove_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hyphens from customer IDs in the raw locations."""
    return cleanse.remove_characters(
        read_extract(spark, data_dir, LOCATIONS), "cid", "-"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null costs with 0 in the raw product versions."""
    return cleanse.fill_missing(
        read_extract(spark, data_dir, PRODUCTS), {"prd_cost": 0}
    )


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the start and end timestamps of the raw product versions to dates."""
    return cleanse.truncate_to_date(
        read_extract(spark, data_dir, PRODUCTS), ["prd_start_dt", "prd_end_dt"]
    )


def int_columns_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer date columns of the raw sales lines, setting invalid dates to null."""
    return cleanse.int_columns_to_date(
        read_extract(spark, data_dir, SALES), silver.SALES_DATE_COLUMNS, "null"
    )


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set future birth dates to null in the raw demographics."""
    return cleanse.null_future_dates(
        read_extract(spark, data_dir, DEMOGRAPHICS), ["bdate"], RUN_TIME.date()
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair raw sales amounts so they are consistent with quantity and price."""
    return cleanse.repair_amount(
        read_extract(spark, data_dir, SALES), *silver.SALES_MEASURE_COLUMNS
    )


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a zero price to null on raw sales lines where no units were sold."""
    return cleanse.repair_price(
        read_extract(spark, data_dir, SALES), *silver.SALES_MEASURE_COLUMNS
    )


def integrate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the silver customers to all matching ERP demographics and locations."""
    lookups = [
        Lookup(_read_silver(spark, data_dir, DEMOGRAPHICS), "cid", ["bdate", "gen"]),
        Lookup(_read_silver(spark, data_dir, LOCATIONS), "cid", ["cntry"]),
    ]
    return joins.integrate_sources(
        _read_silver(spark, data_dir, CUSTOMERS), "cst_key", lookups
    )


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM and ERP gender, and the value chosen by source priority."""
    genders_df = integrate_sources(spark, data_dir).select("cst_id", "cst_gndr", "gen")
    return cleanse.prefer_source(genders_df, "gender", ["cst_gndr", "gen"])


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all silver product versions with their category attributes."""
    products_df = _read_silver(spark, data_dir, PRODUCTS)
    categories_df = _read_silver(spark, data_dir, CATEGORIES)
    return joins.enrich(
        products_df, categories_df, ("cat_id", "id"), ["cat", "subcat", "maintenance"]
    )


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the product number and customer ID in the silver sales with surrogate keys."""
    lookups = gold.build_dimension_lookups(
        *gold.build_dimensions(
            build_silver_from_extracts(spark, data_dir), gold.SURROGATE_KEYS
        )
    )
    return joins.resolve_keys(_read_silver(spark, data_dir, SALES), lookups)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver product versions whose category code has no match in the category table."""
    category_lookup = Lookup(_read_silver(spark, data_dir, CATEGORIES), "id", [])
    return joins.find_orphans(
        _read_silver(spark, data_dir, PRODUCTS), {"cat_id": category_lookup}
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer IDs in the silver locations, which cause fan-out in the customer join."""
    return relational.find_duplicate_keys(
        _read_silver(spark, data_dir, LOCATIONS), ["cid"]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw customer records for each combination of marital status and gender code."""
    return relational.value_counts(
        read_extract(spark, data_dir, CUSTOMERS), ["cst_marital_status", "cst_gndr"]
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the silver locations by country and customer ID."""
    return relational.sort_rows(
        _read_silver(spark, data_dir, LOCATIONS), ["cntry", "cid"]
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer, before cleaning."""
    return silver.get_latest_customer_records(read_extract(spark, data_dir, CUSTOMERS))


def derive_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each raw product version's end date to the day before the next version starts."""
    products_df = read_extract(spark, data_dir, PRODUCTS)
    product_key = normalize_key("prd_key")
    return versions.derive_validity(
        products_df,
        [product_key],
        "prd_start_dt",
        "prd_end_dt",
        silver.VERSION_TIEBREAK,
    )


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the raw sales lines, which have no natural key, ordering by all columns."""
    return ordering.assign_surrogate_key(
        read_extract(spark, data_dir, SALES), "line_key", BRONZE_SCHEMAS[SALES].names
    )

"""Silver layer: cleaning rules for the six raw tables and the load that writes the results.

Each ``clean_*`` function replaces columns in place and passes any other columns through.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_key
from starlayer.operators import cleanse
from starlayer.operators.cleanse import KeyPart, OnInvalid
from starlayer.operators.conform import conform_to_schema, with_load_timestamp
from starlayer.operators.relational import drop_null_keys
from starlayer.operators.versions import derive_validity, latest_per_key
from starlayer.plans.loading import WriteAttempt, LoadReport, run_load
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from starlayer.sources.extracts import Layer

# Mappings between source system codes and report labels. Spelling and case match what the reports expect.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"M": "MOUNTAIN", "R": "ROAD", "S": "Other Sales", "T": "Touring"}
ERP_GENDERS = {"Female": ["F", "Female"], "Male": ["M", "Male"]}
COUNTRIES = {"GERMANY": ["DE"], "united states": ["US", "USA"]}

# Key formats used by the source systems.
ERP_CUSTOMER_PREFIX = "NAS"
PRODUCT_KEY_PARTS = {
    "cat_id": KeyPart(start=1, length=5, separator="_"),
    "prd_key": KeyPart(start=7),
}

# Raw columns that break ties between records with the same date, so results do not depend on row order.
CUSTOMER_TIEBREAK = [
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
]
VERSION_TIEBREAK = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]

CUSTOMER_NAME_COLUMNS = ["cst_firstname", "cst_lastname"]
SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
SALES_MEASURE_COLUMNS = ["sls_sales", "sls_quantity", "sls_price"]


def with_raw_row(raw: DataFrame) -> DataFrame:
    """Add a ``raw`` struct column holding the original row, for comparison after cleaning."""
    return raw.withColumn("raw", F.struct(*raw.columns))


def is_amount_repaired() -> Column:
    """Return a condition that is true if cleaning changed the sales amount. Requires the ``raw`` struct column."""
    return ~F.equal_null("sls_sales", "raw.sls_sales")


def get_latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer ID, dropping records with a null ID."""
    return latest_per_key(
        drop_null_keys(raw, ["cst_id"]),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_TIEBREAK,
    )


def clean_customer_values(df: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return (
        df.transform(cleanse.trim_columns, CUSTOMER_NAME_COLUMNS)
        .transform(cleanse.decode_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(cleanse.decode_codes, "cst_gndr", CRM_GENDERS)
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer and clean its values."""
    return clean_customer_values(get_latest_customer_records(raw))


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean all product versions, splitting the composite key and deriving validity periods from the start dates.

    The source end dates are unreliable and are overwritten. The added ``product`` column groups the versions
    of a product: those that share the full raw key, including the category code.
    """
    return (
        raw.withColumn("product", normalize_key("prd_key"))
        .transform(
            derive_validity, ["product"], "prd_start_dt", "prd_end_dt", VERSION_TIEBREAK
        )
        .transform(cleanse.split_composite_key, "prd_key", PRODUCT_KEY_PARTS)
        .transform(cleanse.fill_missing, {"prd_cost": 0})
        .transform(cleanse.decode_codes, "prd_line", PRODUCT_LINES)
        .transform(cleanse.truncate_to_date, ["prd_start_dt"])
    )


def clean_sales(raw: DataFrame, on_invalid: OnInvalid = "null") -> DataFrame:
    """Parse the integer dates and repair amounts and prices. Requires no shuffle and supports streaming input."""
    return (
        raw.transform(cleanse.int_columns_to_date, SALES_DATE_COLUMNS, on_invalid)
        .transform(cleanse.repair_amount, *SALES_MEASURE_COLUMNS)
        .transform(cleanse.repair_price, *SALES_MEASURE_COLUMNS)
    )


def clean_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Align ERP IDs with CRM customer numbers, set future birth dates to null and standardize gender values."""
    return (
        raw.transform(cleanse.strip_prefix, "cid", ERP_CUSTOMER_PREFIX)
        .transform(cleanse.null_future_dates, ["bdate"], today)
        .transform(cleanse.unify_synonyms, "gen", ERP_GENDERS)
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Align ERP IDs with CRM customer numbers and map country codes to names."""
    return cleanse.standardize_values(
        cleanse.remove_characters(raw, "cid", "-"), "cntry", COUNTRIES
    )


def clean_table(
    name: str, raw: DataFrame, run_time: datetime, on_invalid: OnInvalid = "null"
) -> DataFrame:
    """Apply the named table's cleaning rules, adding the load timestamp and the ``raw`` struct column."""
    rules = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: lambda df: clean_sales(df, on_invalid),
        DEMOGRAPHICS: lambda df: clean_demographics(df, run_time.date()),
        LOCATIONS: clean_locations,
        CATEGORIES: lambda df: df,
    }
    return with_load_timestamp(rules[name](with_raw_row(raw)), run_time)


def build_silver_layer(bronze: Layer, run_time: datetime) -> Layer:
    """Return a silver layer whose tables are computed from bronze on every read."""
    return lambda name: clean_table(name, bronze(name), run_time).select(
        *SILVER_SCHEMAS[name].names
    )


def load_silver(
    warehouse: Warehouse,
    run_time: datetime,
    bronze: Layer | None = None,
    on_invalid: OnInvalid = "null",
    restart: bool = False,
) -> LoadReport:
    """Overwrite the silver tables with cleaned rows from ``bronze``, which defaults to the warehouse's bronze tables.

    With ``on_invalid="error"``, an invalid sales date fails the load instead of being set to null.
    """
    read_raw = bronze or warehouse.read_bronze

    def write_table(name: str) -> WriteAttempt:
        raw = conform_to_schema(read_raw(name), BRONZE_SCHEMAS[name], max_length=None)
        staged = warehouse.silver(name).draft(
            clean_table(name, raw, run_time, on_invalid)
        )
        return WriteAttempt(
            [staged], rows_read=raw.count(), rows_written=staged.count()
        )

    return run_load(warehouse, "silver", list(SILVER_SCHEMAS), write_table, restart)

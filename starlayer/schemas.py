"""Table names and schemas for the source feeds and the silver tables derived from them."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
CRM_DELTAS = {CUSTOMERS: CUSTOMER_DELTA, PRODUCTS: PRODUCT_DELTA, SALES: SALES_DELTA}
ERP_DELTAS = {DEMOGRAPHICS: "erp_cust_delta", LOCATIONS: "erp_loc_delta"}
DELTAS = CRM_DELTAS | ERP_DELTAS

FEED_LINES = "feed_lines"

MAX_TEXT_LENGTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Tables are listed in load order, and columns in CSV field order.
BRONZE_SCHEMAS = {
    CUSTOMERS: columns(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Silver table schemas without the load timestamp, in load order.
CLEANED_SCHEMAS = {
    CUSTOMERS: BRONZE_SCHEMAS[CUSTOMERS],
    PRODUCTS: columns(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: BRONZE_SCHEMAS[DEMOGRAPHICS],
    LOCATIONS: BRONZE_SCHEMAS[LOCATIONS],
    CATEGORIES: BRONZE_SCHEMAS[CATEGORIES],
}

SILVER_SCHEMAS = {
    name: StructType([*schema, StructField(LOAD_TIMESTAMP_COLUMN, TIMESTAMP)])
    for name, schema in CLEANED_SCHEMAS.items()
}

# The customer dimension without its surrogate key.
INTEGRATED_CUSTOMERS_SCHEMA = columns(
    customer_id=BIGINT,
    customer_number=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    country=TEXT,
    marital_status=TEXT,
    gender=TEXT,
    birthdate=DATE,
    create_date=DATE,
)

FACT_SALES_SCHEMA = columns(
    order_number=TEXT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date=DATE,
    shipping_date=DATE,
    due_date=DATE,
    sales_amount=BIGINT,
    quantity=INT,
    price=INT,
)

# Schemas of all tables that a Parquet extract directory may contain.
EXTRACT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    **{delta: BRONZE_SCHEMAS[name] for name, delta in DELTAS.items()},
    FEED_LINES: columns(file_name=TEXT, line_no=BIGINT, feed=TEXT, line_text=TEXT),
}

"""Named queries that run the loads, merges and layer builds over a directory of Parquet extracts.

Each query that writes tables uses its own scratch warehouse.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators import cleanse
from starlayer.operators.conform import load_timestamp, find_overlong_values
from starlayer.operators.relational import union_with_label, project_rename
from starlayer.plans import (
    bronze,
    customer_keys,
    gold,
    history,
    merges,
    purge,
    silver,
    snapshots,
    star_update,
    views,
)
from starlayer.plans.from_extracts import (
    build_silver_from_extracts,
    create_loaded_warehouse,
    read_deltas,
    read_order_lines,
    restore_feed_files,
    star,
)
from starlayer.plans.loading import LoadReport
from starlayer.plans.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    trial_warehouse,
)
from starlayer.plans.warehouse_build import build_warehouse
from starlayer.quality.suites import raise_on_check_errors
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CLEANED_SCHEMAS,
    CUSTOMER_DELTA,
    CUSTOMERS,
    DEMOGRAPHICS,
    ERP_DELTAS,
    FEED_LINES,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from starlayer.session import run_concurrently, create_small_dataframe
from starlayer.sources.extracts import (
    RUN_TIME,
    Layer,
    read_layer_with_file_schemas,
    read_extract_layer,
    read_extract,
)
from starlayer.sources.lines import rejected_lines
from starlayer.sources.scratch import materialize

# The delta extracts are taken one week after the full extracts.
DELTA_RUN_TIME = RUN_TIME + timedelta(days=7)
# Customers with no activity for three years are considered inactive.
INACTIVITY_CUTOFF = date(2022, 1, 1)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six CSV feeds into typed bronze tables and return a per-table load report."""
    report = bronze.load_bronze(
        create_scratch_warehouse(spark), restore_feed_files(spark, data_dir)
    )
    return report.to_frame(spark).selectExpr(
        "step",
        "table_name",
        "status",
        "rows_written AS rows_loaded",
        "rows_rejected",
        "seconds",
    )


def load_bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds with a limit of five rejected lines per file, then restart with the default limit of ten."""
    warehouse = create_scratch_warehouse(spark)
    feed_files = restore_feed_files(spark, data_dir)
    return _summarize_two_loads(
        warehouse.read_bronze,
        lambda: bronze.load_bronze(warehouse, feed_files, max_errors=5),
        lambda: bronze.load_bronze(warehouse, feed_files, restart=True),
    )


def _summarize_two_loads(
    read_table: Layer,
    first_load: Callable[[], LoadReport],
    second_load: Callable[[], LoadReport],
) -> DataFrame:
    """Run two loads in sequence and return each table's status and row count after each load."""
    rows = []
    for run_no, load in enumerate((first_load, second_load), 1):
        report = load()
        labeled_df = union_with_label(
            "name",
            {o.table_name: read_table(o.table_name).select() for o in report.outcomes},
        )
        row_counts = dict(labeled_df.groupBy("name").count().collect())
        rows += [
            (run_no, o.table_name, o.status, row_counts.get(o.table_name, 0), o.error)
            for o in report.outcomes
        ]
    schema = (
        "run_no int, table_name string, status string, table_rows bigint, error string"
    )
    return create_small_dataframe(labeled_df.sparkSession, rows, schema)


def _load_bronze_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    bronze.load_bronze(
        warehouse, restore_feed_files(spark, data_dir, [feed]), max_errors=None
    ).raise_error()
    return warehouse.read_bronze(feed)


def bronze_sales_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze sales table from its CSV files, with no limit on rejected lines."""
    return _load_bronze_feed(spark, data_dir, SALES)


def bronze_customers_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze customer table from its CSV files, preserving whitespace, quotes and Unicode."""
    return _load_bronze_feed(spark, data_dir, CUSTOMERS)


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line that cannot be loaded, with its location and rejection reason."""
    return rejected_lines(read_extract(spark, data_dir, FEED_LINES), BRONZE_SCHEMAS)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six extracts with their declared schemas and return the values that exceed their column width."""
    warehouse = create_scratch_warehouse(spark)
    bronze.load_bronze_from_tables(
        warehouse, read_layer_with_file_schemas(spark, data_dir)
    ).raise_error()
    quarantined_dfs = {
        name: warehouse.rejected_rows(name, bronze.TOO_WIDE).read()
        for name in BRONZE_SCHEMAS
    }
    return union_with_label(
        "table_name",
        {name: find_overlong_values(df) for name, df in quarantined_dfs.items()},
    )


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the six raw tables, write them to silver and return a per-table load report."""
    report = silver.load_silver(
        create_scratch_warehouse(spark), RUN_TIME, read_extract_layer(spark, data_dir)
    )
    return report.to_frame(spark).select(
        "step", "table_name", "status", "rows_read", "rows_written", "seconds"
    )


def load_silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a silver load that fails on invalid sales dates, then restart it with those dates set to null."""
    warehouse = create_scratch_warehouse(spark)
    raw_layer = read_extract_layer(spark, data_dir)
    return _summarize_two_loads(
        warehouse.read_silver,
        lambda: silver.load_silver(warehouse, RUN_TIME, raw_layer, on_invalid="error"),
        lambda: silver.load_silver(warehouse, RUN_TIME, raw_layer, restart=True),
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer, with trimmed names and decoded marital status and gender."""
    return build_silver_from_extracts(spark, data_dir)(CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with split keys, filled costs, decoded product lines and rebuilt validity periods."""
    return build_silver_from_extracts(spark, data_dir)(PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with parsed dates and amounts consistent with quantity and price."""
    return build_silver_from_extracts(spark, data_dir)(SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP birth dates and genders, keyed by CRM customer number."""
    return build_silver_from_extracts(spark, data_dir)(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP countries, keyed by CRM customer number."""
    return build_silver_from_extracts(spark, data_dir)(LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the categories unchanged into their silver table and read them back."""
    return create_loaded_warehouse(spark, data_dir, [CATEGORIES]).read_silver(
        CATEGORIES
    )


def sales_derived_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully repaired sales measures, with prices made positive and missing prices derived from the amount."""
    sales_df = read_extract(spark, data_dir, SALES).drop(*silver.SALES_DATE_COLUMNS)
    return cleanse.repair_price(sales_df, *silver.SALES_MEASURE_COLUMNS, derive=True)


def order_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, with missing or invalid order dates backfilled from other lines of the same order."""
    return history.backfill_order_dates(silver_sales(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer, with validity periods."""
    return history.build_customer_history(read_extract(spark, data_dir, CUSTOMERS))


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the product version valid on its order date and the margin at that version's cost."""
    return history.sales_at_product_version(
        silver_sales(spark, data_dir), silver_products(spark, data_dir)
    )


def sales_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's marital status and gender as of the order date."""
    return history.join_customer_as_of_order(
        read_order_lines(spark, data_dir), customer_history(spark, data_dir)
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from CRM customers, ERP demographics and ERP locations."""
    return gold.dim_customers(build_silver_from_extracts(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from current products and their categories."""
    return gold.dim_products(build_silver_from_extracts(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: cleaned order lines with product and customer surrogate keys."""
    return star(spark, data_dir, gold.SURROGATE_KEYS).fact_sales


def fact_sales_one_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table without join fan-out from duplicate dimension rows, flagging ambiguous lines."""
    silver_layer = build_silver_from_extracts(spark, data_dir)
    return gold.build_fact_without_fanout(
        silver_layer(SALES), *gold.build_dimensions(silver_layer, gold.SURROGATE_KEYS)
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold views over empty silver tables and count their rows before and after a silver load."""
    with trial_warehouse(spark) as warehouse:
        views.publish_gold(warehouse)
        empty_counts_df = materialize(_count_view_rows(warehouse))
        silver.load_silver(
            warehouse, RUN_TIME, read_extract_layer(spark, data_dir)
        ).raise_error()
        return union_with_label(
            "stage",
            {
                "empty": empty_counts_df,
                "loaded": materialize(_count_view_rows(warehouse)),
            },
        )


def _count_view_rows(warehouse: Warehouse) -> DataFrame:
    def count_rows_and_keys(view: DataFrame) -> DataFrame:
        distinct_key_counts = [
            (
                F.count_distinct(key)
                if key in view.columns
                else F.lit(None).cast("long")
            ).alias(f"{key}s")
            for key in ("customer_key", "product_key")
        ]
        return view.agg(F.count("*").alias("row_count"), *distinct_key_counts)

    published_views = vars(views.read_published_star(warehouse))
    return union_with_label(
        "view_name",
        {name: count_rows_and_keys(view) for name, view in published_views.items()},
    )


def files_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the full warehouse from CSV files, and return the sales with their dimension attributes."""
    with trial_warehouse(spark) as warehouse:
        report = build_warehouse(
            warehouse, restore_feed_files(spark, data_dir), RUN_TIME
        )
    # If a feed is rejected, the silver tables stay empty, as does the star schema built from them.
    star_schema = report.star or gold.build_star_schema(warehouse.read_silver)
    return star_schema.flat_sales(
        ["customer_id", "country", "product_number", "category"]
    )


def store_star_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema snapshot with the fact table partitioned by order year, and return its yearly totals."""
    warehouse = create_scratch_warehouse(spark)
    snapshots.store_star(warehouse, star(spark, data_dir))
    return snapshots.compute_yearly_totals(snapshots.read_latest_star(warehouse))


def merge_customer_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer delta and return the silver customers, each labeled with its merge action."""
    warehouse = create_loaded_warehouse(spark, data_dir, [CUSTOMERS])
    before_df = warehouse.read_silver(CUSTOMERS)
    merges.merge_customers(
        warehouse, read_extract(spark, data_dir, CUSTOMER_DELTA), DELTA_RUN_TIME
    )
    return merges.classify_customer_changes(before_df, warehouse.read_silver(CUSTOMERS))


def merge_product_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, backdated and corrected product versions, and return the stored product history."""
    warehouse = create_loaded_warehouse(spark, data_dir, [PRODUCTS])
    merges.merge_products(
        warehouse, read_extract(spark, data_dir, PRODUCT_DELTA), DELTA_RUN_TIME
    )
    return warehouse.read_silver(PRODUCTS).drop(LOAD_TIMESTAMP_COLUMN)


def merge_sales_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late-arriving and corrected orders, and return the stored silver sales."""
    warehouse = create_loaded_warehouse(spark, data_dir, [SALES])
    merges.merge_sales(
        warehouse, read_extract(spark, data_dir, SALES_DELTA), DELTA_RUN_TIME
    )
    is_from_delta = F.col(LOAD_TIMESTAMP_COLUMN) == load_timestamp(DELTA_RUN_TIME)
    return warehouse.read_silver(SALES).select(
        *CLEANED_SCHEMAS[SALES].names, is_from_delta.alias("from_delta")
    )


def merge_erp_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the demographics and location deltas into silver, and report which customers changed."""
    warehouse = create_loaded_warehouse(spark, data_dir, [CUSTOMERS, *ERP_DELTAS])
    return merges.merge_erp_deltas(
        warehouse, read_deltas(spark, data_dir, ERP_DELTAS), RUN_TIME
    )


def deltas_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five deltas to a stored star schema, and return its sales with their dimension attributes."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    snapshots.store_star(warehouse, gold.build_star_schema(warehouse.read_silver))
    raise_on_check_errors(
        star_update.apply_deltas(warehouse, read_deltas(spark, data_dir), RUN_TIME)
    )
    customer_columns = [
        "customer_id",
        "country",
        "marital_status",
        "gender",
        "birthdate",
    ]
    product_columns = ["product_number", "category", "product_cost"]
    return (
        snapshots.read_latest_star(warehouse)
        .flat_sales([*customer_columns, *product_columns])
        .drop("order_year")
    )


def purge_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge long-inactive customers from a loaded warehouse, and return each layer's row counts before and after."""
    with trial_warehouse(spark) as warehouse:
        raw_layer = read_extract_layer(spark, data_dir)
        run_concurrently(
            spark,
            [
                partial(warehouse.bronze(name).replace, raw_layer(name))
                for name in BRONZE_SCHEMAS
            ],
        )
        silver.load_silver(warehouse, RUN_TIME).raise_error()
        views.publish_gold(warehouse)
        before_df = materialize(purge.count_personal_data_rows(warehouse))
        purge.purge_customers(warehouse, INACTIVITY_CUTOFF)
        after_df = materialize(purge.count_personal_data_rows(warehouse))
    count_exprs = [
        f"{stage}.{metric} AS {metric}_{stage}"
        for metric in ("rows", "identified")
        for stage in ("before", "after")
    ]
    join_keys = ["layer", "table_name"]
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), join_keys)
        .selectExpr(*join_keys, *count_exprs)
    )


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable customer surrogate key map after loading the full extract and the delta."""
    warehouse = create_scratch_warehouse(spark)
    for load_no, extract_name in enumerate((CUSTOMERS, CUSTOMER_DELTA), 1):
        customer_keys.extend_key_map(
            warehouse, read_extract(spark, data_dir, extract_name), load_no
        )
    return customer_keys.get_key_map_table(warehouse).read()


def relink_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sales whose customer was missing from the first load, with keys backfilled from the delta."""
    warehouse = create_scratch_warehouse(spark)
    customer_keys.extend_key_map(
        warehouse, read_extract(spark, data_dir, CUSTOMERS), load_no=1
    )
    customer_keys.write_keyed_sales(warehouse, silver_sales(spark, data_dir))
    customer_keys.extend_key_map(
        warehouse, read_extract(spark, data_dir, CUSTOMER_DELTA), load_no=2
    )
    customer_keys.backfill_customer_keys(warehouse)
    late_customer_sales_df = (
        customer_keys.keyed_sales(warehouse)
        .read()
        .filter("sls_cust_id IS NOT NULL AND NOT load_no <=> 1")
    )
    column_mapping = {
        "sls_ord_num": "order_number",
        "sls_prd_key": "product_number",
        "sls_cust_id": "customer_id",
        "sls_order_dt": "order_date",
        "sls_sales": "sales_amount",
        "customer_key": "customer_key",
    }
    return project_rename(late_customer_sales_df, column_mapping)


def dim_products_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension changes that merging the product delta would cause, including shifted surrogate keys."""
    raw_layer = read_extract_layer(spark, data_dir)
    merged_tables = {
        PRODUCTS: merges.upsert_product_versions(
            raw_layer(PRODUCTS), raw_layer(PRODUCT_DELTA)
        ),
        CATEGORIES: raw_layer(CATEGORIES),
    }
    build_tasks = [
        lambda: gold.dim_products(silver.build_silver_layer(raw_layer, RUN_TIME)),
        lambda: gold.dim_products(
            silver.build_silver_layer(merged_tables.get, DELTA_RUN_TIME)
        ),
    ]
    return history.diff_product_dimensions(*run_concurrently(spark, build_tasks))

"""Named queries that run the data quality checks, audits and profiles on a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.relational import union_with_label
from starlayer.plans.from_extracts import (
    build_silver_from_extracts,
    clean_filtered_rows,
    read_order_lines,
    star,
)
from starlayer.plans.gold import (
    SURROGATE_KEYS,
    build_dimensions,
    dim_customers,
    dim_products,
)
from starlayer.plans.queries import silver_sales
from starlayer.plans.warehouse import create_scratch_warehouse
from starlayer.quality import audits, checks, gate, profiling, suites, volumes
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.session import create_small_dataframe
from starlayer.sources.extracts import RUN_TIME, read_extract_layer, read_extract


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen silver checks and value profiles, and report which checks pass."""
    suite = suites.build_preload_silver_checks(
        read_extract_layer(spark, data_dir), RUN_TIME
    )
    results = suites.raise_on_check_errors(
        suites.run_checks(create_scratch_warehouse(spark), suite)
    )
    return suites.results_to_dataframe(spark, results).select(
        "check_no", "result_rows", "passed"
    )


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three star schema checks and report the checked and failing row counts for each."""
    results = suites.check_built_star(
        create_scratch_warehouse(spark), star(spark, data_dir)
    )
    rows = [
        (result.check_name, checked_rows, result.result_rows, result.passed)
        for result, checked_rows in results
    ]
    return create_small_dataframe(
        spark,
        rows,
        "check_name string, checked_rows bigint, result_rows bigint, passed boolean",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema with invalid rows quarantined, and return each sales line with its outcome."""
    warehouse = create_scratch_warehouse(spark)
    gate.validate_and_publish(warehouse, RUN_TIME, read_extract_layer(spark, data_dir))
    tables = gate.read_gated_tables(warehouse)
    published_df = tables["fact_sales"].withColumn("outcome", F.lit(gate.PUBLISHED))
    return published_df.union(tables["held_sales"].select(*published_df.columns))


def check_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null customer IDs, before and after cleansing."""
    layers = {
        "bronze": read_extract_layer(spark, data_dir),
        "silver": build_silver_from_extracts(spark, data_dir),
    }
    invalid_ids_by_layer = {
        name: checks.find_duplicate_or_null_ids(layer(CUSTOMERS), "cst_id")
        for name, layer in layers.items()
    }
    return union_with_label("layer", invalid_ids_by_layer)


def check_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null product version IDs in silver."""
    return checks.find_duplicate_or_null_ids(
        build_silver_from_extracts(spark, data_dir)(PRODUCTS), "prd_id"
    )


def check_stray_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer numbers, product names and category values that still have a leading space in silver."""
    return checks.find_untrimmed_values(build_silver_from_extracts(spark, data_dir))


def check_customer_key_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customer numbers with a leading space."""
    return checks.find_untrimmed_silver_rows(
        build_silver_from_extracts(spark, data_dir), CUSTOMERS
    ).select("cst_key")


def check_product_name_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver product names with a leading space."""
    return checks.find_untrimmed_silver_rows(
        build_silver_from_extracts(spark, data_dir), PRODUCTS
    ).select("prd_nm")


def check_category_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full category rows with a leading space in ``cat``, ``subcat`` or ``maintenance``."""
    return checks.find_untrimmed_silver_rows(
        build_silver_from_extracts(spark, data_dir), CATEGORIES
    )


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product versions whose cost is negative or null after cleansing."""
    return checks.find_invalid_product_costs(
        clean_filtered_rows(spark, data_dir, PRODUCTS, checks.is_cost_invalid())
    )


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product versions whose derived end date is before their start date."""
    return checks.find_invalid_product_periods(
        build_silver_from_extracts(spark, data_dir)(PRODUCTS)
    )


def check_raw_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw due dates outside the valid ``yyyyMMdd`` range."""
    return checks.find_out_of_range_due_dates(read_extract(spark, data_dir, SALES))


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales lines whose order date is after their ship date or due date."""
    return checks.find_misordered_sales_dates(silver_sales(spark, data_dir))


def check_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of amount, quantity and price that are still inconsistent after repair."""
    return checks.find_inconsistent_measures(silver_sales(spark, data_dir))


def check_birthdate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range birthdates that remain in silver."""
    candidates_df = clean_filtered_rows(
        spark, data_dir, DEMOGRAPHICS, checks.is_birthdate_out_of_range(RUN_TIME.date())
    )
    return checks.find_out_of_range_birthdates(candidates_df, RUN_TIME.date())


def profile_coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value counts of the five standardized silver columns for manual review."""
    return checks.profile_coded_columns(build_silver_from_extracts(spark, data_dir))


def profile_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver customers by marital status."""
    return checks.value_list(build_silver_from_extracts(spark, data_dir), CUSTOMERS)


def profile_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver product versions by product line."""
    return checks.value_list(build_silver_from_extracts(spark, data_dir), PRODUCTS)


def profile_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver ERP demographics rows by gender."""
    return checks.value_list(build_silver_from_extracts(spark, data_dir), DEMOGRAPHICS)


def profile_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver location rows by country."""
    return checks.value_list(build_silver_from_extracts(spark, data_dir), LOCATIONS)


def profile_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver categories by maintenance flag."""
    return checks.value_list(build_silver_from_extracts(spark, data_dir), CATEGORIES)


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate surrogate keys in both dimensions, and duplicate business keys that fan out fact rows."""
    return checks.find_duplicate_dimension_keys(
        *build_dimensions(build_silver_from_extracts(spark, data_dir), SURROGATE_KEYS)
    )


def check_customer_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate surrogate keys in the customer dimension. The result should be empty."""
    return checks.find_duplicate_surrogate_keys(
        dim_customers(build_silver_from_extracts(spark, data_dir), SURROGATE_KEYS)
    )


def check_product_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate surrogate keys in the product dimension. The result should be empty."""
    return checks.find_duplicate_surrogate_keys(
        dim_products(build_silver_from_extracts(spark, data_dir), SURROGATE_KEYS)
    )


def check_fact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with no matching customer or product, with all available dimension columns."""
    return checks.find_orphan_facts(star(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across bronze, silver and gold."""
    raw_sales = read_extract(spark, data_dir, SALES)
    return volumes.reconcile_layers(
        raw_sales,
        *build_dimensions(build_silver_from_extracts(spark, data_dir), wanted=())
    )


def fact_inflation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate customers and products that fan out fact rows, with the rows and amount each adds."""
    return volumes.find_fanout_keys(
        read_order_lines(spark, data_dir),
        *build_dimensions(build_silver_from_extracts(spark, data_dir), wanted=())
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales line count with its weekday baseline to detect missing or duplicate batches."""
    return volumes.detect_daily_volume_anomalies(
        read_order_lines(spark, data_dir, until=RUN_TIME.date()), RUN_TIME.date()
    )


def cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the silver load keeps, changes, fills and sets to null in each cleansed column."""
    return audits.summarize_cleansing_effects(
        read_extract_layer(spark, data_dir), RUN_TIME
    )


def dropped_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer rows dropped by cleansing, with the reason for each."""
    return audits.find_discarded_customer_records(
        read_extract(spark, data_dir, CUSTOMERS)
    )


def source_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer numbers that are missing or duplicated in any of the three customer sources."""
    return audits.find_customer_coverage_issues(
        build_silver_from_extracts(spark, data_dir)
    )


def customer_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with conflicting source values for gender, birthdate or country."""
    return audits.find_customer_conflicts(build_silver_from_extracts(spark, data_dir))


def missing_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, product and category keys missing from the master data, with affected row counts."""
    return audits.find_orphan_keys(build_silver_from_extracts(spark, data_dir))


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that list a product more than once, distinguishing exact duplicates from differing lines."""
    return audits.find_duplicate_order_products(read_extract(spark, data_dir, SALES))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines whose price is an outlier relative to their product's median price."""
    return audits.find_price_outliers(read_extract(spark, data_dir, SALES))


def sample_sales_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of raw sales lines for manual review, stratified by error type."""
    return audits.draw_audit_sample(read_extract(spark, data_dir, SALES))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every column of the six raw tables."""
    return profiling.profile_columns(
        {name: read_extract(spark, data_dir, name) for name in BRONZE_SCHEMAS}
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter customer and product keys in the sales feed, with estimated line counts."""
    return profiling.find_heavy_hitters(
        read_extract(spark, data_dir, SALES), ["sls_cust_id", "sls_prd_key"]
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join key overlap between feeds before a load."""
    return profiling.estimate_key_overlap(read_extract_layer(spark, data_dir))

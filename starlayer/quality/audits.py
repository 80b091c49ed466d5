"""Data quality audits that report what cleansing changed or dropped, and where source systems disagree."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.measures import wide
from starlayer.functions.text import UNKNOWN, normalize_if_string, normalize_key
from starlayer.operators.joins import anti_join_aggregated, join_lookup
from starlayer.operators.ordering import exact_quantiles
from starlayer.operators.relational import (
    filter_current_rows,
    drop_null_keys,
    find_duplicate_keys,
    union_with_label,
    union_all,
)
from starlayer.operators.sampling import sample_per_group
from starlayer.operators.versions import get_superseded_rows
from starlayer.plans.silver import (
    CUSTOMER_TIEBREAK,
    SALES_DATE_COLUMNS,
    is_amount_repaired,
    clean_sales,
    clean_table,
    with_raw_row,
)
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CLEANED_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.sources.extracts import Layer
from starlayer.sources.scratch import materialize

# Columns whose values the silver load may modify.
CLEANSED_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    PRODUCTS: ["prd_cost", "prd_line", "prd_end_dt"],
    SALES: [*SALES_DATE_COLUMNS, "sls_sales", "sls_price"],
    DEMOGRAPHICS: ["cid", "bdate", "gen"],
    LOCATIONS: ["cid", "cntry"],
}


def summarize_cleansing_effects(bronze: Layer, run_time: datetime) -> DataFrame:
    """Count the values that the silver rules keep, change, fill and set to null in each cleansed column."""

    def summarize_table(table_name: str, cols: Sequence[str]) -> DataFrame:
        cleaned_df = clean_table(table_name, bronze(table_name), run_time)
        counts_df = cleaned_df.agg(
            F.array(*[_build_effect_counts(table_name, col) for col in cols]).alias(
                "counts"
            )
        )
        return counts_df.select(F.inline("counts"))

    return union_with_label(
        "table_name",
        {name: summarize_table(name, cols) for name, cols in CLEANSED_COLUMNS.items()},
    )


def _build_effect_counts(table_name: str, column: str) -> Column:
    data_type = CLEANED_SCHEMAS[table_name][column].dataType.simpleString()
    # An integer date is either parsed to the same date or set to null, so it never counts as changed.
    changed_predicate = (
        "false"
        if column in SALES_DATE_COLUMNS
        else f"CAST(raw.{column} AS {data_type}) != {column}"
    )
    changed_sql = f"count_if({changed_predicate})"
    filled_sql = f"count_if(raw.{column} IS NULL AND {column} IS NOT NULL)"
    nulled_sql = f"count_if(raw.{column} IS NOT NULL AND {column} IS NULL)"
    return F.expr(f"""(
        '{column}' AS column_name, count(*) - {changed_sql} - {filled_sql} - {nulled_sql} AS kept,
        {changed_sql} AS changed, {filled_sql} AS filled, {nulled_sql} AS nulled)""")


def find_discarded_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Return the raw records dropped by cleansing, with the reason and the retained record's create date."""
    non_null_id_df = drop_null_keys(raw_customers, ["cst_id"])
    superseded_df = get_superseded_rows(
        non_null_id_df, ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK
    )
    latest_dates_df = non_null_id_df.groupBy("cst_id").agg(
        F.max("cst_create_date").alias("kept_create_date")
    )
    discarded_df = join_lookup(superseded_df, latest_dates_df, ["cst_id"]).unionByName(
        raw_customers.filter(F.isnull("cst_id")), allowMissingColumns=True
    )
    reason = (
        F.when(F.isnull("cst_id"), "null_id")
        .when(F.equal_null("cst_create_date", "kept_create_date"), "tied")
        .otherwise("older")
    )
    return discarded_df.select(
        *raw_customers.columns, reason.alias("reason"), "kept_create_date"
    )


def find_customer_coverage_issues(silver: Layer) -> DataFrame:
    """Return the customer numbers that do not appear exactly once in each of the three customer sources."""
    sources = {
        "crm_rows": silver(CUSTOMERS).select(F.col("cst_key").alias("cid")),
        "demographic_rows": silver(DEMOGRAPHICS).select("cid"),
        "location_rows": silver(LOCATIONS).select("cid"),
    }
    source_keys_df = drop_null_keys(union_with_label("source", sources), ["cid"])
    counts_df = source_keys_df.groupBy(
        normalize_key("cid").alias("customer_number")
    ).agg(*[F.count_if(F.col("source") == source).alias(source) for source in sources])
    return counts_df.filter((F.least(*sources) != 1) | (F.greatest(*sources) != 1))


def find_customer_conflicts(silver: Layer) -> DataFrame:
    """Return each customer and attribute (gender, birthdate, country) with conflicting source values.

    ERP values are aggregated by customer number before the join to customers, so a number shared by many
    customers and many ERP rows does not cause a many-to-many join explosion.
    """
    demographics = silver(DEMOGRAPHICS).selectExpr(
        "cid", "gen AS gender", "string(bdate) AS birthdate"
    )
    locations = silver(LOCATIONS).selectExpr("cid", "upper(cntry) AS country")
    erp_values_df = union_all(
        df.unpivot("cid", None, "attribute", "value")
        for df in (demographics, locations)
    )
    known_values_df = erp_values_df.filter(F.upper("value") != UNKNOWN.upper())
    distinct_values_df = known_values_df.select(
        normalize_key("cid").alias("number"), "attribute", "value"
    ).distinct()
    erp_summary_df = distinct_values_df.groupBy("number", "attribute").agg(
        F.count("*").alias("values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    customers = silver(CUSTOMERS).select(
        "cst_id", normalize_key("cst_key").alias("number"), "cst_gndr"
    )

    crm_gender = F.when(
        (F.col("attribute") == "gender") & (F.col("cst_gndr") != UNKNOWN),
        F.col("cst_gndr"),
    )
    # Silver has only two known gender values, so the min and max cover every ERP value.
    is_crm_only_value = F.coalesce(
        ~crm_gender.isin(F.col("low"), F.col("high")), F.lit(False)
    )
    conflicts_df = join_lookup(customers, erp_summary_df, ["number"], "inner").select(
        F.col("cst_id").alias("customer_id"),
        "attribute",
        (F.col("values") + is_crm_only_value.cast("int")).alias("value_count"),
        F.least("low", crm_gender).alias("min_value"),
        F.greatest("high", crm_gender).alias("max_value"),
    )
    return conflicts_df.filter("value_count > 1")


def find_orphan_keys(silver: Layer) -> DataFrame:
    """Return the customer, product and category foreign keys that have no match in the master data."""
    sales = silver(SALES)
    products = filter_current_rows(silver(PRODUCTS), "prd_end_dt")

    def find_unmatched_keys(
        child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
    ) -> DataFrame:
        grouped = child_df.groupBy(
            normalize_if_string(child_df, foreign_key).alias("missing_key")
        )
        parent_keys_df = parent_df.select(
            normalize_if_string(parent_df, parent_key).alias("missing_key")
        )
        unmatched_df = anti_join_aggregated(
            grouped.agg(F.count("*").alias("referring_rows")), parent_keys_df
        )
        return unmatched_df.withColumn(
            "missing_key", F.col("missing_key").cast("string")
        )

    orphans_by_entity = {
        "customer": find_unmatched_keys(
            sales, "sls_cust_id", silver(CUSTOMERS), "cst_id"
        ),
        "product": find_unmatched_keys(sales, "sls_prd_key", products, "prd_key"),
        "category": find_unmatched_keys(products, "cat_id", silver(CATEGORIES), "id"),
    }
    return union_with_label("kind", orphans_by_entity)


def find_duplicate_order_products(raw_sales: DataFrame) -> DataFrame:
    """Return the products listed more than once in an order, with total and distinct line counts.

    Duplicates are rare, so only key hashes are shuffled at first. Full rows are shuffled only for duplicate hashes.
    """
    keys = [
        F.col("sls_ord_num").alias("order_number"),
        normalize_key("sls_prd_key").alias("product_number"),
    ]
    hashed_df = drop_null_keys(raw_sales, ["sls_ord_num", "sls_prd_key"]).withColumn(
        "key_hash", F.xxhash64(*keys)
    )
    duplicate_hashes_df = materialize(
        find_duplicate_keys(hashed_df, ["key_hash"]).select("key_hash")
    )
    distinct_rows_df = (
        join_lookup(hashed_df, duplicate_hashes_df, ["key_hash"], "left_semi")
        .groupBy(*raw_sales.columns)
        .count()
    )
    counts_df = distinct_rows_df.groupBy(*keys).agg(
        F.sum("count").alias("duplicate_count"), F.count("*").alias("distinct_rows")
    )
    return counts_df.filter("duplicate_count > 1")


def find_price_outliers(
    raw_sales: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return the sales lines priced more than ``factor`` times above or below their product's exact lower median.

    The amount consistency check misses these, because a mistyped price usually has a matching amount.
    """
    priced_df = raw_sales.filter(
        (F.col("sls_price") > 0) & F.isnotnull("sls_prd_key")
    ).select(
        "sls_ord_num",
        normalize_key("sls_prd_key").alias("product_number"),
        "sls_cust_id",
        "sls_price",
    )
    medians_df = exact_quantiles(
        priced_df, ["product_number"], "sls_price", {"median_price": Fraction(1, 2)}
    )
    baseline_df = materialize(
        medians_df.filter(F.col("row_count") >= min_lines).drop("row_count")
    )
    price = wide("sls_price")
    median = wide("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return join_lookup(
        priced_df, baseline_df, ["product_number"], "inner", conditions=[is_outlier]
    )


def draw_audit_sample(
    raw_sales: DataFrame, rows_per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of raw sales lines, stratified into bad date, repaired amount and other."""
    stratum = (
        F.when(
            F.greatest(*[F.isnull(date_col) for date_col in SALES_DATE_COLUMNS]),
            "bad_date",
        )
        .when(is_amount_repaired(), "repaired_amount")
        .otherwise("other")
    )
    stratified_df = clean_sales(with_raw_row(raw_sales)).select(
        stratum.alias("stratum"), "raw.*"
    )
    sample_df = sample_per_group(
        stratified_df, "stratum", rows_per_stratum, seed, size="stratum_rows"
    )
    return sample_df.select("stratum", "stratum_rows", *BRONZE_SCHEMAS[SALES].names)

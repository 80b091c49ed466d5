"""Post-load data quality checks. Each check returns the failing rows, so an empty result is a pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions import ColumnOrName, as_column
from starlayer.functions.measures import total, wide
from starlayer.functions.text import has_stray_space
from starlayer.operators.joins import Lookup, find_orphans, join_lookup
from starlayer.operators.relational import (
    value_counts,
    find_duplicate_keys,
    union_with_label,
    filter_any,
    sort_rows,
    filter_without_pushdown,
)
from starlayer.plans.gold import SURROGATE_KEYS, BuiltStarSchema, StarSchema
from starlayer.plans.silver import SALES_MEASURE_COLUMNS, clean_sales
from starlayer.schemas import (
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

# Inclusive bounds for valid dates.
EARLIEST_BIRTHDATE = date(1924, 1, 1)
EARLIEST_DUE_DATE = 19000101
LATEST_DUE_DATE = 20500101

# Error flags for a sales line, most severe first.
SALES_ERROR_FLAGS = ["bad_due_date", "bad_date_order", "bad_measures"]

# Per silver table: the row ID column and the string columns that cleansing does not trim.
UNTRIMMED_COLUMNS = {
    CUSTOMERS: ("cst_id", ["cst_key"]),
    PRODUCTS: ("prd_id", ["prd_nm"]),
    CATEGORIES: ("id", ["cat", "subcat", "maintenance"]),
}

# Per silver table: the categorical column to profile for manual review.
CODED_COLUMNS = {
    CUSTOMERS: "cst_marital_status",
    PRODUCTS: "prd_line",
    DEMOGRAPHICS: "gen",
    LOCATIONS: "cntry",
    CATEGORIES: "maintenance",
}


def is_due_date_out_of_range(raw_due_date: ColumnOrName) -> Column:
    """Return whether a raw ``yyyyMMdd`` integer is out of range, including 0 and any value without eight digits."""
    return ~as_column(raw_due_date).between(EARLIEST_DUE_DATE, LATEST_DUE_DATE)


def has_invalid_date_order() -> Column:
    """Return whether a cleaned sales line's order date is after its ship date or due date."""
    return F.col("sls_order_dt") > F.least("sls_ship_dt", "sls_due_dt")


def has_inconsistent_measures() -> Column:
    """Return whether a cleaned sales line has a null or non-positive measure, or ``amount != quantity * price``."""
    amount, quantity, price = map(wide, SALES_MEASURE_COLUMNS)
    return ~F.coalesce(
        (quantity > 0) & (price > 0) & (amount == quantity * price), F.lit(False)
    )


def is_cost_invalid() -> Column:
    """Return whether a product's cost is negative or null."""
    return (F.col("prd_cost") < 0) | F.isnull("prd_cost")


def is_birthdate_out_of_range(today: date) -> Column:
    """Return whether a birthdate is before ``EARLIEST_BIRTHDATE`` or after ``today``."""
    return ~F.col("bdate").between(EARLIEST_BIRTHDATE, today)


def flag_sales_errors(raw_sales: DataFrame) -> DataFrame:
    """Clean the sales lines, adding ``raw_due_dt`` and a boolean column for each of ``SALES_ERROR_FLAGS``."""
    conditions = [
        is_due_date_out_of_range("raw_due_dt"),
        has_invalid_date_order(),
        has_inconsistent_measures(),
    ]
    cleaned_df = clean_sales(raw_sales.withColumn("raw_due_dt", F.col("sls_due_dt")))
    return cleaned_df.withColumns(
        {
            flag: condition.eqNullSafe(True)
            for flag, condition in zip(SALES_ERROR_FLAGS, conditions, strict=True)
        }
    )


def find_duplicate_or_null_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return duplicate or null IDs with their row counts."""
    return find_duplicate_keys(df, [id_column], include_null=True)


def filter_untrimmed_rows(
    df: DataFrame, cols: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return the rows where any of ``cols`` has a leading space. With ``strict``, trailing spaces also count."""
    return filter_any(df, *[has_stray_space(col, strict) for col in cols])


def find_untrimmed_silver_rows(silver: Layer, table_name: str) -> DataFrame:
    """Return the rows of a silver table with a leading space in a column that cleansing does not trim."""
    return filter_untrimmed_rows(silver(table_name), UNTRIMMED_COLUMNS[table_name][1])


def find_untrimmed_values(silver: Layer) -> DataFrame:
    """Return every silver value that has a leading space, with its table, column and row ID."""

    def find_in_table(
        table_name: str, id_column: str, string_cols: list[str]
    ) -> DataFrame:
        untrimmed_df = find_untrimmed_silver_rows(silver, table_name).withColumn(
            "row_id", F.col(id_column).cast("string")
        )
        unpivoted_df = untrimmed_df.unpivot(
            "row_id", string_cols, "column_name", "value"
        )
        return unpivoted_df.filter(has_stray_space("value")).select(
            "column_name", "row_id", "value"
        )

    return union_with_label(
        "table_name",
        {name: find_in_table(name, *cols) for name, cols in UNTRIMMED_COLUMNS.items()},
    )


def find_invalid_product_costs(products: DataFrame) -> DataFrame:
    """Return the product versions with a negative or null cost."""
    return products.filter(is_cost_invalid()).select("prd_id", "prd_cost")


def find_invalid_product_periods(products: DataFrame) -> DataFrame:
    """Return the product versions that end before they start because the next version starts on the same day."""
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        *CLEANED_SCHEMAS[PRODUCTS].names
    )


def find_out_of_range_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Return the out-of-range raw due dates. The sentinel 0 means "no date" and is reported as null."""
    invalid_df = raw_sales.filter(is_due_date_out_of_range("sls_due_dt"))
    return invalid_df.select(F.nullif("sls_due_dt", F.lit(0)).alias("sls_due_dt"))


def find_misordered_sales_dates(sales: DataFrame) -> DataFrame:
    """Return the cleaned sales lines whose order date is after their ship date or due date."""
    return filter_without_pushdown(sales, has_invalid_date_order()).select(
        *CLEANED_SCHEMAS[SALES].names
    )


def find_inconsistent_measures(sales: DataFrame) -> DataFrame:
    """Return the sorted, distinct combinations of amount, quantity and price that cleansing could not repair."""
    invalid_df = sales.filter(has_inconsistent_measures()).select(
        *SALES_MEASURE_COLUMNS
    )
    return sort_rows(invalid_df.distinct(), SALES_MEASURE_COLUMNS)


def find_out_of_range_birthdates(demographics: DataFrame, today: date) -> DataFrame:
    """Return the distinct birthdates before ``EARLIEST_BIRTHDATE`` or after ``today``."""
    return (
        demographics.filter(is_birthdate_out_of_range(today)).select("bdate").distinct()
    )


def value_list(silver: Layer, table_name: str) -> DataFrame:
    """Return the value counts of a silver table's coded column, sorted by value."""
    column = CODED_COLUMNS[table_name]
    return sort_rows(value_counts(silver(table_name), [column]), [column])


def profile_coded_columns(silver: Layer) -> DataFrame:
    """Return the value counts of all coded columns in one DataFrame."""
    values_by_column = {
        col: silver(name).select(F.col(col).alias("value"))
        for name, col in CODED_COLUMNS.items()
    }
    counts_df = value_counts(
        union_with_label("column_name", values_by_column), ["column_name", "value"]
    )
    return counts_df.orderBy("column_name", F.upper("value"))


def find_duplicate_dimension_keys(
    customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return duplicate surrogate and business keys in the dimensions. Duplicate business keys fan out fact rows."""
    dimensions_by_key = {
        "customer_key": customers,
        "customer_id": customers,
        "product_key": products,
        "product_number": products,
    }
    duplicates_by_key = {
        key: find_duplicate_keys(dimension, [key]).selectExpr(
            f"string({key}) AS key_value", "duplicate_count"
        )
        for key, dimension in dimensions_by_key.items()
    }
    return union_with_label("key_column", duplicates_by_key)


def find_duplicate_surrogate_keys(dimension: DataFrame) -> DataFrame:
    """Return the duplicate surrogate keys in a dimension."""
    return find_duplicate_keys(
        dimension, [key for key in SURROGATE_KEYS if key in dimension.columns]
    )


def find_orphan_facts(star: StarSchema) -> DataFrame:
    """Return the fact rows with no matching customer or product, with all available dimension columns.

    In a newly built star schema, these are the rows with a null key. For a stored one, every key is looked up.
    """
    if isinstance(star, BuiltStarSchema):
        return join_dimension_columns(
            materialize(star.fact_sales.filter(_has_null_key())), star
        )
    lookups = {
        key: Lookup(dimension, f"dim_{key}", dimension.columns)
        for key, dimension in _prefix_dimension_keys(star).items()
    }
    return find_orphans(star.fact_sales, lookups)


def find_null_key_facts(star: BuiltStarSchema) -> tuple[DataFrame, int]:
    """Return the fact rows with a null key and the total fact row count, computed in a single pass."""
    # Map-side aggregation collapses the matched rows into one group. ``observe`` would be simpler, but a session
    # that has used it can no longer apply MLlib models.
    facts = star.fact_sales.withColumn("row_id", F.monotonically_increasing_id())
    orphan = F.when(_has_null_key(), F.struct(*facts.columns)).alias("orphan")
    counts_df = materialize(facts.select(orphan).groupBy("orphan").count())
    return (
        counts_df.filter(F.isnotnull("orphan")).select("orphan.*").drop("row_id"),
        counts_df.agg(total("count")).first()[0],
    )


def join_dimension_columns(facts: DataFrame, star: BuiltStarSchema) -> DataFrame:
    """Join all columns of both dimensions onto a subset of the star schema's fact rows."""
    for key, dimension in _prefix_dimension_keys(star).items():
        facts = join_lookup(
            facts, dimension.withColumn(key, F.col(f"dim_{key}")), [key]
        )
    return facts


def _has_null_key() -> Column:
    return F.isnull("customer_key") | F.isnull("product_key")


def _prefix_dimension_keys(star: StarSchema) -> dict[str, DataFrame]:
    dimensions = {"customer_key": star.dim_customers, "product_key": star.dim_products}
    return {
        key: dimension.withColumnRenamed(key, f"dim_{key}")
        for key, dimension in dimensions.items()
    }

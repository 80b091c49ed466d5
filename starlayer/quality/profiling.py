"""Pre-load profiling of raw tables: exact column statistics and approximate key statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.measures import total
from starlayer.functions.text import normalize_if_string, has_stray_space
from starlayer.operators import cleanse
from starlayer.operators.lanes import PARTITION_SALT, with_partition_salt
from starlayer.operators.relational import union_with_label, union_all
from starlayer.plans.silver import (
    ERP_CUSTOMER_PREFIX,
    PRODUCT_KEY_PARTS,
    clean_locations,
)
from starlayer.schemas import (
    BIGINT,
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
)
from starlayer.session import create_small_dataframe
from starlayer.sources.extracts import Layer

# Maps each relationship between feeds to the names of its left and right key sets.
FEED_RELATIONSHIPS = {
    "customer_demographics": ("customer_numbers", "demographic_ids"),
    "customer_location": ("customer_numbers", "location_ids"),
    "sales_customer": ("buyer_ids", "customer_ids"),
    "sales_product": ("sold_products", "product_numbers"),
}

# Each theta sketch retains 2 ** 14 hashes, which gives a standard error of 0.8 percent.
THETA_LG_NOM_ENTRIES = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus padded count and max length for strings.

    Each table is scanned once and partially aggregated to one row per distinct value before the shuffle.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    column_indexes = {
        (name, field.name): index for index, (name, field) in enumerate(fields)
    }
    unpivoted_df = union_all(
        _cells(df, [column_indexes[name, col] for col in df.columns])
        for name, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy("column_no", "text", "number").count()
    is_null = F.isnull("text") & F.isnull("number")
    stats_df = value_counts_df.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        total(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        total(F.when(has_stray_space("text", strict=True), F.col("count"))).alias(
            "padded_count"
        ),
        F.max(F.length("text")).alias("max_length"),
    )
    metadata_df = create_small_dataframe(
        unpivoted_df.sparkSession,
        [
            (index, name, field.name, field.dataType == TEXT)
            for index, (name, field) in enumerate(fields)
        ],
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    profile_df = metadata_df.join(stats_df, "column_no", "left").fillna(
        0, [*count_cols, "padded_count"]
    )
    string_stats = [
        F.when(F.col("is_text"), F.col(stat)).alias(stat)
        for stat in ("padded_count", "max_length")
    ]
    return profile_df.select("table_name", "column_name", *count_cols, *string_stats)


def _cells(df: DataFrame, column_indexes: list[int]) -> DataFrame:
    """Unpivot to one row per value. Integers and dates go into ``number``, which groups faster than ``text``."""
    stack_args = []
    for index, field in zip(column_indexes, df.schema, strict=True):
        value = F.unix_date(field.name) if field.dataType == DATE else F.col(field.name)
        text, number = (
            (F.lit(None), value)
            if field.dataType in (INT, BIGINT, DATE)
            else (value, F.lit(None))
        )
        stack_args += [F.lit(index), text.cast("string"), number.cast("long")]
    return df.select(
        F.stack(F.lit(len(column_indexes)), *stack_args).alias(
            "column_no", "text", "number"
        )
    )


def find_heavy_hitters(
    df: DataFrame, cols: list[str], min_share: float = 0.01
) -> DataFrame:
    """Return the non-null values found in at least ``min_share`` of the rows, with estimated counts.

    Uses top-k sketches built in a single pass. Every value at or above ``min_share`` is reported, and none below
    half of it. A sketch that tracks n items has an error below 4 / n of the row count, so n is chosen to limit
    the error to a fifth of ``min_share``.
    """
    max_items_tracked = int(20 / min_share)
    keys_df = df.select(*[normalize_if_string(df, col).alias(col) for col in cols])
    sketch_aggs = [
        F.expr(f"approx_top_k_accumulate({col}, {max_items_tracked})").alias(col)
        for col in cols
    ]
    # Merge sketches by salt first, so that no single task receives one from every input partition.
    partial_sketches_df = (
        with_partition_salt(keys_df)
        .groupBy(PARTITION_SALT)
        .agg(F.count("*").alias("rows"), *sketch_aggs)
    )
    top_k_aggs = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({col}, {max_items_tracked}), {int(4 / min_share)})"
        )
        .cast("array<struct<key_value: string, estimated_lines: bigint>>")
        .alias(col)
        for col in cols
    ]
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"), *top_k_aggs
    )
    estimates_df = merged_df.unpivot("rows", cols, "key_column", "top").select(
        "rows", "key_column", F.inline("top")
    )
    is_heavy_hitter = F.col("estimated_lines") >= F.col("rows") * (0.75 * min_share)
    return estimates_df.filter(F.isnotnull("key_value") & is_heavy_hitter).drop("rows")


def estimate_key_overlap(bronze: Layer) -> DataFrame:
    """Estimate the left, right and shared distinct key counts for each relationship between feeds.

    Each key set is reduced map-side to a small theta sketch, so no keys are shuffled or joined.
    """
    key_sources = {
        "customer_numbers": (bronze(CUSTOMERS), "cst_key"),
        "customer_ids": (bronze(CUSTOMERS), "cst_id"),
        "demographic_ids": (
            cleanse.strip_prefix(bronze(DEMOGRAPHICS), "cid", ERP_CUSTOMER_PREFIX),
            "cid",
        ),
        "location_ids": (clean_locations(bronze(LOCATIONS)), "cid"),
        "product_numbers": (
            cleanse.split_composite_key(bronze(PRODUCTS), "prd_key", PRODUCT_KEY_PARTS),
            "prd_key",
        ),
        "buyer_ids": (bronze(SALES), "sls_cust_id"),
        "sold_products": (bronze(SALES), "sls_prd_key"),
    }
    # Hash first to give all keys the same type and to count empty strings, which a sketch would skip.
    hashed_keys = {
        name: df.filter(F.isnotnull(key)).select(
            F.xxhash64(normalize_if_string(df, key)).alias("key")
        )
        for name, (df, key) in key_sources.items()
    }
    salted_groups = with_partition_salt(union_with_label("keys", hashed_keys)).groupBy(
        "keys", PARTITION_SALT
    )
    partial_sketches_df = salted_groups.agg(
        F.theta_sketch_agg("key", THETA_LG_NOM_ENTRIES).alias("sketch")
    )
    sketches_df = partial_sketches_df.agg(
        *[
            F.theta_union_agg(
                F.when(F.col("keys") == name, F.col("sketch")), THETA_LG_NOM_ENTRIES
            ).alias(name)
            for name in key_sources
        ]
    )
    return sketches_df.select(
        F.inline(
            F.array(
                *[
                    _build_overlap_struct(relationship, *key_sets)
                    for relationship, key_sets in FEED_RELATIONSHIPS.items()
                ]
            )
        )
    )


def _build_overlap_struct(
    relationship: str, left_sketch: str, right_sketch: str
) -> Column:
    left_count = F.theta_sketch_estimate(left_sketch)
    right_count = F.theta_sketch_estimate(right_sketch)
    shared_count = F.least(
        F.theta_sketch_estimate(F.theta_intersection(left_sketch, right_sketch)),
        left_count,
        right_count,
    )
    return F.struct(
        F.lit(relationship).alias("link"),
        left_count.alias("left_keys"),
        right_count.alias("right_keys"),
        shared_count.alias("shared_keys"),
    )

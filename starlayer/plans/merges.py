"""Merge delta extracts into the stored silver tables without a full refresh.

Master data merges write only the rows for affected keys, and sales merges rewrite only the affected month partitions.
Each merge is published atomically, so an interrupted merge leaves the previous table version in place. Merges are
idempotent: rerunning one changes no values.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_key
from starlayer.operators.joins import semi_join, anti_join
from starlayer.operators.relational import drop_null_keys, union_with_label, union_all
from starlayer.operators.versions import latest_per_key
from starlayer.plans.gold import integrate_customers
from starlayer.plans.silver import clean_table
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import (
    CLEANED_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize, staged
from starlayer.sources.upserts import replace_groups

NO_KEY = "no_key"


def merge_customers(warehouse: Warehouse, delta: DataFrame, run_time: datetime) -> None:
    """Upsert customers from the delta, keeping the stored record if it is newer."""
    table = warehouse.mergeable(CUSTOMERS)
    valid_df = _quarantine_null_keys(warehouse, CUSTOMERS, delta, "cst_id")
    incoming_df = clean_table(CUSTOMERS, valid_df, run_time).drop("raw")

    def select_latest_records(existing_df: DataFrame) -> DataFrame:
        candidates_df = union_with_label("priority", {1: incoming_df, 2: existing_df})
        return latest_per_key(
            candidates_df, ["cst_id"], "cst_create_date", ["priority"]
        )

    table.upsert(valid_df.select("cst_id"), select_latest_records)


def classify_customer_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the merged customers with an ``action`` column: inserted, updated or unchanged."""
    row_struct = F.struct(*CLEANED_SCHEMAS[CUSTOMERS].names)
    joined_df = after_df.join(
        before_df.select("cst_id", row_struct.alias("earlier")), "cst_id", "left"
    )
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(row_struct != F.col("earlier"), "updated")
        .otherwise("unchanged")
    )
    return joined_df.select(*CLEANED_SCHEMAS[CUSTOMERS].names, action.alias("action"))


def merge_products(warehouse: Warehouse, delta: DataFrame, run_time: datetime) -> None:
    """Upsert new, backdated and corrected product versions by id, and recompute their validity periods.

    A correction may move a version to another product, in which case both products' periods change.
    """
    table = warehouse.mergeable(PRODUCTS)
    valid_df = _quarantine_null_keys(warehouse, PRODUCTS, delta, "prd_id")
    corrected_keys_df = semi_join(table.read(), valid_df.select("prd_id")).select(
        "product"
    )

    def rebuild_history(existing_df: DataFrame) -> DataFrame:
        return clean_table(
            PRODUCTS,
            upsert_product_versions(existing_df.select("raw.*"), valid_df),
            run_time,
        )

    with staged(
        corrected_keys_df.union(_select_product_keys(valid_df)).distinct()
    ) as affected_keys_df:
        table.upsert(affected_keys_df, rebuild_history)


def upsert_product_versions(versions_df: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert a delta into raw product versions, replacing all rows with a matching id. Null delta ids are dropped."""
    valid_df = drop_null_keys(delta, ["prd_id"])
    return anti_join(versions_df, valid_df.select("prd_id")).unionByName(valid_df)


def add_product_versions(
    warehouse: Warehouse,
    versions_df: DataFrame,
    run_time: datetime,
    batch_id: int | None = None,
) -> None:
    """Append raw versions to the product history without replacing any, and recompute the affected validity periods."""

    def extend_history(existing_df: DataFrame) -> DataFrame:
        return clean_table(
            PRODUCTS, existing_df.select("raw.*").unionByName(versions_df), run_time
        )

    warehouse.mergeable(PRODUCTS).upsert(
        _select_product_keys(versions_df), extend_history, batch_id
    )


def _select_product_keys(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(normalize_key("prd_key").alias("product"))


def merge_sales(warehouse: Warehouse, delta: DataFrame, run_time: datetime) -> None:
    """Replace all stored lines of each order in the delta, across all month partitions.

    Locating those partitions scans two columns of the table. Only they and the delta's partitions are rewritten.
    """
    table = warehouse.mergeable(SALES)
    valid_df = _quarantine_null_keys(warehouse, SALES, delta, "sls_ord_num")
    incoming_df = clean_table(SALES, valid_df, run_time).drop("raw")
    order_keys_df = incoming_df.select("sls_ord_num")
    affected_partitions = table.partitions_of(
        semi_join(table.read(), order_keys_df, few=True).unionByName(incoming_df)
    )
    replace_groups(table, order_keys_df, incoming_df, affected_partitions)


def merge_erp(
    name: str, warehouse: Warehouse, delta: DataFrame, run_time: datetime
) -> None:
    """Replace all stored demographics or location rows for each customer number in the delta."""
    incoming_df = clean_table(
        name, _quarantine_null_keys(warehouse, name, delta, "cid"), run_time
    )
    warehouse.mergeable(name).patch(incoming_df.select("cid"), incoming_df)


MERGE_FUNCTIONS = {
    CUSTOMERS: merge_customers,
    PRODUCTS: merge_products,
    SALES: merge_sales,
    DEMOGRAPHICS: partial(merge_erp, DEMOGRAPHICS),
    LOCATIONS: partial(merge_erp, LOCATIONS),
}


def merge_deltas(
    warehouse: Warehouse, deltas: Mapping[str, DataFrame], run_time: datetime
) -> None:
    """Concurrently merge raw deltas, keyed by table name."""
    run_concurrently(
        warehouse.spark,
        [
            partial(MERGE_FUNCTIONS[name], warehouse, delta, run_time)
            for name, delta in deltas.items()
        ],
    )


def merge_erp_deltas(
    warehouse: Warehouse, deltas: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Merge ERP deltas and return before/after dimension row counts per customer and attributes, where they differ.

    Only customers whose number appears in a delta are integrated for the comparison.
    """
    customer_numbers_df = union_all(
        clean_table(name, delta, run_time).select(normalize_key("cid").alias("number"))
        for name, delta in deltas.items()
    )

    def read_affected_rows(name: str, key_column: str) -> DataFrame:
        return materialize(
            semi_join(
                warehouse.read_silver(name).withColumn(
                    "number", normalize_key(key_column)
                ),
                customer_numbers_df,
            )
        )

    def integrate_affected_customers() -> DataFrame:
        return integrate_customers(
            customers_df,
            read_affected_rows(DEMOGRAPHICS, "cid"),
            read_affected_rows(LOCATIONS, "cid"),
        )

    customers_df = read_affected_rows(CUSTOMERS, "cst_key")
    before_df = integrate_affected_customers()
    merge_deltas(warehouse, deltas, run_time)
    snapshots_df = union_with_label(
        "state", {"before": before_df, "after": integrate_affected_customers()}
    )
    count_exprs = [
        F.count_if(F.col("state") == state).alias(f"rows_{state}")
        for state in ("before", "after")
    ]
    counts_df = snapshots_df.groupBy(
        "customer_id", "country", "gender", "birthdate"
    ).agg(*count_exprs)
    return counts_df.filter("rows_before != rows_after")


def _quarantine_null_keys(
    warehouse: Warehouse, name: str, delta: DataFrame, key_column: str
) -> DataFrame:
    """Quarantine null-key delta rows, skipping any already quarantined, and return the rows that have a key."""
    quarantine = warehouse.rejected_rows(name, NO_KEY)
    quarantine.append(
        anti_join(
            delta.filter(F.isnull(key_column)), quarantine.read(), nulls_match=True
        )
    )
    return drop_null_keys(delta, [key_column])

"""Purge the personal data of long-inactive customers. Their sales are retained with a null customer id.

Purging removes the dates that identify a customer as inactive. To make an interrupted purge safe to retry, the ids
are persisted first, the raw customer records that map them to ERP numbers are deleted last, and only then are the
pending ids cleared.

The library never deletes files written by an earlier run. Superseded table versions from this run are removed; older
versions and copies made by other jobs are listed for the warehouse operator to delete or rebuild.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_key
from starlayer.operators.joins import (
    join_lookup,
    semi_join,
    anti_join,
    split_possible_matches,
)
from starlayer.operators.relational import drop_null_keys, union_with_label
from starlayer.operators.sizing import broadcast_limit, is_broadcastable
from starlayer.plans.silver import clean_demographics, clean_locations, with_raw_row
from starlayer.plans.views import read_published_star
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
    columns,
)
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize, scratch_scope
from starlayer.sources.tables import Table

# Maps each table containing personal data to its customer identifier column.
CUSTOMER_ID_COLUMNS = {
    CUSTOMERS: "cst_id",
    SALES: "sls_cust_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
}

# Warehouse directories where other jobs store rows derived from those tables.
_PERSONAL_DATA_DIRS = (
    "bronze",
    "silver",
    "gold",
    "integration",
    "quarantine",
    "checks",
    "checkpoints",
)


def purge_customers(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Purge from bronze and silver every customer whose latest record and latest order predate ``cutoff``.

    Customers with no dates are retained, as are ERP rows whose number is shared with a retained customer. Returns
    the directories that may still contain purged rows; the purge is complete when the list is empty.
    """
    pending_table = warehouse.table("purge", "pending_ids", columns(cst_id=BIGINT))
    bronze, silver = (
        {name: get_table(name) for name in CUSTOMER_ID_COLUMNS}
        for get_table in (warehouse.bronze, warehouse.silver)
    )
    with scratch_scope(warehouse.spark):
        records = bronze[CUSTOMERS].read()
        pending_table.replace(
            pending_table.read()
            .union(_find_inactive_customer_ids(records, silver[SALES].read(), cutoff))
            .distinct()
        )
        ids = pending_table.read()
        if not ids.isEmpty():
            numbers = materialize(_find_exclusive_customer_numbers(records, ids))
            cleaners = {
                DEMOGRAPHICS: partial(clean_demographics, today=cutoff),
                LOCATIONS: clean_locations,
            }
            purge_tasks = [
                partial(_drop_customers, silver[CUSTOMERS], ids),
                *(
                    partial(_anonymize_sales_table, layer[SALES], ids)
                    for layer in (bronze, silver)
                ),
                *(
                    partial(_delete_by_customer_number, bronze[name], numbers, clean)
                    for name, clean in cleaners.items()
                ),
                *(
                    partial(
                        _delete_by_customer_number, silver[name], numbers, lambda df: df
                    )
                    for name in cleaners
                ),
            ]
            run_concurrently(warehouse.spark, purge_tasks)
            _drop_customers(bronze[CUSTOMERS], ids)
        pending_table.publish([])

    tables = [pending_table, *bronze.values(), *silver.values()]
    return [path for table in tables for path in table.remove_own_retired()] + _copies(
        warehouse
    )


def count_personal_data_rows(warehouse: Warehouse) -> DataFrame:
    """Count total ``rows`` and ``identified`` rows per ``layer`` and ``table_name``. Gold must be published."""

    def count_rows(df: DataFrame, id_column: str) -> DataFrame:
        # Only null-checking the key lets the gold views skip surrogate key generation for their dimensions.
        return df.agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnotnull(id_column)).alias("identified"),
        )

    star = read_published_star(warehouse)
    counts_by_layer = {
        "bronze": {
            name: count_rows(warehouse.read_bronze(name), column)
            for name, column in CUSTOMER_ID_COLUMNS.items()
        },
        "silver": {
            name: count_rows(warehouse.read_silver(name), column)
            for name, column in CUSTOMER_ID_COLUMNS.items()
        },
        "gold": {
            name: count_rows(getattr(star, name), "customer_key")
            for name in ("dim_customers", "fact_sales")
        },
    }
    return union_with_label(
        "layer",
        {
            layer: union_with_label("table_name", counts)
            for layer, counts in counts_by_layer.items()
        },
    )


def _find_inactive_customer_ids(
    records: DataFrame, sales: DataFrame, cutoff: date
) -> DataFrame:
    activity_df = records.selectExpr(
        "cst_id", "cst_create_date AS day", "true AS on_record"
    ).union(sales.selectExpr("sls_cust_id", "sls_order_dt", "false"))
    is_inactive = F.bool_or("on_record") & (F.max("day") < cutoff)
    customers_df = (
        drop_null_keys(activity_df, ["cst_id"])
        .groupBy("cst_id")
        .agg(is_inactive.alias("lapsed"))
    )
    return customers_df.filter("lapsed").select("cst_id")


def _find_exclusive_customer_numbers(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the normalized customer numbers that have only ever belonged to the customers in ``ids``."""
    id_to_number_df = drop_null_keys(records, ["cst_id", "cst_key"]).select(
        "cst_id", normalize_key("cst_key").alias("number")
    )
    flagged_df = join_lookup(
        id_to_number_df, ids.withColumn("erased", F.lit(True)), ["cst_id"]
    )
    numbers = flagged_df.groupBy("number").agg(
        F.bool_and(F.isnotnull("erased")).alias("only_theirs")
    )
    return numbers.filter("only_theirs").select("number")


def _drop_customers(table: Table, ids: DataFrame) -> None:
    table.replace(anti_join(table.read(), ids))


def _delete_by_customer_number(
    table: Table, numbers: DataFrame, clean: Callable[[DataFrame], DataFrame]
) -> None:
    keyed_df = clean(with_raw_row(table.read())).withColumn(
        "number", normalize_key("cid")
    )
    table.replace(anti_join(keyed_df, numbers).select("raw.*"))


def _anonymize_sales_table(table: Table, ids: DataFrame) -> None:
    """Anonymize these customers' sales. If the table is partitioned by month, rewrite only the affected partitions."""
    buyers = ids.toDF("sls_cust_id")
    affected_partitions = table.partitioning and table.partitions_of(
        semi_join(table.read(), buyers, few=True)
    )
    anonymized_df = _nullify_customer_ids(table.read(affected_partitions), buyers)
    if affected_partitions is None:
        table.replace(anonymized_df)
    else:
        table.replace_partitions(affected_partitions, anonymized_df)


def _nullify_customer_ids(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Null out the ids of ``buyers`` in ``sales``. If too many to broadcast, shuffle only the possible matches."""
    purged_ids_df = buyers.withColumn("erased", F.lit(True))

    def anonymize(df: DataFrame) -> DataFrame:
        flagged_df = join_lookup(df, purged_ids_df, ["sls_cust_id"])
        return flagged_df.withColumn(
            "sls_cust_id", F.when(F.isnull("erased"), F.col("sls_cust_id"))
        ).drop("erased")

    if broadcast_limit(sales) <= 0 or is_broadcastable(purged_ids_df):
        return anonymize(sales)
    candidates_df, unmatched_df = split_possible_matches(sales, buyers)
    return unmatched_df.unionByName(anonymize(candidates_df))


def _copies(warehouse: Warehouse) -> list[str]:
    entries = [
        (directory, name)
        for directory in _PERSONAL_DATA_DIRS
        for name in (warehouse.root / directory).names()
    ]
    purged_or_non_pii = {
        (layer, name) for layer in ("bronze", "silver") for name in BRONZE_SCHEMAS
    }
    return [
        f"{warehouse.root.path}/{directory}/{name}"
        for directory, name in entries
        if (directory, name) not in purged_or_non_pii
    ]

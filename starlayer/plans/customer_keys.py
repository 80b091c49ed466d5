"""Durable customer surrogate keys and a persisted fact table that uses them.

The dimension's keys are reassigned on every build, so a fact table that persists across loads needs its own stable keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.operators.joins import join_dimension
from starlayer.operators.ordering import assign_surrogate_key
from starlayer.operators.relational import drop_null_keys
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BIGINT, CLEANED_SCHEMAS, INT, SALES, columns
from starlayer.sources.tables import Partitioning, Table

KEY_MAP_SCHEMA = columns(customer_id=BIGINT, customer_key=BIGINT, load_no=INT)
KEYED_SALES_SCHEMA = StructType(
    [*CLEANED_SCHEMAS[SALES], *columns(customer_key=BIGINT, load_no=INT)]
)

# Sales with a late-arriving customer get their own partition, so backfilling their keys rewrites no other rows.
PENDING_PARTITION = 1
PENDING_PARTITIONING = Partitioning(
    "waiting", "int(sls_cust_id IS NOT NULL AND customer_key IS NULL)", gather=False
)


def get_key_map_table(warehouse: Warehouse) -> Table:
    """Return the table that maps each customer ID to its durable key and the load that assigned it."""
    return warehouse.table("gold", "customer_keys", KEY_MAP_SCHEMA)


def keyed_sales(warehouse: Warehouse) -> Table:
    """Return the table with one row per cleaned sales line, its durable customer key and the load that assigned the key."""
    return warehouse.table(
        "gold", "keyed_sales", KEYED_SALES_SCHEMA, PENDING_PARTITIONING
    )


def extend_key_map(
    warehouse: Warehouse, raw_customers_df: DataFrame, load_no: int
) -> None:
    """Assign the next available keys to customers not yet in the key map, in ascending customer ID order."""
    table = get_key_map_table(warehouse)
    existing_keys_df = table.read()
    max_key = existing_keys_df.agg(F.max("customer_key")).first()[0] or 0
    customer_ids_df = (
        drop_null_keys(raw_customers_df, ["cst_id"])
        .select(F.col("cst_id").alias("customer_id"))
        .distinct()
    )
    new_customers_df = customer_ids_df.join(
        existing_keys_df, "customer_id", "left_anti"
    )
    new_keys_df = assign_surrogate_key(
        new_customers_df, "customer_key", ["customer_id"], start=max_key + 1
    )
    table.append(new_keys_df.withColumn("load_no", F.lit(load_no)))


def write_keyed_sales(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Overwrite the fact table with the cleaned sales joined to the current key map."""
    keyed_sales(warehouse).replace(_join_customer_keys(warehouse, sales_df))


def backfill_customer_keys(warehouse: Warehouse) -> None:
    """Backfill the sales in the pending partition with customer keys assigned since they were written."""
    table = keyed_sales(warehouse)
    table.replace_partitions(
        [PENDING_PARTITION],
        _join_customer_keys(warehouse, table.read([PENDING_PARTITION])),
    )


def _join_customer_keys(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    key_map_df = (
        get_key_map_table(warehouse)
        .read()
        .withColumnRenamed("customer_id", "sls_cust_id")
    )
    return join_dimension(
        sales_df.select(*CLEANED_SCHEMAS[SALES].names),
        key_map_df,
        ["sls_cust_id"],
        source=sales_df,
    )

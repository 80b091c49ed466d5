"""Maintain customer and product master data from out-of-order streams.

The target tables retain their raw source rows and double as the jobs' state. Each micro-batch can therefore
apply the same transformations as the full load to the affected keys, and write only those rows.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starlayer.functions.text import normalize_key
from starlayer.operators.joins import flag_possible_matches, split_possible_matches
from starlayer.operators.relational import drop_null_keys, union_all
from starlayer.plans.gold import integrate_customers
from starlayer.plans.merges import add_product_versions
from starlayer.plans.silver import (
    clean_customers,
    clean_demographics,
    clean_locations,
    with_raw_row,
)
from starlayer.plans.warehouse import ERP_JOIN_KEY_EXPR, Warehouse
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CLEANED_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    INTEGRATED_CUSTOMERS_SCHEMA,
    LOCATIONS,
    columns,
)
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize
from starlayer.sources.tables import Table, partition_by_hash
from starlayer.sources.upserts import KeyedTable
from starlayer.streaming.running import for_each_batch

CUSTOMERS_WITH_RAW = StructType(
    [*CLEANED_SCHEMAS[CUSTOMERS], *columns(raw=BRONZE_SCHEMAS[CUSTOMERS])]
)


def keep_product_history(
    warehouse: Warehouse, run_time: datetime, versions: DataFrame
) -> DataStreamWriter:
    """Merge new versions into the silver products. A version end-dates its predecessor, however late it arrives."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_product_versions(warehouse, batch_df, run_time, batch_id)

    return for_each_batch(versions, warehouse, "product_history", process_batch)


def latest_customers(warehouse: Warehouse, area: str = "silver") -> KeyedTable:
    """Return the output table of ``keep_latest_customers``."""
    return warehouse.keyed_table(area, "latest_customers", CUSTOMERS_WITH_RAW, "cst_id")


def keep_latest_customers(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Upsert the latest cleaned record for each customer. Late-arriving older records have no effect."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_latest_records(latest_customers(warehouse), batch_df, batch_id)

    return for_each_batch(records, warehouse, "latest_customers", process_batch)


def _upsert_latest_records(
    table: KeyedTable, records: DataFrame, batch_id: int
) -> None:
    def merge_latest(existing_df: DataFrame) -> DataFrame:
        return clean_customers(
            with_raw_row(existing_df.select("raw.*").unionByName(records))
        )

    table.upsert(
        drop_null_keys(records, ["cst_id"]).select("cst_id"), merge_latest, batch_id
    )


def integrated_customers(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of ``integrate_customer_streams``."""
    return warehouse.keyed_table(
        "gold", "integrated_customers", INTEGRATED_CUSTOMERS_SCHEMA, "customer_id"
    )


def integrate_customer_streams(
    warehouse: Warehouse,
    run_time: datetime,
    records: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
) -> DataStreamWriter:
    """Maintain the customer dimension rows from the CRM, demographics and location streams.

    A stream-stream join could neither emit a customer before their ERP rows arrive nor retract a row. Instead, each
    micro-batch updates one table per source, then rebuilds the customers whose ID or number it contains. Large
    batches also rebuild a few false positives, with identical results, to avoid two shuffles of all customers.
    """
    streams = {
        CUSTOMERS: records,
        DEMOGRAPHICS: clean_demographics(demographics, run_time.date()),
        LOCATIONS: clean_locations(locations),
    }
    crm_table = latest_customers(warehouse, area="integration")
    erp_partitioning = partition_by_hash(
        ERP_JOIN_KEY_EXPR, warehouse.required_buckets()
    )
    erp_tables = {
        name: warehouse.table(
            "integration", name, CLEANED_SCHEMAS[name], erp_partitioning
        )
        for name in (DEMOGRAPHICS, LOCATIONS)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_dfs = {
            name: batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in streams
        }
        update_tasks = [
            lambda: _upsert_latest_records(crm_table, source_dfs[CUSTOMERS], batch_id),
            lambda: erp_tables[DEMOGRAPHICS].append(source_dfs[DEMOGRAPHICS], batch_id),
            lambda: erp_tables[LOCATIONS].append(source_dfs[LOCATIONS], batch_id),
        ]
        run_concurrently(warehouse.spark, update_tasks)

        customers_df = (
            crm_table.read().drop("raw").withColumn("number", normalize_key("cst_key"))
        )
        erp_keys_df = union_all(
            source_dfs[name].select(normalize_key("cid").alias("number"))
            for name in erp_tables
        )
        for key, changes_df in {
            "cst_id": source_dfs[CUSTOMERS],
            "number": erp_keys_df,
        }.items():
            customers_df = flag_possible_matches(
                customers_df, drop_null_keys(changes_df, [key]).select(key), f"by_{key}"
            )
        affected_df = materialize(customers_df.filter("by_cst_id OR by_number"))
        _rebuild_customers(
            integrated_customers(warehouse), affected_df, erp_tables.values(), batch_id
        )

    return for_each_batch(
        _union_streams(streams), warehouse, "customer_integration", process_batch
    )


def _rebuild_customers(
    table: KeyedTable,
    customers_df: DataFrame,
    erp_tables: Iterable[Table],
    batch_id: int,
) -> None:
    """Rebuild the integrated rows of the given customers, reading only the ERP buckets for their join keys."""
    join_keys_df = customers_df.select("number")

    def read_candidates(source: Table) -> DataFrame:
        erp_df = source.read(source.partitions_of(join_keys_df.toDF("cid"))).withColumn(
            "number", normalize_key("cid")
        )
        candidates_df, _ = split_possible_matches(erp_df, join_keys_df)
        return materialize(candidates_df.drop("number"))

    erp_dfs = run_concurrently(
        table.folder.spark, [partial(read_candidates, source) for source in erp_tables]
    )
    table.patch(
        customers_df.selectExpr("cst_id AS customer_id"),
        integrate_customers(customers_df, *erp_dfs),
        batch_id,
    )


def _union_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Union the streams into one with a struct column per source. Each row populates exactly one of them."""

    def to_union_schema(source: str) -> DataFrame:
        null_columns = [
            F.lit(None).cast(df.schema).alias(name)
            for name, df in streams.items()
            if name != source
        ]
        return streams[source].select(F.struct("*").alias(source), *null_columns)

    return union_all(map(to_union_schema, streams))

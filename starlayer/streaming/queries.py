"""Named queries that run the streaming jobs over a folder of Parquet extracts.

Each query replays its extracts in several batches, restarting the job in between, and returns the output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans.from_extracts import build_silver_from_extracts
from starlayer.plans.gold import SURROGATE_KEYS, build_dimensions
from starlayer.plans.warehouse import DEFAULT_NUM_BUCKETS, create_scratch_warehouse
from starlayer.schemas import (
    CUSTOMER_DELTA,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_LINES,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.sources.archive import restore_files_in_batches
from starlayer.sources.extracts import RUN_TIME, read_extract_layer, read_extract
from starlayer.sources.scratch import create_scratch_folder
from starlayer.streaming import ingest, master_data, sales
from starlayer.streaming.running import REPLAY_BATCHES, catch_up, replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files as they land and return the file ledger."""
    warehouse = create_scratch_warehouse(spark)
    landing_folder = create_scratch_folder(spark, "landing")
    writers = ingest.ingest_feeds(warehouse, landing_folder.path)
    for _ in restore_files_in_batches(
        read_extract(spark, data_dir, FEED_LINES), landing_folder, REPLAY_BATCHES
    ):
        catch_up(*writers)
    return ingest.read_file_ledger(warehouse)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table incrementally from streamed order lines."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(
        sales.append_facts,
        warehouse,
        *build_dimensions(build_silver_from_extracts(spark, data_dir), SURROGATE_KEYS)
    )
    replay(job, {"lines": read_extract(spark, data_dir, SALES)})
    return sales.streamed_fact_table(warehouse).read()


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales lines that the source delivers more than once."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        partial(sales.drop_resent_lines, warehouse),
        {"lines": read_extract(spark, data_dir, SALES)},
    )
    return sales.distinct_sales(warehouse).read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales totals per product, including late-arriving lines."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        partial(sales.keep_daily_totals, warehouse),
        {"lines": read_extract(spark, data_dir, SALES)},
    )
    return sales.daily_sales(warehouse).read()


def stream_sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts, per order month, of the sales lines that fail data quality checks."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        partial(sales.watch_quality, warehouse),
        {"lines": read_extract(spark, data_dir, SALES)},
    )
    return sales.quality_counts_table(warehouse).read()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each customer from an out-of-order stream."""
    warehouse = create_scratch_warehouse(spark, buckets=DEFAULT_NUM_BUCKETS)
    read_raw = read_extract_layer(spark, data_dir)
    records_df = read_raw(CUSTOMERS).unionByName(read_raw(CUSTOMER_DELTA))
    replay(
        partial(master_data.keep_latest_customers, warehouse), {"records": records_df}
    )
    return master_data.latest_customers(warehouse).read().drop("raw")


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history incrementally from streamed product versions."""
    warehouse = create_scratch_warehouse(spark, buckets=DEFAULT_NUM_BUCKETS)
    job = partial(master_data.keep_product_history, warehouse, RUN_TIME)
    replay(job, {"versions": read_extract(spark, data_dir, PRODUCTS)})
    return warehouse.read_silver(PRODUCTS).drop(LOAD_TIMESTAMP_COLUMN)


def stream_customer_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate separate CRM, demographics and location streams into one current customer table."""
    warehouse = create_scratch_warehouse(spark, buckets=DEFAULT_NUM_BUCKETS)
    read_raw = read_extract_layer(spark, data_dir)
    sources = {
        "records": read_raw(CUSTOMERS),
        "demographics": read_raw(DEMOGRAPHICS),
        "locations": read_raw(LOCATIONS),
    }
    replay(
        partial(master_data.integrate_customer_streams, warehouse, RUN_TIME), sources
    )
    return master_data.integrated_customers(warehouse).read()

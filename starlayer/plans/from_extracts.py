"""Shared inputs for the named queries, each built from a folder of Parquet extracts."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plans import gold
from starlayer.plans.silver import clean_table, build_silver_layer
from starlayer.plans.warehouse import (
    DEFAULT_NUM_BUCKETS,
    Warehouse,
    create_scratch_warehouse,
)
from starlayer.schemas import BRONZE_SCHEMAS, DELTAS, FEED_LINES, SALES
from starlayer.session import run_concurrently
from starlayer.sources.archive import restore_files
from starlayer.sources.extracts import RUN_TIME, Layer, read_extract_layer, read_extract
from starlayer.sources.scratch import create_scratch_folder


def build_silver_from_extracts(spark: SparkSession, data_dir: str) -> Layer:
    """Build the silver layer from the extracts in ``data_dir``."""
    return build_silver_layer(read_extract_layer(spark, data_dir), RUN_TIME)


def clean_filtered_rows(
    spark: SparkSession, data_dir: str, table_name: str, raw_condition: Column
) -> DataFrame:
    """Clean only the raw rows of a table that match ``raw_condition``.

    Filters on cleaned values cannot be pushed down to the file scan. Filters on raw values can, and skip whole row groups.
    """
    return build_silver_layer(
        lambda table: read_extract(spark, data_dir, table).filter(raw_condition),
        RUN_TIME,
    )(table_name)


def star(
    spark: SparkSession,
    data_dir: str,
    required_cols: Collection[str] = gold.ALL_DIMENSION_COLUMNS,
) -> gold.BuiltStarSchema:
    """Build the star schema, limiting the dimensions to their keys and ``required_cols``."""
    return gold.build_star_schema(
        build_silver_from_extracts(spark, data_dir), required_cols
    )


def flat_sales(
    spark: SparkSession, data_dir: str, required_cols: Collection[str]
) -> DataFrame:
    """Return the sales fact denormalized with the customer and product columns in ``required_cols``."""
    return gold.flat_sales(build_silver_from_extracts(spark, data_dir), required_cols)


def read_order_lines(
    spark: SparkSession, data_dir: str, until: date | None = None
) -> DataFrame:
    """Read the cleaned sales with business column names. Orders after ``until``, if given, are skipped at the scan."""
    date_filter = (
        F.lit(True)
        if until is None
        else F.col("sls_order_dt") <= int(f"{until:%Y%m%d}")
    )
    return gold.to_order_lines(clean_filtered_rows(spark, data_dir, SALES, date_filter))


def restore_feed_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = tuple(BRONZE_SCHEMAS)
) -> dict[str, str]:
    """Restore the archived lines of ``feeds`` to CSV files and return each feed's folder path."""
    archive_df = read_extract(spark, data_dir, FEED_LINES).filter(
        F.col("feed").isin(*feeds)
    )
    source_folder = restore_files(archive_df, create_scratch_folder(spark, "delivery"))
    return {feed: (source_folder / feed).create().path for feed in feeds}


def create_loaded_warehouse(
    spark: SparkSession,
    data_dir: str,
    table_names: Collection[str] = tuple(BRONZE_SCHEMAS),
) -> Warehouse:
    """Create a scratch warehouse, bucketed for merges, and load the given silver tables into it."""
    warehouse = create_scratch_warehouse(spark, buckets=DEFAULT_NUM_BUCKETS)

    def load_table(table_name: str) -> None:
        warehouse.silver(table_name).replace(
            clean_table(table_name, read_extract(spark, data_dir, table_name), RUN_TIME)
        )

    run_concurrently(
        spark, [partial(load_table, table_name) for table_name in table_names]
    )
    return warehouse


def read_deltas(
    spark: SparkSession, data_dir: str, table_names: Collection[str] = tuple(DELTAS)
) -> dict[str, DataFrame]:
    """Read the raw delta extracts of the given tables."""
    return {
        table_name: read_extract(spark, data_dir, DELTAS[table_name])
        for table_name in table_names
    }

"""Read a directory of Parquet extracts, with one ``<table>.parquet`` per source table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlayer.schemas import EXTRACT_SCHEMAS

# Maps a table name to a DataFrame, so the same job can run on extracts or on persisted tables.
Layer = Callable[[str], DataFrame]

# Fixed run timestamp for the named queries, which makes their results deterministic for the same extracts.
RUN_TIME = datetime(2025, 1, 1)


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_extract_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return a layer that reads the extracts in ``data_dir`` with their declared schemas."""
    return partial(read_extract, spark, data_dir)


def read_layer_with_file_schemas(spark: SparkSession, data_dir: str) -> Layer:
    """Return a layer that infers each extract's schema from its files, for jobs that must detect missing columns."""
    return lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")

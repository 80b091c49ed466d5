"""Materialise and clean up the intermediate tables of corpus jobs, which are too large to leave on disk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.session import session_settings
from starlayer.sources.folders import OwnFolder
from starlayer.sources.scratch import materialize, create_scratch_folder, materialize_to

# Once a table is materialised, its upstream shuffle files are no longer needed.
LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Key for joining results back to their documents. The hash distinguishes different texts that share a doc_id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_hash() -> Column:
    """Return the ``text_hash`` column of ``DOCUMENT_KEY``."""
    return F.xxhash64("text").alias("text_hash")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the input in a ``row`` struct to avoid name collisions with working columns."""
    return docs.select("doc_id", text_hash(), F.struct("*").alias("row"))


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialise a job's result in the shared checkpoint folder, where it is kept until the application ends."""
    with session_settings(df.sparkSession, LOW_DISK_CONF):
        return materialize(df)


class Staging:
    """Context manager that stores intermediate tables in the shared checkpoint folder and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "staging")

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def __call__(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and return a DataFrame that reads the stored rows."""
        with session_settings(df.sparkSession, LOW_DISK_CONF):
            return materialize_to(df, OwnFolder(self._folder, "rows-"))

"""Register schemas and views in the Spark catalog so that analysts can query the warehouse with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlayer.sources.folders import Folder


def create_schema(name: str, folder: Folder) -> None:
    """Create a catalog schema located at ``folder`` if it does not already exist."""
    location = folder.uri().replace("'", r"\'")
    folder.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{location}'")


def publish_view(spark: SparkSession, name: str, query: str | DataFrame) -> None:
    """Create or replace a view.

    A SQL string creates a permanent view that resolves its tables on every read. A DataFrame creates a
    session-scoped temporary view over the tables as they were when the DataFrame was created.
    """
    if isinstance(query, DataFrame):
        query.createOrReplaceTempView(name)
    elif spark.catalog.tableExists(name):
        # CREATE OR REPLACE drops the view first, which would make it briefly unavailable to readers.
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} AS {query}")


def build_parquet_table_ref(root: Folder, subdirs: Sequence[str]) -> str:
    """Build a SQL table reference to the Parquet files in the given subdirectories of ``root``."""
    return f"parquet.`{root.uri()}/{{{','.join(subdirs)}}}`"


def build_parquet_query(
    root: Folder, subdirs: Sequence[str], schema: StructType
) -> str:
    """Build a query for the ``schema`` columns of the Parquet files in ``subdirs``, or for no rows if it is empty."""
    if subdirs:
        return f"SELECT {', '.join(schema.names)} FROM {build_parquet_table_ref(root, subdirs)}"
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return f"SELECT {', '.join(null_columns)} WHERE false"

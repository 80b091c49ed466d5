"""Partition-based salting, which splits hot keys even when their rows are identical."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_SALT = "_lane"
NUM_PARTITION_SALTS = 1024


def with_partition_salt(df: DataFrame) -> DataFrame:
    """Add the ``PARTITION_SALT`` column: the input partition ID modulo ``NUM_PARTITION_SALTS``.

    A group too large for one task spans many partitions, so it gets many salt values, even if all its rows
    are duplicates. A retried task reads the same partition and assigns the same salt.
    """
    return df.withColumn(PARTITION_SALT, F.spark_partition_id() % NUM_PARTITION_SALTS)

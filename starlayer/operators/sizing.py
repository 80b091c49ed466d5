"""Estimate table size and key skew. All thresholds are derived from the Spark session's configuration."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.measures import total
from starlayer.sources.scratch import materialize

# Key frequencies are estimated from a 1-in-SAMPLE_STEP row sample.
SAMPLE_STEP = 100
# Estimated bytes per row in a task's sorts and hash tables, and per key (with its values) in a broadcast.
WORKING_ROW_BYTES = 256
BROADCAST_KEY_BYTES = 64


class KeyDistribution(NamedTuple):
    """A table's most frequent keys, limited to a broadcastable size, and the number of tasks its rows require."""

    frequent: DataFrame
    tasks: int


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, which is negative if disabled."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame based on its estimated size alone."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= broadcast_limit(df)


def is_large(df: DataFrame) -> bool:
    """Return whether any source is known to exceed one file split, making key skew analysis worthwhile.

    The results of that analysis are broadcast, so this is always false when broadcasting is disabled.
    """
    conf = _get_sql_conf(df)
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    max_partition_bytes = conf.filesMaxPartitionBytes()
    unknown_size = conf.defaultSizeInBytes()
    return broadcast_limit(df) > 0 and any(
        max_partition_bytes < size < unknown_size for size in leaf_sizes
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame so that operators that scan it more than once do not recompute it."""
    return materialize(df) if is_large(df) else df


def estimate_rows_per_task(df: DataFrame) -> int:
    """Estimate how many rows a task should sort or aggregate, using the file split size as its memory budget."""
    return max(_get_sql_conf(df).filesMaxPartitionBytes() // WORKING_ROW_BYTES, 1)


def estimate_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Estimate the key distribution from a sample, treating null as a regular key.

    Use the estimate only to tune execution; query results must never depend on it.
    """
    sample_df = df.select(*keys).sample(1 / SAMPLE_STEP, seed=0)
    key_counts_df = materialize(
        sample_df.groupBy(*keys).agg(F.count("*").alias("_seen"))
    )
    estimated_rows = key_counts_df.agg(total("_seen")).first()[0] * SAMPLE_STEP
    ranked_df = key_counts_df.filter("_seen > 1").orderBy(F.desc("_seen"), *keys)
    frequent_keys_df = materialize(
        ranked_df.limit(max(broadcast_limit(df) // BROADCAST_KEY_BYTES, 1)).select(
            *keys
        )
    )
    min_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return KeyDistribution(
        frequent_keys_df,
        max(estimated_rows // estimate_rows_per_task(df) + 1, min_tasks),
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()

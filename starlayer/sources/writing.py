"""Write partitioned Parquet without buffering a task's rows in memory.

By default, Spark sorts each task's rows by partition so that it needs only one open file. During that sort the rows
take about ten times their on-disk size and spill. Tasks that write our tables touch few partitions, so they can
keep one writer open per partition and skip the sort.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starlayer.session import session_settings

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Once a task reaches this many partitions, Spark falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16
# Each open file buffers a row group, so split Parquet's default row group size between them.
ROW_GROUP_BYTES = 128 * 2**20 // MAX_OPEN_FILES

_active_writes: WeakKeyDictionary[SparkSession, list[ExitStack]] = WeakKeyDictionary()
_lock = Lock()


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new folder, optionally partitioned by the ``partition_by`` column."""
    if partition_by is None:
        df.write.parquet(path)
        return
    with _concurrent_writers_enabled(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, partitionBy=partition_by
        )


@contextmanager
def _concurrent_writers_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers. The setting is session-wide, so only the last overlapping write restores it."""
    with _lock:
        active_overrides = _active_writes.setdefault(spark, [])
        conf_override = ExitStack()
        conf_override.enter_context(
            session_settings(spark, {OPEN_FILES_SETTING: str(MAX_OPEN_FILES)})
        )
        active_overrides.append(conf_override)
    try:
        yield
    finally:
        with _lock:
            active_overrides.pop().close()

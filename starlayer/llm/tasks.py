"""Run NumPy and Arrow code in Spark tasks, on batch slices small enough to fit in the CPU cache."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from starlayer.functions import as_column
from starlayer.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 << 20
# Spark's default Arrow batch of 10,000 rows suits numeric data but is far too large for text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "7m"

_PACKAGE_DIR = Path(__file__).parents[1]
_package_upload_lock = threading.Lock()
_applications_with_package: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to workers once per application."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _package_upload_lock:
        if (
            spark.sparkContext.applicationId in _applications_with_package
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_folder(spark, "package")
        folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{folder.name}.zip")
        _applications_with_package.add(spark.sparkContext.applicationId)


def release_memory() -> None:
    """Return unused memory to the OS at the end of a task. An idle worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batch(
    batch: pa.RecordBatch | pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of at most ``most_bytes`` bytes. A row over the limit is yielded whole, on its own."""
    if len(batch) > 1 and batch.nbytes > most_bytes:
        yield from slice_batch(batch.slice(0, len(batch) // 2), most_bytes)
        yield from slice_batch(batch.slice(len(batch) // 2), most_bytes)
    elif len(batch):
        yield batch


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``df``. It returns output columns with any number of rows."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, most_bytes):
                yield pa.record_batch(
                    list(func(*batch_slice.columns)), schema=arrow_schema
                )
        release_memory()

    return df.mapInArrow(process_batches, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Sequence], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which takes a slice of each input column and returns one value per row."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield pa.array(func(*batch_slice.flatten()), arrow_type)
        release_memory()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    struct_udf = F.arrow_udf(process_batches, spark_type).asNondeterministic()
    return lambda *columns: struct_udf(
        F.struct(
            *(as_column(column).alias(f"_{i}") for i, column in enumerate(columns))
        )
    )

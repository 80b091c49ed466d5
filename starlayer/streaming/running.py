"""Run streaming jobs and backfill them from existing tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlayer.plans.warehouse import Warehouse
from starlayer.sources.scratch import create_scratch_folder, scratch_scope

REPLAY_BATCHES = 3


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and its ID, checkpointed under ``job_name``.

    Scratch folders created during a micro-batch are cleaned up when it finishes.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_fn(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", warehouse.checkpoint(job_name)
    )


def catch_up(*writers: DataStreamWriter) -> None:
    """Run the jobs concurrently until all available data is processed, then stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    job: Callable[..., DataStreamWriter],
    tables: Mapping[str, DataFrame],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by passing it each table as a stream, using the table's key as the argument name.

    Rows are distributed round-robin across several batches of Parquet files. After each batch lands, the job
    resumes from its checkpoint, processes the available data and stops.
    """
    folders = {
        name: create_scratch_folder(df.sparkSession, "replay")
        for name, df in tables.items()
    }
    streams = {}
    for name, df in tables.items():
        batched_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % batches
        )
        batched_df.write.parquet(folders[name].path, partitionBy="delivery")
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        streams[name] = reader.parquet((folders[name] / "landing").create().path)

    writer = job(**streams)
    for batch_index in range(batches):
        for folder in folders.values():
            if f"delivery={batch_index}" in folder.names():
                folder.hand_over(
                    f"delivery={batch_index}", folder / f"landing/{batch_index}"
                )
        catch_up(writer)
    for folder in folders.values():
        folder.remove()

"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starlayer.sources.folders import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new shared directory, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    if scope_dir := _scope.get():
        return OwnFolder(scope_dir, f"{prefix}-")
    app_id = spark.sparkContext.applicationId
    root = get_checkpoint_root(spark)
    if (app_id, root) not in _application_folders:
        folder = OwnFolder(Folder(spark, root), f"starlayer-{app_id}-")
        folder.remove_at_exit()
        _application_folders[app_id, root] = folder.path
    return OwnFolder(Folder(spark, _application_folders[app_id, root]), f"{prefix}-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories created inside the ``with`` block, such as during one micro-batch."""
    with create_scratch_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize_to(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new directory as Parquet and read it back."""
    df.write.parquet(folder.path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage and read it back.

    This truncates the lineage. Unlike a checkpoint, Parquet supports column pruning and gives
    Spark accurate size statistics for deciding whether to broadcast.
    """
    return materialize_to(df, create_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    with create_scratch_folder(df.sparkSession, "staged") as folder:
        yield materialize_to(df, folder)


class IterationMaterializer:
    """Materializes each iteration of an iterative computation and deletes the previous iteration's output."""

    def __init__(self):
        self._folder: OwnFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The DataFrame returned by the previous call is no longer readable afterwards."""
        folder = create_scratch_folder(df.sparkSession, "pass")
        materialized_df = materialize_to(df, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df

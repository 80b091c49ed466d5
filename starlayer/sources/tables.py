"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job leaves an empty table. Here every write
goes to a new ``version=...`` folder and is committed by a metadata log entry listing the table's folders.
Readers never see a partial write, and a job can read the table it is overwriting.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starlayer.operators.conform import conform_to_schema
from starlayer.session import create_small_dataframe
from starlayer.sources.catalog import publish_view, build_parquet_query
from starlayer.sources.folders import Folder, MetadataLog, OwnFolder
from starlayer.sources.writing import write_parquet

Partitions = Collection[int | None]

_VERSION = "version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that splits a table into ``<name>=<value>`` folders by an integer SQL expression.

    ``gather`` rebalances rows before writing to limit the number of files per partition; skewed partitions
    are split across tasks. With only a few partitions, the shuffle is not worth the cost.
    """

    name: str
    expression: str
    gather: bool = True

    def folder_names(self, partitions: Partitions) -> set[str]:
        """Return the Hive-style folder names of the given partitions."""
        return {
            f"{self.name}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by the month of a date column, with a separate partition for null dates."""
    return Partitioning("month", f"year({date_column}) * 100 + month({date_column})")


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Hash-partition by ``key`` into a fixed number of buckets."""
    return Partitioning("bucket", f"pmod(hash({key}), {num_buckets})")


class Table:
    """A Parquet table with a declared schema. It is empty until first written and assumes a single writer.

    If ``sql_name`` is set, every commit also refreshes that catalog view. Streaming jobs pass their ``batch_id``
    to make writes idempotent: batches that are already committed are skipped. Written folders are tracked in
    ``own_folders``, which can be shared by the tables of one run.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partitioning: Partitioning | None = None,
        sql_name: str | None = None,
        own_folders: dict[str, OwnFolder] | None = None,
    ):
        self.folder = folder
        self.schema = schema.toNullable()
        self.partitioning = partitioning
        self.sql_name = sql_name
        self._journal = MetadataLog(folder / "_journal")
        self._own_folders = own_folders

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot."""
        return self._journal.latest().get("folders", [])

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later commits don't affect the result."""
        return self.read_folders(
            self.folders() if partitions is None else self._split_folders(partitions)[0]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders, whether or not they are committed."""
        spark = self.folder.spark
        if not folders:
            return create_small_dataframe(spark, [], self.schema)
        storage_schema = StructType([*self.schema, StructField(_VERSION, StringType())])
        reader = spark.read.schema(storage_schema).option("basePath", self.folder.path)
        return reader.parquet(
            *[f"{self.folder.path}/{name}" for name in folders]
        ).select(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values of ``df``. The result is bounded by the number of buckets or months."""
        return [
            row[0]
            for row in df.selectExpr(self.partitioning.expression).distinct().collect()
        ]

    def draft(self, df: DataFrame, carried_over: DataFrame | None = None) -> "Draft":
        """Stage rows without committing them.

        ``carried_over`` rows were read from this table, so they are already clustered by partition and skip the shuffle.
        """
        output_df = self._on_disk(df)
        if self.partitioning and self.partitioning.gather:
            output_df = output_df.hint("rebalance", self.partitioning.name)
        if carried_over is not None:
            output_df = self._on_disk(carried_over).unionByName(output_df)
        target = self._write(
            output_df, f"{_VERSION}=", self.partitioning and self.partitioning.name
        )
        folders = (
            [f"{target.name}/{name}" for name in target.names()]
            if self.partitioning
            else [target.name]
        )
        return Draft(self, target, folders)

    def adopt(self, source: OwnFolder, name: str) -> "Draft":
        """Stage existing Parquet files as a draft by moving the folder ``name`` out of ``source``."""
        if self.partitioning:
            raise ValueError(
                f"{self.folder.path} is partitioned and cannot take files as they are"
            )
        target = self._new_folder(f"{_VERSION}=")
        source.hand_over(name, target)
        return Draft(self, target, [target.name])

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        if not self.has_batch(batch_id):
            self.publish(self.draft(df).folders, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has_batch(batch_id):
            self.extend(self.draft(df), batch_id)

    def extend(self, draft: "Draft", batch_id: int | None = None) -> None:
        """Commit a draft as an append."""
        self.publish(self._folders_to_extend() + draft.folders, batch_id)

    def replace_partitions(
        self,
        partitions: Partitions,
        new_df: DataFrame,
        carried_over: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Clear ``partitions`` except for the ``carried_over`` rows, and add ``new_df``. Other files are untouched."""
        if not self.has_batch(batch_id):
            _, unchanged_folders = self._split_folders(partitions)
            self.publish(
                unchanged_folders + self.draft(new_df, carried_over).folders, batch_id
            )

    def compact(self) -> None:
        """Rewrite the table to merge the small folders left by appends. Its streaming job can resume afterwards."""
        self.replace(self.read())

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._journal.latest().get(
            "batch_id", -1
        )

    def publish(self, folders: Sequence[str], batch_id: int | None = None) -> None:
        """Commit ``folders`` as the table's current snapshot."""
        log_entry = {
            **self._journal.latest(),
            "folders": list(folders),
            "partitioning": self._layout(),
        }
        self._journal.add(
            log_entry if batch_id is None else {**log_entry, "batch_id": batch_id}
        )
        self.register()

    def register(self) -> None:
        """Point the table's catalog view, if it has one, at the current snapshot."""
        if self.sql_name:
            publish_view(self.folder.spark, self.sql_name, self._query(self.folders()))

    def retired_folders(self) -> list[str]:
        """Return the paths of unreferenced versions. They are safe to delete once no job reads or writes them."""
        active_versions = {name.partition("/")[0] for name in self.folders()}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if name not in active_versions
        ]

    def remove_own_retired(self) -> list[str]:
        """Delete only the unreferenced versions tracked in ``own_folders``, and return the paths of the rest."""
        for path in self.retired_folders():
            if path in (self._own_folders or {}):
                self._own_folders.pop(path).remove()
        return self.retired_folders()

    def _new_folder(self, prefix: str) -> OwnFolder:
        target = OwnFolder(self.folder, prefix)
        if self._own_folders is not None:
            self._own_folders[target.path] = target
        return target

    def _write(
        self, df: DataFrame, prefix: str, partition_by: str | None = None
    ) -> OwnFolder:
        target = self._new_folder(prefix)
        try:
            write_parquet(df, target.path, partition_by)
        except Exception:
            target.remove()
            raise
        return target

    def _query(self, folders: Sequence[str]) -> str:
        return build_parquet_query(self.folder, folders, self.schema)

    def _on_disk(self, df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(df, self.schema, max_length=None)
        if self.partitioning:
            conformed_df = conformed_df.withColumn(
                self.partitioning.name, F.expr(self.partitioning.expression)
            )
        return conformed_df

    def _layout(self) -> str | None:
        return self.partitioning and self.partitioning.expression

    def _folders_to_extend(self) -> list[str]:
        log_entry = self._journal.latest()
        if log_entry and log_entry["partitioning"] != self._layout():
            raise ValueError(
                f"{self.folder.path} is partitioned by {log_entry['partitioning']}, not by {self._layout()}; "
                "reload it in full to change that"
            )
        return log_entry.get("folders", [])

    def _split_folders(self, partitions: Partitions) -> tuple[list[str], list[str]]:
        partition_names = self.partitioning.folder_names(partitions)
        matched, unmatched = [], []
        for folder in self._folders_to_extend():
            (
                matched if folder.partition("/")[2] in partition_names else unmatched
            ).append(folder)
        return matched, unmatched


@dataclass(frozen=True)
class Draft:
    """A staged write that is not visible to readers until it is committed."""

    table: Table
    location: OwnFolder
    folders: list[str]

    def count(self) -> int:
        """Return the number of staged rows."""
        return self.table.read_folders(self.folders).count()

    def publish(self) -> None:
        """Commit the staged rows, overwriting the table."""
        self.table.publish(self.folders)

    def discard(self) -> None:
        """Delete the staged files without committing them."""
        self.location.remove()


def full_refresh(df: DataFrame, table: Table) -> int:
    """Overwrite the table and return its new row count. A failed write leaves the existing data intact."""
    table.replace(df)
    return table.read().count()


def copy_table(source: Table, target: Table, columns: Sequence[str]) -> int:
    """Overwrite ``target`` with the given columns of ``source``, setting its other columns to null."""
    null_columns = [
        F.lit(None).alias(name) for name in target.schema.names if name not in columns
    ]
    return full_refresh(source.read().select(*columns, *null_columns), target)

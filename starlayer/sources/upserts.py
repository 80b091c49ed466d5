"""Upsert into stored tables by key, using null-safe key matching.

Changes concentrated in a few partitions, such as new orders in a few months, rewrite those partitions
(copy-on-write). Master data changes are spread evenly across hash buckets, where that would rewrite the whole
table, so they are written as patches instead (merge-on-read).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.conform import conform_to_schema
from starlayer.operators.joins import (
    can_broadcast,
    semi_join,
    anti_join,
    split_possible_matches,
)
from starlayer.operators.sizing import is_large
from starlayer.sources.catalog import build_parquet_table_ref
from starlayer.sources.patches import (
    MOST_PATCHES,
    build_patch,
    patch_schema,
    patched,
    build_patched_sql,
)
from starlayer.sources.tables import Draft, Partitions, Table

_PATCH_PREFIX = "patch="


def replace_groups(
    table: Table,
    keys_df: DataFrame,
    rows: DataFrame,
    partitions: Partitions,
    batch_id: int | None = None,
) -> None:
    """Atomically delete the existing rows that match ``keys_df`` and insert ``rows``.

    ``partitions`` must include every partition with a deleted or inserted row. If the keys can be broadcast,
    retained rows are copied without a shuffle. Otherwise the join shuffles them and they are rebalanced with the
    new rows, so large tables are pre-filtered and only possible matches enter the join.
    """
    existing_df = table.read(partitions)
    unchanged_df = None
    if can_broadcast(keys_df):
        unchanged_df = anti_join(existing_df, keys_df, nulls_match=True)
    else:
        if is_large(existing_df):
            existing_df, unchanged_df = split_possible_matches(existing_df, keys_df)
        rows = anti_join(existing_df, keys_df, nulls_match=True).union(
            rows.select(*existing_df.columns)
        )
    table.replace_partitions(
        partitions, rows, carried_over=unchanged_df, batch_id=batch_id
    )


class KeyedTable(Table):
    """A merge-on-read table patched by ``key``, a SQL expression that must determine the partition."""

    def __init__(self, *args, key: str):
        super().__init__(*args)
        self.key = key

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        folders = self.folders()
        if partitions is None:
            return self.read_folders(folders)
        df = self.read_folders(
            self._split_folders(partitions)[0] + _patch_folders(folders)
        )
        partition = F.expr(self.partitioning.expression)
        return df.filter(
            partition.isin(list(partitions))
            | (partition.isNull() & F.lit(None in partitions))
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        base_df = super().read_folders(_base_folders(folders))
        paths = [f"{self.folder.path}/{name}" for name in _patch_folders(folders)]
        if not paths:
            return base_df
        return patched(
            base_df,
            self.folder.spark.read.schema(patch_schema(self.schema)).parquet(*paths),
            self.key,
        )

    def rows_like(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``rows``, reading only the relevant partitions."""
        existing_df = self.read(
            self.partitions_of(rows) if self.partitioning else None
        ).withColumn("_key", F.expr(self.key))
        keys_df = rows.select(F.expr(self.key).alias("_key"))
        return semi_join(existing_df, keys_df, nulls_match=True, few=True).drop("_key")

    def patch(
        self, keys_df: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically replace the rows matching ``keys_df`` with ``rows``. ``keys_df`` holds only the key columns."""
        if self.has_batch(batch_id):
            return
        if len(_patch_folders(self.folders())) >= MOST_PATCHES:
            self.compact()
        folders = self._folders_to_extend()
        conformed_df = conform_to_schema(rows, self.schema, max_length=None)
        patch_folder = self._write(
            build_patch(keys_df, conformed_df, len(_patch_folders(folders)) + 1),
            _PATCH_PREFIX,
        )
        self.publish([*folders, patch_folder.name], batch_id)

    def upsert(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``merge_fn`` to the existing rows that match ``keys_df`` and replace them with the result."""
        if not self.has_batch(batch_id):
            self.patch(keys_df, merge_fn(self.rows_like(keys_df)), batch_id)

    def extend(self, draft: Draft, batch_id: int | None = None) -> None:
        self._absorb_patches()
        super().extend(draft, batch_id)

    def replace_partitions(self, *args, **kwargs) -> None:
        self._absorb_patches()
        super().replace_partitions(*args, **kwargs)

    def _absorb_patches(self) -> None:
        """Compact any patches, since rows written outside a patch would be treated as older than all of them."""
        if _patch_folders(self.folders()):
            self.compact()

    def _query(self, folders: Sequence[str]) -> str:
        base_sql = super()._query(_base_folders(folders))
        if not _patch_folders(folders):
            return base_sql
        return build_patched_sql(
            base_sql,
            build_parquet_table_ref(self.folder, _patch_folders(folders)),
            self.key,
            self.schema.names,
        )


def _patch_folders(folders: Sequence[str]) -> list[str]:
    return [name for name in folders if name.startswith(_PATCH_PREFIX)]


def _base_folders(folders: Sequence[str]) -> list[str]:
    return [name for name in folders if not name.startswith(_PATCH_PREFIX)]

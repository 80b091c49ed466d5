"""Atomic snapshots of multiple Parquet tables that must stay consistent with each other.

All tables are written to one new directory and committed with a single metadata log record. Later changes can be
written as patches, which also use one directory for all tables.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starlayer.session import run_concurrently
from starlayer.sources.folders import Folder, MetadataLog, OwnFolder
from starlayer.sources.patches import MOST_PATCHES, build_patch, patch_schema, patched
from starlayer.sources.writing import write_parquet

Tables = dict[str, DataFrame]


class Change(NamedTuple):
    """New ``rows`` that replace existing rows whose ``key``, a SQL expression, appears in ``replaced``."""

    key: str
    replaced: DataFrame
    rows: DataFrame


class SnapshotStore:
    """Manages the snapshots in one directory. ``partition_by`` optionally maps table names to partition columns."""

    def __init__(self, folder: Folder, partition_by: Mapping[str, str] | None = None):
        self.folder = folder
        self.partition_by = partition_by or {}
        self._journal = MetadataLog(folder / "_journal")

    def exists(self) -> bool:
        """Return whether a committed snapshot exists."""
        return bool(self._journal.latest())

    def read(self) -> Tables:
        """Read the tables of the latest committed snapshot. The result is isolated from later commits."""
        commit = self._journal.latest()
        if not commit:
            raise LookupError(f"Nothing is stored in {self.folder.path}")
        return self._tables(commit)

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest snapshot."""
        return self._journal.latest().get("notes", {})

    def replace(
        self, tables: Tables, validate: Callable[[Tables], None] | None = None, **notes
    ) -> None:
        """Write a new snapshot. ``validate`` receives the written tables before the commit and can raise to abort it."""
        schemas = {
            name: df.schema.toNullable().jsonValue() for name, df in tables.items()
        }
        target_dir = OwnFolder(self.folder, "snapshot-")
        commit = {"snapshot": target_dir.name, "schemas": schemas, "notes": notes}
        self._publish(commit, target_dir, tables, self.partition_by, validate)

    def patch(self, changes: Mapping[str, Change], **notes) -> None:
        """Atomically apply key-level changes across tables. Data is rewritten only when compaction is due."""
        if (
            max(map(len, self._journal.latest().get("patches", {}).values()), default=0)
            >= MOST_PATCHES
        ):
            self.replace(self.read(), **self.notes())
        commit = self._journal.latest()
        target_dir = OwnFolder(self.folder, "patch-")
        patches = {}
        for name, (key_expr, replaced_keys_df, new_rows_df) in changes.items():
            patch_dirs = commit.setdefault("patches", {}).setdefault(name, [])
            patch_dirs.append(target_dir.name)
            commit.setdefault("keys", {})[name] = key_expr
            patches[name] = build_patch(
                replaced_keys_df,
                new_rows_df.to(StructType.fromJson(commit["schemas"][name])),
                len(patch_dirs),
            )
        self._publish(commit | {"notes": self.notes() | notes}, target_dir, patches, {})

    def _publish(
        self,
        commit: dict,
        target_dir: OwnFolder,
        tables: Tables,
        partition_by: Mapping[str, str],
        validate=None,
    ) -> None:
        write_jobs = [
            partial(
                write_parquet, df, f"{target_dir.path}/{name}", partition_by.get(name)
            )
            for name, df in tables.items()
        ]
        try:
            run_concurrently(self.folder.spark, write_jobs)
            if validate:
                validate(self._tables(commit))
        except Exception:
            target_dir.remove()
            raise
        self._journal.add(commit)

    def _tables(self, commit: dict) -> Tables:
        spark, tables = self.folder.spark, {}
        for name, schema_json in commit["schemas"].items():
            schema = StructType.fromJson(schema_json)
            tables[name] = spark.read.schema(schema).parquet(
                f"{self.folder.path}/{commit['snapshot']}/{name}"
            )
            if patch_paths := [
                f"{self.folder.path}/{patch_dir}/{name}"
                for patch_dir in commit.get("patches", {}).get(name, [])
            ]:
                patches_df = spark.read.schema(patch_schema(schema)).parquet(
                    *patch_paths
                )
                tables[name] = patched(tables[name], patches_df, commit["keys"][name])
        return tables

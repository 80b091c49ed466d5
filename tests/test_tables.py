"""Tests for table storage and scratch space."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starlayer.schemas import BIGINT, TEXT, columns
from starlayer.session import session_settings, create_small_dataframe
from starlayer.sources import upserts
from starlayer.sources.folders import Folder, MetadataLog
from starlayer.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationMaterializer,
    materialize,
    get_checkpoint_root,
    staged,
)
from starlayer.sources.tables import Partitioning, Table, full_refresh
from starlayer.sources.upserts import KeyedTable, replace_groups
from starlayer.sources.writing import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    _concurrent_writers_enabled,
)
from tests.support import row_multiset, recorded_plans

SCHEMA = columns(id=BIGINT, name=TEXT)
TENS_PARTITIONING = Partitioning("tens", "int(id div 10)")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table"))


def rows(spark, *values):
    return create_small_dataframe(spark, values, SCHEMA)


def overwrite_by_id(table, updates_df):
    replace_groups(
        table, updates_df.select("id"), updates_df, table.partitions_of(updates_df)
    )


def test_full_refresh_overwrites_existing_rows(spark, folder):
    table = Table(folder, SCHEMA)
    assert table.read().collect() == []
    assert [full_refresh(rows(spark, (1, "a"), (1, "a")), table) for _ in range(2)] == [
        2,
        2,
    ]
    assert len(table.retired_folders()) == 1


def test_failed_write_preserves_existing_rows_and_leaves_no_orphan_files(spark, folder):
    table = Table(folder, SCHEMA)
    table.replace(rows(spark, (1, "a")))
    failing_df = spark.range(0, 100, 1, 4).withColumn(
        "name", F.when(F.col("id") == 99, F.raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df)
    assert table.read().collect() == [(1, "a")]
    assert table.retired_folders() == []


def test_readers_have_snapshot_isolation(spark, folder):
    table = Table(folder, SCHEMA)
    table.replace(rows(spark, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (snapshot_df.collect(), Table(folder, SCHEMA).read().collect()) == (
        [(1, "a")],
        [(2, "a")],
    )


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = Table(folder, SCHEMA)
    for batch_id in (0, 0, 1, 1):
        table.append(rows(spark, (batch_id, "a")), batch_id)
    assert row_multiset(table.read()) == Counter([(0, "a"), (1, "a")])


def test_compaction_preserves_rows_and_last_batch_id(spark, folder):
    table = Table(folder, SCHEMA)
    for batch_id in range(3):
        table.append(rows(spark, (batch_id, "a")), batch_id)
    table.compact()
    table.append(rows(spark, (2, "a")), batch_id=2)
    assert row_multiset(table.read()) == Counter([(0, "a"), (1, "a"), (2, "a")])
    assert len(table.retired_folders()) == 3


def test_metadata_log_returns_latest_entry_and_ignores_partial_writes(folder):
    metadata_log = MetadataLog(folder / "[odd] {name}")
    assert metadata_log.latest() == {}
    for number in range(12):
        metadata_log.add({"number": number})
    (Path(metadata_log.folder.path) / "_0000000013.json.abandoned").write_text("{")
    assert metadata_log.latest() == {"number": 11}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upsert_rewrites_only_affected_partitions(spark, folder, broadcast_limit):
    table = Table(folder, SCHEMA, TENS_PARTITIONING)
    table.replace(rows(spark, (1, "a"), (2, "b"), (11, "c"), (None, "d")))
    unaffected_files = table.read([1]).inputFiles()
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        overwrite_by_id(table, rows(spark, (2, "B"), (None, "D"), (21, "e")))
    assert row_multiset(table.read()) == Counter(
        [(1, "a"), (2, "B"), (11, "c"), (None, "D"), (21, "e")]
    )
    assert table.read([1]).inputFiles() == unaffected_files


@pytest.mark.parametrize("partitions", [0, 3, 3 * MAX_OPEN_FILES])
def test_unsorted_input_writes_one_file_per_partition_without_sort_in_plan(
    spark, folder, partitions
):
    table = Table(folder, SCHEMA, Partitioning("tens", "int(id div 10)", gather=False))
    input_rows = [
        (tens * 10 or None, name)
        for name in ("a", None, "", "a")
        for tens in range(partitions)
    ]
    with recorded_plans(spark) as plans:
        table.replace(rows(spark, *input_rows).coalesce(1))
    (write_plan,) = [plan for plan in plans if "WriteFiles" in plan]
    assert "Sort" not in write_plan
    assert (
        row_multiset(table.read()) == Counter(input_rows)
        and len(table.read().inputFiles()) == partitions
    )
    assert row_multiset(table.read([None, 1])) == Counter(
        row for row in input_rows if row[0] in (None, 10)
    )


def test_concurrent_writers_conf_is_restored_after_last_overlapping_write(spark):
    first = _concurrent_writers_enabled(spark)
    second = _concurrent_writers_enabled(spark)
    with session_settings(spark, {OPEN_FILES_SETTING: "2"}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
        assert spark.conf.get(OPEN_FILES_SETTING) == "2"


def test_failed_partitioned_write_restores_session_conf(spark, folder):
    with pytest.raises(Exception, match="broken"):
        Table(folder, SCHEMA, TENS_PARTITIONING).replace(
            spark.range(1).withColumn("name", F.raise_error("broken"))
        )
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_update_with_mismatched_partitioning_raises(spark, folder):
    Table(folder, SCHEMA).replace(rows(spark, (1, "a")))
    with pytest.raises(ValueError, match="reload it in full"):
        overwrite_by_id(Table(folder, SCHEMA, TENS_PARTITIONING), rows(spark, (1, "b")))


def test_catalog_entry_reflects_every_write(spark, folder):
    table = Table(folder, SCHEMA, TENS_PARTITIONING, sql_name="default.followed")
    table.register()
    assert spark.table("followed").dtypes == [("id", "bigint"), ("name", "string")]
    table.replace(rows(spark, (1, "a"), (11, "b")))
    overwrite_by_id(table, rows(spark, (11, "c")))
    assert row_multiset(spark.sql("SELECT * FROM followed")) == Counter(
        [(1, "a"), (11, "c")]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_patching_all_partitions_does_not_rewrite_base_files(
    spark, folder, broadcast_limit
):
    table = KeyedTable(folder, SCHEMA, TENS_PARTITIONING, "default.patched", key="id")
    table.replace(rows(spark, (1, "a"), (1, "a"), (2, "b"), (11, "c"), (None, "d")))
    base_files = set(table.read().inputFiles())
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        changes = {
            (1, 11, None): [(1, "A"), (11, "C"), (None, "D")],
            (11, 1, 21): [(21, "e"), (1, "x"), (1, "x")],
        }
        for ids, new_rows in changes.items():
            table.patch(
                rows(spark, *zip(ids, "???")).select("id"), rows(spark, *new_rows)
            )
        expected_rows = Counter([(1, "x"), (1, "x"), (2, "b"), (None, "D"), (21, "e")])
        assert (
            row_multiset(table.read())
            == row_multiset(spark.table("patched"))
            == expected_rows
        )
        assert row_multiset(table.read([1, 2, None])) == Counter(
            [(None, "D"), (21, "e")]
        )
    assert base_files < set(table.read().inputFiles()) and not table.retired_folders()


def test_patches_are_compacted_at_limit_or_on_append(spark, folder, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_PATCHES", 2)
    table = KeyedTable(folder, SCHEMA, key="id")
    for batch_id, name in [(0, "a"), (1, "b"), (2, "c"), (2, "again")]:
        table.upsert(
            rows(spark, (1, name)).select("id"),
            lambda existing_df: existing_df.union(rows(spark, (1, name))),
            batch_id,
        )
    assert len(table.folders()) == 2
    table.append(rows(spark, (1, "d")))
    assert row_multiset(table.read()) == Counter((1, name) for name in "abcd")


def test_iteration_materializer_deletes_previous_iteration_files(spark):
    materializer = IterationMaterializer()
    first_df = materializer.store(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert materializer.store(first_df.filter("id > 0")).count() == 2 and not any(
        map(Path.exists, files)
    )


def test_staging_uses_checkpoint_directory_and_deletes_only_staged_files(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    materialized_files = get_input_paths(materialize(spark.range(3)))
    with staged(spark.range(3)) as staged_df:
        staged_files = get_input_paths(staged_df)
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for file in materialized_files + staged_files
    )
    assert {file.exists() for file in materialized_files} == {True}
    assert {file.exists() for file in staged_files} == {False}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))

"""Tests for warehouse maintenance jobs: incremental star updates, restatements, quality gates and purges."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starlayer.plans import purge
from starlayer.plans.from_extracts import create_loaded_warehouse, read_deltas
from starlayer.plans.gold import build_star_schema
from starlayer.plans.silver import load_silver
from starlayer.plans.snapshots import store_star, read_latest_star
from starlayer.plans.star_update import apply_deltas
from starlayer.plans.warehouse import Warehouse
from starlayer.quality import gate
from starlayer.quality.suites import read_check_findings
from starlayer.reports.restatement import (
    GROUP,
    restate,
    restatements,
    write_summary,
    read_summary,
)
from starlayer.schemas import BRONZE_SCHEMAS, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starlayer.session import create_small_dataframe
from starlayer.sources import snapshots
from starlayer.sources.extracts import RUN_TIME, read_extract_layer
from starlayer.sources.snapshots import Change, SnapshotStore
from tests.support import assert_same_table, row_multiset, column, expected


def interrupt(*arguments, **options):
    raise InterruptedError


def collect_tables(tables: dict) -> dict:
    return {name: row_multiset(df) for name, df in tables.items()}


def test_star_update_is_resumable_idempotent_and_preserves_files_and_keys(
    spark, small_extracts, monkeypatch
):
    warehouse = create_loaded_warehouse(spark, small_extracts)
    deltas = read_deltas(spark, small_extracts)
    store_star(warehouse, build_star_schema(warehouse.read_silver))
    old_star = read_latest_star(warehouse)
    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr(SnapshotStore, "patch", interrupt)
        apply_deltas(warehouse, deltas, RUN_TIME)
    assert collect_tables(vars(read_latest_star(warehouse))) == collect_tables(
        vars(old_star)
    )

    results = apply_deltas(warehouse, deltas, RUN_TIME)
    new_star = read_latest_star(warehouse)
    expected_sales = expected(small_extracts, "sales_after_deltas")
    assert_same_table(
        new_star.flat_sales(expected_sales.column_names)
        .select(expected_sales.column_names)
        .toArrow(),
        expected_sales,
    )
    assert [result.passed for result in results[:2]] == [True, True]
    assert (
        read_check_findings(warehouse, "fact_links")
        .dropna(subset=["customer_key", "product_key"])
        .isEmpty()
    )
    assert set(old_star.fact_sales.inputFiles()) < set(new_star.fact_sales.inputFiles())
    for old_df, new_df in (
        (old_star.dim_customers, new_star.dim_customers),
        (old_star.dim_products, new_star.dim_products),
    ):
        unchanged_rows = row_multiset(old_df.select(old_df.columns[1:])) & row_multiset(
            new_df.select(new_df.columns[1:])
        )
        assert (
            (row_multiset(old_df) & row_multiset(new_df)).total()
            == unchanged_rows.total()
            > 0
        )

    apply_deltas(warehouse, deltas, RUN_TIME)
    assert collect_tables(vars(read_latest_star(warehouse))) == collect_tables(
        vars(new_star)
    )


def test_snapshot_compaction_preserves_rows_and_metadata(spark, warehouse, monkeypatch):
    monkeypatch.setattr(snapshots, "MOST_PATCHES", 2)
    store = SnapshotStore(warehouse.root / "store")
    store.replace(
        {"numbers": spark.range(5).selectExpr("id", "0 AS value")}, note="kept"
    )
    for value in (1, 2, 3):
        changed_keys_df = spark.range(value, 5)
        store.patch(
            {
                "numbers": Change(
                    "id",
                    changed_keys_df,
                    changed_keys_df.filter("id < 4").selectExpr(
                        "id", f"{value} AS value"
                    ),
                )
            }
        )
    assert sorted(store.read()["numbers"].collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert store.notes() == {"note": "kept"}


def test_restatement_is_resumable_and_idempotent(spark, awkward_extracts, monkeypatch):
    warehouse = create_loaded_warehouse(spark, awkward_extracts)
    deltas = read_deltas(spark, awkward_extracts)
    write_summary(warehouse)
    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr(SnapshotStore, "replace", interrupt)
        restate(warehouse, deltas, RUN_TIME)

    resumed_df = restate(warehouse, {}, RUN_TIME)
    assert_same_table(
        resumed_df.toArrow(), expected(awkward_extracts, "sales_restatement")
    )
    summary_rows = row_multiset(read_summary(warehouse))
    assert summary_rows == row_multiset(
        resumed_df.filter("new_rows > 0").select(*GROUP, "new_rows", "new_amount")
    )

    rerun_df = restate(warehouse, deltas, RUN_TIME)
    assert row_multiset(read_summary(warehouse)) == summary_rows
    assert set(row_multiset(rerun_df.select("order_effect", "master_effect"))) == {
        (0, 0)
    }
    assert (
        restatements(warehouse).read().count() == resumed_df.count() + rerun_df.count()
    )


def test_quality_gate_blocks_publish_when_checks_fail(
    spark, warehouse, small_extracts, monkeypatch
):
    raw_layer = read_extract_layer(spark, small_extracts)
    gate.validate_and_publish(warehouse, RUN_TIME, raw_layer)
    tables = gate.read_gated_tables(warehouse)
    for dim_name, quarantine_name in (
        ("dim_customers", "held_customers"),
        ("dim_products", "held_products"),
    ):
        combined_df = tables[dim_name].union(tables[quarantine_name].drop("reasons"))
        assert_same_table(combined_df.toArrow(), expected(small_extracts, dim_name))
        assert all(column(tables[quarantine_name], "reasons"))

    original_judge_sales = gate._judge_sales
    corrupt_key_kwargs = {
        "to_replace": list(range(50)),
        "value": -1,
        "subset": "product_key",
    }
    monkeypatch.setattr(
        gate,
        "_judge_sales",
        lambda *args: original_judge_sales(*args).replace(**corrupt_key_kwargs),
    )
    with pytest.raises(gate.GateClosed, match="fact_links"):
        gate.validate_and_publish(warehouse, RUN_TIME, raw_layer)
    assert sorted(
        gate.read_gated_tables(warehouse)["fact_sales"].inputFiles()
    ) == sorted(tables["fact_sales"].inputFiles())


# Synthetic customers. Customer 1 is past retention based on their creation date, and customer 2 based on
# their only order. Customer 3 shares a customer number with customer 2.
PEOPLE = {
    CUSTOMERS: [
        (1, "gone1", "Gone", "Gone", "S", "F", date(2021, 12, 31)),
        (2, "gone2", "Gone", "Gone", "S", "F", None),
        (2, "K3", "Gone", "Gone", "S", "F", None),
        (3, "k3 ", "Ann", "Lee", "S", "F", date(2020, 1, 1)),
        (4, "K4", "Bo", "Ek", "S", "M", None),
    ],
    SALES: [
        ("O1", "P", 2, 20210105, 0, 0, 1, 1, 1),
        ("O2", "P", 3, 20220101, 0, 0, 1, 1, 1),
    ],
    DEMOGRAPHICS: [("NASGONE1", None, "F"), ("NASK3", None, "F")],
    LOCATIONS: [("gone-2", "DE"), (None, "US")],
}


def load_people(warehouse: Warehouse) -> None:
    for name, rows in PEOPLE.items():
        warehouse.bronze(name).replace(
            create_small_dataframe(warehouse.spark, rows, BRONZE_SCHEMAS[name])
        )
    load_silver(warehouse, RUN_TIME).raise_error()


def files_with_erased_people(warehouse: Warehouse) -> list[Path]:
    files = Path(warehouse.root.path).rglob("*.parquet")
    return [
        file
        for file in files
        if "gone" in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]


def test_resumed_purge_removes_expired_customers_from_all_files(warehouse, monkeypatch):
    load_people(warehouse)
    original_drop_customers = purge._drop_customers

    def interrupt_at_bronze(table, customer_ids):
        if "/bronze/" in table.folder.path:
            raise InterruptedError
        original_drop_customers(table, customer_ids)

    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr(purge, "_drop_customers", interrupt_at_bronze)
        purge.purge_customers(warehouse, date(2022, 1, 1))

    assert (
        purge.purge_customers(warehouse, date(2022, 1, 1))
        == []
        == files_with_erased_people(warehouse)
    )
    for read_table in (warehouse.read_bronze, warehouse.read_silver):
        assert sorted(column(read_table(CUSTOMERS), "cst_id")) == [3, 4]
        assert sorted(
            read_table(SALES).select("sls_ord_num", "sls_cust_id").collect()
        ) == [("O1", None), ("O2", 3)]
        assert (
            read_table(DEMOGRAPHICS).count(),
            column(read_table(LOCATIONS), "cid"),
        ) == (1, [None])

    folders_before = [warehouse.silver(name).folders() for name in BRONZE_SCHEMAS]
    purge.purge_customers(warehouse, date(2022, 1, 1))
    assert [
        warehouse.silver(name).folders() for name in BRONZE_SCHEMAS
    ] == folders_before


def test_purge_reports_files_from_earlier_runs_without_deleting_them(spark, warehouse):
    load_people(warehouse)
    store_star(warehouse, build_star_schema(warehouse.read_silver))
    files_before = files_with_erased_people(warehouse)
    unpurged_paths = purge.purge_customers(
        Warehouse(spark, warehouse.root.path), date(2022, 1, 1)
    )
    assert sorted(files_with_erased_people(warehouse)) == sorted(files_before)
    assert all(any(map(file.is_relative_to, unpurged_paths)) for file in files_before)

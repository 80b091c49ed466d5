"""Tests that streaming jobs give the same result when a micro-batch fails after writing and is replayed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starlayer.schemas import LOCATIONS
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize
from starlayer.sources.tables import Table
from starlayer.streaming import ingest, queries, running
from tests.made_up import write_feed_file
from tests.support import assert_same_table, column, expected


@pytest.fixture
def interruptions(monkeypatch):
    """Fail a job once per table, after the table commits batch 1 but before Spark checkpoints it."""
    interrupted_paths = set()
    original_publish = Table.publish
    original_catch_up = running.catch_up

    def publish_then_fail(table, folders, batch_id=None):
        original_publish(table, folders, batch_id)
        if batch_id == 1 and table.folder.path not in interrupted_paths:
            interrupted_paths.add(table.folder.path)
            raise InterruptedError("stopped by the test")

    def catch_up_with_retry(*writers):
        try:
            original_catch_up(*writers)
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            catch_up_with_retry(*writers)

    monkeypatch.setattr(Table, "publish", publish_then_fail)
    monkeypatch.setattr(running, "catch_up", catch_up_with_retry)
    return interrupted_paths


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_fact_sales,
        queries.stream_distinct_sales,
        queries.stream_daily_sales,
        queries.stream_sales_quality,
        queries.stream_latest_customers,
        queries.stream_product_versions,
        queries.stream_customer_integration,
    ],
)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_extracts, interruptions, query
):
    result = query(spark, awkward_extracts).toArrow()
    assert interruptions
    assert_same_table(result, expected(awkward_extracts, query.__name__))


def test_files_are_validated_independently_and_loaded_exactly_once(
    warehouse, tmp_path, interruptions
):
    job = ingest.ingest_feed(
        warehouse, LOCATIONS, str(tmp_path / LOCATIONS), max_errors=1
    )
    # Synthetic files; the lines without a comma are intentionally malformed.
    file_batches = [
        {"a.csv": ["K1,DE", "broken"]},
        {
            "b.csv": ["K2,DE", "broken", "broken"],
            "c.csv": ["K3,US", "K3,US"],
            "d.csv": [],
        },
        {},
    ]
    for files in file_batches:
        for name, lines in files.items():
            write_feed_file(tmp_path, LOCATIONS, name, lines)
        running.catch_up(job)

    assert len(interruptions) == 3
    assert sorted(ingest.read_file_ledger(warehouse).drop("feed").collect()) == [
        ("a.csv", "loaded", 1, 1),
        ("b.csv", "refused", 0, 2),
        ("c.csv", "loaded", 2, 0),
        ("d.csv", "loaded", 0, 0),
    ]
    assert sorted(column(warehouse.read_bronze(LOCATIONS), "cid")) == ["K1", "K3", "K3"]
    assert warehouse.rejected_lines(LOCATIONS).read().count() == 3


def test_scratch_files_are_cleaned_up_after_each_batch(spark, warehouse):
    scratch_files = []

    def materialize_batch(batch_df, batch_id):
        assert not any(map(Path.exists, scratch_files))
        for materialized_df in [
            materialize(batch_df),
            *run_concurrently(spark, [lambda: materialize(batch_df)]),
        ]:
            scratch_files.extend(
                Path(uri.removeprefix("file://"))
                for uri in materialized_df.inputFiles()
            )

    running.replay(
        lambda rows: running.for_each_batch(rows, warehouse, "job", materialize_batch),
        {"rows": spark.range(30)},
    )
    assert scratch_files and not any(map(Path.exists, scratch_files))

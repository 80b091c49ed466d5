"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plain_sql import load_plain_sql
from starlayer.schemas import EXTRACT_SCHEMAS


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in row order."""
    return [row[name] for row in df.collect()]


def expected(
    data_dir: str, statement_name: str, query: str = "FROM result"
) -> pa.Table:
    """Run the named plain SQL statement on the extracts in DuckDB, then run ``query`` on its ``result`` table."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        connection.sql(f"CREATE TABLE result AS {load_plain_sql(statement_name)}")
        return connection.sql(query).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_table(actual: pa.Table, reference: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats approximately."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    assert arrow_to_tuples(actual.select(exact_columns)) == arrow_to_tuples(
        reference.select(exact_columns)
    )
    for name in float_columns:
        assert actual[name].to_numpy() == pytest.approx(
            reference[name].to_numpy(), rel=1e-9, nan_ok=True
        )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of each query run in the ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(200)
        return [latest.apply(i) for i in range(latest.size())]

    last_id = max(
        (execution.executionId() for execution in get_executions()), default=-1
    )
    yield plans
    new_plans = [
        execution.physicalPlanDescription()
        for execution in get_executions()
        if execution.executionId() > last_id
    ]
    plans += [plan.partition("== Initial Plan ==")[0] for plan in new_plans]


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return [
        count
        for _, count in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

"""Shared bronze and silver load orchestration: write, validate, publish, journal and restart."""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starlayer.plans.warehouse import Warehouse
from starlayer.session import run_concurrently, create_small_dataframe
from starlayer.sources.tables import Draft

LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"

LOAD_RESULT_SCHEMA = (
    "step int, table_name string, status string, rows_read bigint, rows_written bigint, "
    "rows_rejected bigint, seconds double, error string"
)

# Interval between requests to cancel the Spark jobs of tables ordered after a failed table.
CANCEL_INTERVAL_SECONDS = 0.1

log = logging.getLogger(__name__)


class LoadFailedError(Exception):
    """Raised when a load stops before all of its tables are loaded."""


@dataclass(frozen=True)
class WriteAttempt:
    """Staged, unpublished output for one table. A failed attempt may still include a quarantine draft."""

    drafts: Sequence[Draft] = ()
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    seconds: float = 0.0
    error: str | None = None


@dataclass(frozen=True)
class TableLoadResult:
    """Status and metrics for one table in a load."""

    step: int
    table_name: str
    status: str
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    seconds: float = 0.0
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """Per-table results and total duration of a layer's load."""

    layer: str
    outcomes: Sequence[TableLoadResult]
    seconds: float

    @property
    def error(self) -> str | None:
        """The error that stopped the load, or None if no table failed."""
        return next(
            (f"{o.table_name}: {o.error}" for o in self.outcomes if o.status == FAILED),
            None,
        )

    def raise_error(self) -> None:
        """Raise ``LoadFailedError`` if any table failed to load."""
        if self.error:
            raise LoadFailedError(f"The {self.layer} load stopped at {self.error}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per table."""
        return create_small_dataframe(
            spark, map(astuple, self.outcomes), LOAD_RESULT_SCHEMA
        )


def read_last_load_report(warehouse: Warehouse, layer: str) -> LoadReport:
    """Read the possibly partial report of a layer's latest load. It has no outcomes if no load has run."""
    entry = warehouse.load_journal(layer).latest()
    return LoadReport(
        layer,
        [TableLoadResult(**outcome) for outcome in entry.get("outcomes", [])],
        entry.get("seconds", 0.0),
    )


def run_load(
    warehouse: Warehouse,
    layer: str,
    table_names: Sequence[str],
    write_fn: Callable[[str], WriteAttempt],
    restart: bool,
) -> LoadReport:
    """Write all tables concurrently, then publish them in order, stopping at the first failure.

    A failure cancels the writes of all later tables; those tables and the failed one retain their existing data.
    Each outcome is recorded in the layer's journal as it occurs. With ``restart``, tables completed by the previous
    run are left untouched.
    """
    start_time = time.monotonic()
    journal = warehouse.load_journal(layer)
    previous_outcomes = (
        read_last_load_report(warehouse, layer).outcomes if restart else []
    )
    completed_tables = {
        outcome.table_name
        for outcome in previous_outcomes
        if outcome.status in (LOADED, KEPT)
    }
    outcomes = {
        name: TableLoadResult(step, name, KEPT if name in completed_tables else SKIPPED)
        for step, name in enumerate(table_names, 1)
    }

    def record_progress() -> LoadReport:
        report = LoadReport(
            layer, list(outcomes.values()), time.monotonic() - start_time
        )
        journal.add(asdict(report))
        return report

    report = record_progress()
    pending_tables = [name for name in table_names if name not in completed_tables]
    attempts = _attempt_writes(warehouse.spark, write_fn, pending_tables)
    for name, attempt in zip(pending_tables, attempts, strict=True):
        if report.error:
            for draft in attempt.drafts:
                draft.discard()
        else:
            outcomes[name] = _publish(attempt, outcomes[name])
            report = record_progress()
    log.info(
        "The %s load took %.1f s: %s",
        layer,
        report.seconds,
        report.error or "all tables are loaded",
    )
    return report


def _attempt_writes(
    spark: SparkSession,
    write_fn: Callable[[str], WriteAttempt],
    table_names: Sequence[str],
) -> list[WriteAttempt]:
    sc = spark.sparkContext
    job_groups = [f"load-{name}-{uuid.uuid4().hex}" for name in table_names]
    running_groups, failed_groups = set(), set()

    def write_in_job_group(index: int) -> WriteAttempt:
        sc.setJobGroup(job_groups[index], f"Load {table_names[index]}")
        running_groups.add(job_groups[index])
        attempt = (
            WriteAttempt()
            if failed_groups.intersection(job_groups[:index])
            else _attempt_write(write_fn, table_names[index])
        )
        running_groups.remove(job_groups[index])
        if attempt.error:
            failed_groups.add(job_groups[index])
            # Cancel repeatedly: a write spans several jobs, and Spark can only cancel those already submitted.
            while groups_to_cancel := running_groups.intersection(job_groups[index:]):
                for group in groups_to_cancel:
                    sc.cancelJobGroup(group)
                time.sleep(CANCEL_INTERVAL_SECONDS)
        return attempt

    return run_concurrently(
        spark, [partial(write_in_job_group, index) for index in range(len(table_names))]
    )


def _attempt_write(
    write_fn: Callable[[str], WriteAttempt], table_name: str
) -> WriteAttempt:
    start_time = time.monotonic()
    try:
        attempt = write_fn(table_name)
    except Exception as error:
        log.debug("Writing %s failed", table_name, exc_info=True)
        attempt = WriteAttempt(error=summarize_error(error))
    return replace(attempt, seconds=round(time.monotonic() - start_time, 3))


def _publish(attempt: WriteAttempt, initial_result: TableLoadResult) -> TableLoadResult:
    for draft in attempt.drafts:
        draft.publish()
    return replace(
        initial_result,
        status=FAILED if attempt.error else LOADED,
        rows_read=attempt.rows_read,
        rows_written=attempt.rows_written,
        rows_rejected=attempt.rows_rejected,
        seconds=attempt.seconds,
        error=attempt.error,
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the JVM stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__

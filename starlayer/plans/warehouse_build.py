"""End-to-end build from source CSV files to a star schema, including data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from starlayer.plans.bronze import load_bronze
from starlayer.plans.gold import StarSchema, build_star_schema
from starlayer.plans.loading import LoadReport
from starlayer.plans.silver import load_silver
from starlayer.plans.views import publish_gold
from starlayer.plans.warehouse import Warehouse
from starlayer.quality.suites import CheckResult, check_warehouse
from starlayer.session import run_concurrently
from starlayer.sources.feeds import MAX_ERRORS


@dataclass(frozen=True)
class BuildReport:
    """Reports for the loads that ran, plus the check results and star schema if all loads succeeded."""

    loads: Sequence[LoadReport]
    checks: Sequence[CheckResult] = ()
    star: StarSchema | None = None

    @property
    def error(self) -> str | None:
        """The error that aborted the build, or None if it completed."""
        return self.loads[-1].error


def build_warehouse(
    warehouse: Warehouse,
    source: str | Mapping[str, str],
    run_time: datetime,
    max_errors: int | None = MAX_ERRORS,
) -> BuildReport:
    """Run a full refresh of bronze and silver, publish the gold views, and run all data quality checks.

    A failed load aborts the build. A failed check is only reported, and the failing rows are kept.
    """
    warehouse.require_catalog()
    bronze_report = load_bronze(warehouse, source, max_errors)
    if bronze_report.error:
        return BuildReport([bronze_report])
    silver_report = load_silver(warehouse, run_time)
    if silver_report.error:
        return BuildReport([bronze_report, silver_report])
    # The star schema has the same rows as the views, but its dimensions are computed once and reused by all checks.
    gold_jobs = [
        lambda: build_star_schema(warehouse.read_silver),
        lambda: publish_gold(warehouse),
    ]
    star, _ = run_concurrently(warehouse.spark, gold_jobs)
    return BuildReport(
        [bronze_report, silver_report],
        check_warehouse(warehouse, star, run_time.date()),
        star,
    )

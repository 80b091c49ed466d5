"""Run the data quality checks for a layer, store their findings, and report which checks pass."""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.relational import filter_without_pushdown
from starlayer.plans.gold import BuiltStarSchema, StarSchema
from starlayer.plans.loading import summarize_error
from starlayer.plans.silver import build_silver_layer
from starlayer.plans.warehouse import Warehouse
from starlayer.quality import checks
from starlayer.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.session import run_concurrently, memoize, create_small_dataframe
from starlayer.sources.extracts import Layer
from starlayer.sources.folders import MetadataLog, OwnFolder
from starlayer.sources.scratch import materialize

CHECK_RESULT_SCHEMA = (
    "check_no int, check_name string, result_rows bigint, passed boolean, error string"
)


class CheckExecutionError(Exception):
    """Raised when a check fails to execute. This does not imply that the data is invalid."""


@dataclass(frozen=True)
class CheckResult:
    """The outcome and row count of a check. A check that failed to execute has an ``error`` and does not pass."""

    check_no: int
    check_name: str
    result_rows: int | None
    passed: bool | None
    error: str | None = None


@dataclass(frozen=True)
class Check:
    """A query for invalid rows. A ``listing`` check returns values for manual review and has no pass/fail status."""

    name: str
    rows: Callable[[], DataFrame]
    listing: bool = False

    def result(self, check_no: int, row_count: int, error: str | None) -> CheckResult:
        """Build the result of a run from its row count or execution error."""
        if error:
            return CheckResult(check_no, self.name, None, False, error)
        return CheckResult(
            check_no, self.name, row_count, None if self.listing else row_count == 0
        )


def build_silver_checks(silver: Layer, bronze: Layer, today: date) -> list[Check]:
    """Build the eleven checks and five value listings run after a silver load, sharing one scan of silver sales."""
    is_invalid = checks.has_invalid_date_order() | checks.has_inconsistent_measures()
    return _build_silver_suite(
        _with_cached_tables(silver, {SALES: lambda: silver(SALES).filter(is_invalid)}),
        bronze,
        today,
    )


def build_preload_silver_checks(bronze: Layer, run_time: datetime) -> list[Check]:
    """Build the silver checks over bronze tables cleaned on the fly. Large tables are read and cleaned only once."""
    cleaned = build_silver_layer(bronze, run_time)
    shared_loaders = {
        CUSTOMERS: lambda: cleaned(CUSTOMERS),
        PRODUCTS: lambda: cleaned(PRODUCTS),
        SALES: lambda: filter_without_pushdown(
            checks.flag_sales_errors(bronze(SALES)),
            F.greatest(*checks.SALES_ERROR_FLAGS),
        ),
    }
    silver = _with_cached_tables(cleaned, shared_loaders)
    return _build_silver_suite(
        silver,
        lambda table_name: silver(table_name).selectExpr("raw_due_dt AS sls_due_dt"),
        run_time.date(),
    )


def _with_cached_tables(
    layer: Layer, loaders: dict[str, Callable[[], DataFrame]]
) -> Layer:
    """Return a layer that overrides the tables in ``loaders``, materializing each one on first access."""
    cached = {
        name: memoize(lambda loader=loader: materialize(loader()))
        for name, loader in loaders.items()
    }
    return lambda name: cached[name]() if name in cached else layer(name)


def _build_silver_suite(silver: Layer, bronze: Layer, today: date) -> list[Check]:
    return [
        Check(
            "customer_id_unique",
            lambda: checks.find_duplicate_or_null_ids(silver(CUSTOMERS), "cst_id"),
        ),
        Check(
            "customer_number_spaces",
            lambda: checks.find_untrimmed_silver_rows(silver, CUSTOMERS),
        ),
        Check(
            "marital_statuses",
            lambda: checks.value_list(silver, CUSTOMERS),
            listing=True,
        ),
        Check(
            "product_id_unique",
            lambda: checks.find_duplicate_or_null_ids(silver(PRODUCTS), "prd_id"),
        ),
        Check(
            "product_name_spaces",
            lambda: checks.find_untrimmed_silver_rows(silver, PRODUCTS),
        ),
        Check(
            "product_cost", lambda: checks.find_invalid_product_costs(silver(PRODUCTS))
        ),
        Check(
            "product_lines", lambda: checks.value_list(silver, PRODUCTS), listing=True
        ),
        Check(
            "product_date_order",
            lambda: checks.find_invalid_product_periods(silver(PRODUCTS)),
        ),
        Check(
            "raw_due_date", lambda: checks.find_out_of_range_due_dates(bronze(SALES))
        ),
        Check(
            "sales_date_order",
            lambda: checks.find_misordered_sales_dates(silver(SALES)),
        ),
        Check(
            "sales_consistency",
            lambda: checks.find_inconsistent_measures(silver(SALES)),
        ),
        Check(
            "birthdate_range",
            lambda: checks.find_out_of_range_birthdates(silver(DEMOGRAPHICS), today),
        ),
        Check("genders", lambda: checks.value_list(silver, DEMOGRAPHICS), listing=True),
        Check("countries", lambda: checks.value_list(silver, LOCATIONS), listing=True),
        Check(
            "category_spaces",
            lambda: checks.find_untrimmed_silver_rows(silver, CATEGORIES),
        ),
        Check(
            "maintenance_values",
            lambda: checks.value_list(silver, CATEGORIES),
            listing=True,
        ),
    ]


def build_gold_checks(star: StarSchema) -> list[Check]:
    """Build the three gold checks: surrogate key uniqueness in each dimension and referential integrity of facts."""
    return [
        Check(
            "customer_key_unique",
            lambda: checks.find_duplicate_surrogate_keys(star.dim_customers),
        ),
        Check(
            "product_key_unique",
            lambda: checks.find_duplicate_surrogate_keys(star.dim_products),
        ),
        Check("fact_links", lambda: checks.find_orphan_facts(star)),
    ]


def run_checks(warehouse: Warehouse, suite: Sequence[Check]) -> list[CheckResult]:
    """Run all checks concurrently and store their findings. An error in one check does not stop the others."""
    spark = warehouse.spark
    run_dir = OwnFolder(warehouse.root / "checks", "run-").create()

    def write_findings(check: Check) -> str | None:
        try:
            check.rows().write.parquet(f"{run_dir.path}/check={check.name}")
        except Exception as error:
            return summarize_error(error)
        return None

    errors = run_concurrently(
        spark, [partial(write_findings, check) for check in suite]
    )
    row_counts = dict(
        spark.read.schema("check string")
        .parquet(run_dir.path)
        .groupBy("check")
        .count()
        .collect()
    )
    results = [
        check.result(check_no, row_counts.get(check.name, 0), error)
        for check_no, (check, error) in enumerate(zip(suite, errors, strict=True), 1)
    ]
    journal = _journal(warehouse)
    journal.add(
        journal.latest()
        | {
            result.check_name: {"run": run_dir.name, **vars(result)}
            for result in results
        }
    )
    return results


def raise_on_check_errors(results: Sequence[CheckResult]) -> Sequence[CheckResult]:
    """Raise ``CheckExecutionError`` if any check failed to execute; otherwise return the results unchanged."""
    if errors := [
        f"{result.check_name}: {result.error}" for result in results if result.error
    ]:
        raise CheckExecutionError("; ".join(errors))
    return results


def check_built_star(
    warehouse: Warehouse, star: BuiltStarSchema
) -> list[tuple[CheckResult, int]]:
    """Run the gold checks and pair each result with its input row count. Facts are counted while being checked."""
    get_null_key_facts = memoize(lambda: checks.find_null_key_facts(star))
    *uniqueness_checks, integrity_check = build_gold_checks(star)
    suite = [
        *uniqueness_checks,
        replace(
            integrity_check,
            rows=lambda: checks.join_dimension_columns(get_null_key_facts()[0], star),
        ),
    ]
    jobs = [
        lambda: run_checks(warehouse, suite),
        star.dim_customers.count,
        star.dim_products.count,
    ]
    results, *dimension_counts = run_concurrently(warehouse.spark, jobs)
    return list(
        zip(
            raise_on_check_errors(results),
            [*dimension_counts, get_null_key_facts()[1]],
            strict=True,
        )
    )


def check_warehouse(
    warehouse: Warehouse, star: StarSchema, today: date
) -> list[CheckResult]:
    """Run all nineteen checks on a warehouse's stored tables and on the star schema built from them."""
    suite = build_silver_checks(
        warehouse.read_silver, warehouse.read_bronze, today
    ) + build_gold_checks(star)
    return run_checks(warehouse, suite)


def read_check_findings(warehouse: Warehouse, check_name: str) -> DataFrame:
    """Read the rows found by the latest run of a check."""
    last_run = _journal(warehouse).latest().get(check_name)
    if last_run is None or last_run["error"]:
        raise LookupError(
            f"The check {check_name} has no result: {last_run['error'] if last_run else 'it never ran'}"
        )
    return warehouse.spark.read.parquet(
        f"{warehouse.root.path}/checks/{last_run['run']}/check={check_name}"
    )


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame with one row per check."""
    return create_small_dataframe(spark, map(astuple, results), CHECK_RESULT_SCHEMA)


def _journal(warehouse: Warehouse) -> MetadataLog:
    return MetadataLog(warehouse.root / "checks/_journal")

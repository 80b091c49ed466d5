"""Load, merge, publish and check a warehouse, or run a named query."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans import bronze, gold, silver, snapshots, views
from starlayer.plans.loading import LoadReport, read_last_load_report
from starlayer.plans.merges import MERGE_FUNCTIONS
from starlayer.plans.purge import purge_customers
from starlayer.plans.star_update import apply_deltas
from starlayer.plans.warehouse import Warehouse
from starlayer.plans.warehouse_build import build_warehouse
from starlayer.quality import suites
from starlayer.quality.gate import GateClosed, read_gated_tables, validate_and_publish
from starlayer.registry import discover_queries
from starlayer.reports import restatement
from starlayer.schemas import BRONZE_SCHEMAS
from starlayer.session import build_session
from starlayer.sources.feeds import MAX_ERRORS, FeedRefused, read_feed
from starlayer.sources.folders import Folder
from starlayer.streaming.ingest import read_file_ledger, ingest_feeds
from starlayer.streaming.running import catch_up

OK = 0
LOAD_FAILED = 1
CHECKS_FAILED = 3
PURGE_INCOMPLETE = 4


def _feed_place(text: str) -> tuple[str, str]:
    feed, _, path = text.partition("=")
    if feed not in BRONZE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PATH, with FEED one of {', '.join(BRONZE_SCHEMAS)}"
        )
    return feed, path


ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "source": {"help": "folder with one subfolder of CSV files per feed"},
    "table": {
        "choices": list(MERGE_FUNCTIONS),
        "help": "the silver table to merge into",
    },
    "delta": {"help": "CSV file or folder with the next extract"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "customers last heard of before this day are erased",
    },
    "name": {
        "metavar": "name",
        "choices": list(discover_queries()),
        "help": "a name from 'starlayer queries'",
    },
    "extracts": {"help": "folder with one <table>.parquet per source table"},
    "--feed": {
        "type": _feed_place,
        "action": "append",
        "help": "FEED=PATH: a feed's file or folder within source",
    },
    "--buckets": {
        "type": int,
        "help": "lay silver out for merging, with this many hash buckets",
    },
    "--catalog-prefix": {
        "default": "",
        "help": "put before the schema names bronze, silver and gold",
    },
    "--max-errors": {
        "type": int,
        "default": MAX_ERRORS,
        "help": "bad lines allowed per file",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "load stamp, and the day that counts as today",
    },
    "--restart": {
        "action": "store_true",
        "help": "leave the tables that the last load finished",
    },
    "--strict": {"action": "store_true", "help": "stop at an impossible sales date"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog_prefix, args.buckets)


def _resolve_feed_paths(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, str]:
    """Return the path of each feed. Explicit paths must exist, because a typo would otherwise empty a table."""
    overrides = {feed: f"{args.source}/{path}" for feed, path in args.feed or []}
    for path in (args.source, *overrides.values()):
        Folder(spark, path).require()
    return {**bronze.resolve_feed_paths(args.source), **overrides}


def _read_deltas(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Read the delta for each mergeable feed in the source directory. All are read before any is merged."""
    feed_names = [
        name
        for name in Folder(spark, args.source).require().names()
        if name in MERGE_FUNCTIONS
    ]
    return {
        name: read_feed(
            spark, f"{args.source}/{name}", BRONZE_SCHEMAS[name], args.max_errors
        )
        for name in feed_names
    }


def _show_load_report(spark: SparkSession, report: LoadReport) -> int:
    report.to_frame(spark).show(truncate=False)
    print(
        f"The {report.layer} load took {report.seconds:.1f} s: {report.error or 'all tables are loaded'}"
    )
    return LOAD_FAILED if report.error else OK


def _show_check_results(
    spark: SparkSession, results: Sequence[suites.CheckResult]
) -> None:
    suites.results_to_dataframe(spark, results).show(len(results), truncate=False)


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build, publish and validate the star schema from CSV files."""
    report = build_warehouse(
        _create_warehouse(spark, args),
        _resolve_feed_paths(spark, args),
        args.run_time,
        args.max_errors,
    )
    for load in report.loads:
        _show_load_report(spark, load)
    if report.error:
        return LOAD_FAILED
    _show_check_results(spark, report.checks)
    return OK


def load_bronze(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite the bronze tables from CSV files."""
    report = bronze.load_bronze(
        _create_warehouse(spark, args),
        _resolve_feed_paths(spark, args),
        args.max_errors,
        args.restart,
    )
    return _show_load_report(spark, report)


def ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append CSV files that have arrived since the last run to the bronze tables."""
    warehouse = _create_warehouse(spark, args)
    catch_up(*ingest_feeds(warehouse, args.source, args.max_errors))
    read_file_ledger(warehouse).groupBy("feed", "status").count().show(truncate=False)
    return OK


def load_silver(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite the silver tables with cleaned bronze data."""
    on_invalid = "error" if args.strict else "null"
    report = silver.load_silver(
        _create_warehouse(spark, args),
        args.run_time,
        on_invalid=on_invalid,
        restart=args.restart,
    )
    return _show_load_report(spark, report)


def merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge an incremental extract into a silver table that was loaded with --buckets."""
    delta = read_feed(spark, args.delta, BRONZE_SCHEMAS[args.table], args.max_errors)
    MERGE_FUNCTIONS[args.table](_create_warehouse(spark, args), delta, args.run_time)
    return OK


def update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge a batch of incremental extracts into silver and the stored star schema, then validate the star schema."""
    _show_check_results(
        spark,
        apply_deltas(
            _create_warehouse(spark, args), _read_deltas(spark, args), args.run_time
        ),
    )
    return OK


def restate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the monthly sales summary, or refresh it and show the effect of order and master data changes."""
    warehouse = _create_warehouse(spark, args)
    if not restatement.has_summary(warehouse):
        restatement.write_summary(warehouse)
        return OK
    changes = restatement.restate(warehouse, {}, args.run_time)
    changes.groupBy("order_month").sum("order_effect", "master_effect").orderBy(
        "order_month"
    ).show(120)
    return OK


def gate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine invalid customers, products and sales, and publish the star schema without them."""
    warehouse = _create_warehouse(spark, args)
    try:
        validate_and_publish(warehouse, args.run_time)
    except GateClosed as exc:
        print(f"Nothing was published: {exc}", file=sys.stderr)
        return CHECKS_FAILED
    read_gated_tables(warehouse)["held_sales"].groupBy("outcome").count().show()
    return OK


def purge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Delete inactive customers from bronze and silver, and list the directories that may still contain their data."""
    residual_folders = purge_customers(_create_warehouse(spark, args), args.cutoff)
    for folder in residual_folders:
        print(f"may still hold erased rows: {folder}")
    return PURGE_INCOMPLETE if residual_folders else OK


def publish_gold(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the dimension and fact tables as catalog views."""
    views.publish_gold(_create_warehouse(spark, args))
    return OK


def store_star(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the dimension and fact tables as a single snapshot."""
    warehouse = _create_warehouse(spark, args)
    snapshots.store_star(warehouse, gold.build_star_schema(warehouse.read_silver))
    snapshots.compute_yearly_totals(snapshots.read_latest_star(warehouse)).orderBy(
        "order_year"
    ).show()
    return OK


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the silver and gold data quality checks and save the results."""
    warehouse = _create_warehouse(spark, args)
    results = suites.check_warehouse(
        warehouse, gold.build_star_schema(warehouse.read_silver), args.run_time.date()
    )
    _show_check_results(spark, results)
    return CHECKS_FAILED if any(result.passed is False for result in results) else OK


def status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the latest load reports and list the directories that the bronze and silver tables no longer use."""
    warehouse = _create_warehouse(spark, args)
    for layer, get_table in {
        "bronze": warehouse.bronze,
        "silver": warehouse.silver,
    }.items():
        print(f"The last {layer} load:")
        read_last_load_report(warehouse, layer).to_frame(spark).show(truncate=False)
        for name in BRONZE_SCHEMAS:
            for folder in get_table(name).retired_folders():
                print(f"unused: {folder}")
    return OK


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query on a directory of Parquet extracts."""
    result = discover_queries()[args.name](spark, args.extracts)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return OK


_WAREHOUSE_ARGS = ["warehouse", "--catalog-prefix", "--buckets"]

COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], int], list[str]] = {
    build: [*_WAREHOUSE_ARGS, "source", "--feed", "--max-errors", "--run-time"],
    load_bronze: [*_WAREHOUSE_ARGS, "source", "--feed", "--max-errors", "--restart"],
    ingest: [*_WAREHOUSE_ARGS, "source", "--max-errors"],
    load_silver: [*_WAREHOUSE_ARGS, "--run-time", "--strict", "--restart"],
    merge: [*_WAREHOUSE_ARGS, "table", "delta", "--max-errors", "--run-time"],
    publish_gold: _WAREHOUSE_ARGS,
    store_star: _WAREHOUSE_ARGS,
    update: [*_WAREHOUSE_ARGS, "source", "--max-errors", "--run-time"],
    restate: _WAREHOUSE_ARGS,
    gate: [*_WAREHOUSE_ARGS, "--run-time"],
    purge: [*_WAREHOUSE_ARGS, "cutoff"],
    check: [*_WAREHOUSE_ARGS, "--run-time"],
    status: _WAREHOUSE_ARGS,
    query: ["name", "extracts", "--output"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starlayer", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for handler, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.set_defaults(run=handler, run_time=datetime.now())
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in discover_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return OK
    try:
        return args.run(build_session(), args)
    except FeedRefused as exc:
        print(f"Nothing was merged: {exc}", file=sys.stderr)
        return LOAD_FAILED

"""The bronze layer: typed, uncleaned copies of the six feeds."""

from collections.abc import Mapping

from starlayer.operators.conform import conform_to_schema, split_by_max_length
from starlayer.plans.loading import WriteAttempt, LoadReport, run_load
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BRONZE_SCHEMAS
from starlayer.sources.extracts import Layer
from starlayer.sources.feeds import MAX_ERRORS, parse_feed, scan_lines
from starlayer.sources.folders import Folder, OwnFolder

TOO_WIDE = "too_wide"


def resolve_feed_paths(source: str | Mapping[str, str]) -> Mapping[str, str]:
    """Map each feed to its file or folder: ``source`` itself if it is a mapping, otherwise ``<source>/<feed>``."""
    return (
        source
        if isinstance(source, Mapping)
        else {feed: f"{source}/{feed}" for feed in BRONZE_SCHEMAS}
    )


def load_bronze(
    warehouse: Warehouse,
    source: str | Mapping[str, str],
    max_errors: int | None = MAX_ERRORS,
    restart: bool = False,
) -> LoadReport:
    """Overwrite the bronze tables from the feeds' CSV files and quarantine malformed lines.

    A feed fails and loads nothing if any of its files has more than ``max_errors`` malformed lines. A feed
    with no files loads zero rows, but a missing source folder is an error.
    """
    if isinstance(source, str):
        Folder(warehouse.spark, source).require()
    feed_paths = resolve_feed_paths(source)

    def stage_feed(feed: str) -> WriteAttempt:
        table = warehouse.bronze(feed)
        with OwnFolder(table.folder, "_parsing-") as staging_folder:
            parsed_feed = parse_feed(
                scan_lines(Folder(warehouse.spark, feed_paths[feed])),
                BRONZE_SCHEMAS[feed],
                staging_folder,
            )
            summary = parsed_feed.summary
            error = summary.refusal(max_errors)
            staged_writes = [
                warehouse.rejected_lines(feed).draft(parsed_feed.rejects())
            ]
            if not error:
                staged_writes.append(parsed_feed.move_rows(table, max_errors))
        return WriteAttempt(
            staged_writes,
            rows_read=summary.rows_good + summary.rows_rejected,
            rows_written=0 if error else summary.rows_good,
            rows_rejected=summary.rows_rejected,
            error=error,
        )

    return run_load(warehouse, "bronze", list(feed_paths), stage_feed, restart)


def load_bronze_from_tables(
    warehouse: Warehouse, extracts: Layer, restart: bool = False
) -> LoadReport:
    """Overwrite the bronze tables from already typed extracts, enforcing the declared schemas.

    Rows with a string over its maximum length are quarantined intact. A missing column fails the load.
    """

    def stage_table(table_name: str) -> WriteAttempt:
        valid_df, rejected_df = split_by_max_length(
            conform_to_schema(
                extracts(table_name), BRONZE_SCHEMAS[table_name], max_length=None
            )
        )
        staged_valid = warehouse.bronze(table_name).draft(valid_df)
        staged_rejects = warehouse.rejected_rows(table_name, TOO_WIDE).draft(
            rejected_df
        )
        rows_written = staged_valid.count()
        rows_rejected = staged_rejects.count()
        return WriteAttempt(
            [staged_rejects, staged_valid],
            rows_written + rows_rejected,
            rows_written,
            rows_rejected,
        )

    return run_load(warehouse, "bronze", list(BRONZE_SCHEMAS), stage_table, restart)

"""Incrementally ingest feed files from the landing zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlayer.operators.relational import union_all
from starlayer.plans.bronze import resolve_feed_paths
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BIGINT, BRONZE_SCHEMAS, TEXT, columns
from starlayer.sources.feeds import MAX_ERRORS, parse_feed, stream_lines
from starlayer.sources.folders import Folder, OwnFolder
from starlayer.sources.tables import Table
from starlayer.streaming.running import for_each_batch

LEDGER_SCHEMA = columns(
    file_name=TEXT, feed=TEXT, status=TEXT, rows_loaded=BIGINT, rows_rejected=BIGINT
)


def _feed_ledger_table(warehouse: Warehouse, feed: str) -> Table:
    return warehouse.table("ledger", feed, LEDGER_SCHEMA)


def read_file_ledger(warehouse: Warehouse) -> DataFrame:
    """Return every processed file with its status and its loaded and rejected row counts."""
    return union_all(
        _feed_ledger_table(warehouse, feed).read() for feed in BRONZE_SCHEMAS
    )


def ingest_feeds(
    warehouse: Warehouse, landing: str | Mapping[str, str], max_errors: int = MAX_ERRORS
) -> list[DataStreamWriter]:
    """Create one ``ingest_feed`` job per feed, so that a slow feed does not block the others."""
    return [
        ingest_feed(warehouse, feed, path, max_errors)
        for feed, path in resolve_feed_paths(landing).items()
    ]


def ingest_feed(
    warehouse: Warehouse, feed: str, landing_path: str, max_errors: int = MAX_ERRORS
) -> DataStreamWriter:
    """Append the valid rows of each new file to the feed's bronze table and quarantine the malformed ones.

    A file with more than ``max_errors`` malformed rows is rejected entirely, without affecting other files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("rows_rejected") <= max_errors
        ledger_columns = {
            "feed": F.lit(feed),
            "status": F.when(is_accepted, "loaded").otherwise("refused"),
            "rows_loaded": F.when(is_accepted, F.col("rows_good")).otherwise(0),
        }
        table = warehouse.bronze(feed)
        with OwnFolder(table.folder, "_parsing-") as staging_folder:
            parsed = parse_feed(batch_df, BRONZE_SCHEMAS[feed], staging_folder)
            if parsed.summary.rows_rejected:
                warehouse.rejected_lines(feed).append(parsed.rejects(), batch_id)
            if not table.has_batch(batch_id):
                table.extend(parsed.move_rows(table, max_errors), batch_id)
            # Write the ledger last, so that it never lists a file whose rows are not yet committed.
            _feed_ledger_table(warehouse, feed).append(
                parsed.files().withColumns(ledger_columns), batch_id
            )

    return for_each_batch(
        stream_lines(Folder(warehouse.spark, landing_path)),
        warehouse,
        f"ingest_{feed}",
        process_batch,
    )

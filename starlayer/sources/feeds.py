"""Read a feed's CSV files in batch or streaming mode and quarantine malformed lines.

A feed is a directory of UTF-8 files at any depth, each with one header line. A file is identified by its relative
path, excluding a leading ``delivery=<anything>``. A very large file may arrive in parts, each with its own header, in
a ``file=<name>`` directory. The parts are validated as a single file, with continuous line numbers across them.

The text is read and written once, partitioned by line kind. Large files are read in blocks by multiple tasks,
none of which knows its starting line number. Each task therefore assigns its own row IDs, and a lookup table
with a few rows per block maps those IDs to line numbers and identifies the header lines.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.functions import isolate_codegen
from starlayer.operators.joins import join_lookup, anti_join
from starlayer.session import create_small_dataframe
from starlayer.sources.folders import Folder, OwnFolder
from starlayer.sources.lines import (
    is_fast_path_valid,
    first_validation_error,
    cast_fields,
    split_fields,
)
from starlayer.sources.scratch import create_scratch_folder, materialize_to
from starlayer.sources.tables import Draft, Table

MAX_ERRORS = 10

# Line kinds: valid (ROW), valid but equal to the column names (NAMES), empty (EMPTY) and malformed (BAD).
ROW = "row"
NAMES = "names"
EMPTY = "empty"
BAD = "bad"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_BLOCK_KEYS = ["_path", "_block", "_kind"]


class FeedRefused(Exception):
    """Raised when a file in the feed has more malformed lines than allowed."""


def scan_lines(folder: Folder) -> DataFrame:
    """Read all lines of a feed with their file path and block offset. Return no rows if the directory is missing."""
    if not folder.exists():
        return create_small_dataframe(
            folder.spark,
            [],
            "path string, block_start bigint, line_text string, depth int",
        )
    return _with_source_location(
        folder.spark.read.options(**_TEXT_OPTIONS).text(folder.path), folder
    )


def stream_lines(folder: Folder) -> DataFrame:
    """Streaming version of ``scan_lines``. Each file, or directory of parts, must appear atomically."""
    return _with_source_location(
        folder.spark.readStream.options(**_TEXT_OPTIONS).text(folder.create().path),
        folder,
    )


def _with_source_location(text_df: DataFrame, folder: Folder) -> DataFrame:
    location_exprs = [
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
    ]
    return text_df.selectExpr(
        *location_exprs, "value AS line_text", f"{folder.depth()} AS depth"
    )


class FeedSummary(NamedTuple):
    """Valid and rejected line counts for a feed, and the file with the most rejected lines.

    ``misfiled`` counts headers misclassified as data rows and data rows misclassified as headers.
    """

    rows_good: int
    rows_rejected: int
    misfiled: int
    worst_file: str | None
    worst_count: int

    def refusal(self, max_errors: int | None) -> str | None:
        """Return the rejection reason if any file has more than ``max_errors`` rejected lines, otherwise ``None``."""
        if max_errors is None or self.worst_count <= max_errors:
            return None
        return f"{self.worst_file} has {self.worst_count} rejected lines; {max_errors} are allowed"


@dataclass(frozen=True)
class ParsedFeed:
    """The parsed and rejected lines of a feed. Readable only while ``folder`` exists."""

    schema: StructType
    folder: OwnFolder
    lines: DataFrame
    blocks: DataFrame

    def rows(self) -> DataFrame:
        """Return the valid rows as ``file_name`` followed by the schema columns."""
        return self._after_header(ROW, NAMES).select("file_name", *self.schema.names)

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their source location and rejection reason."""
        rejected_df = self._after_header(BAD)
        return rejected_df.selectExpr(
            "file_name", "_path AS path", "line_no", "_fault.*", "_text AS line_text"
        )

    def files(self) -> DataFrame:
        """Return ``rows_good`` and ``rows_rejected`` per ``file_name``, including header-only files."""
        return self._file_counts().drop("misfiled")

    @cached_property
    def summary(self) -> FeedSummary:
        """Line counts aggregated across all files."""
        total_exprs = [
            f"coalesce(sum({column}), 0)"
            for column in ("rows_good", "rows_rejected", "misfiled")
        ]
        worst_file_exprs = [
            "max(struct(rows_rejected, file_name)).file_name",
            "coalesce(max(rows_rejected), 0)",
        ]
        return FeedSummary(
            *self._file_counts().selectExpr(*total_exprs, *worst_file_exprs).first()
        )

    def move_rows(self, table: Table, max_errors: int | None) -> Draft:
        """Create a draft of ``table`` from the valid rows of files with at most ``max_errors`` rejected lines.

        The parsed files usually contain exactly those rows. In that case they are moved into the table
        without a rewrite and are no longer available through ``rows``.
        """
        if self.summary.refusal(max_errors):
            rejected_files_df = (
                self.files()
                .filter(F.col("rows_rejected") > max_errors)
                .select("file_name")
            )
            return table.draft(anti_join(self.rows(), rejected_files_df))
        if self.summary.misfiled or not self.summary.rows_good:
            return table.draft(self.rows())
        return table.adopt(self.folder, f"lines/_kind={ROW}")

    def _file_counts(self) -> DataFrame:
        # The block list already fits on the driver for scan planning, so a single task can aggregate it.
        grouped_by_file = self.blocks.coalesce(1).groupBy("file_name")
        return grouped_by_file.agg(
            F.expr(
                f"sum(if(_kind IN ('{ROW}', '{NAMES}'), lines - headers, 0)) AS rows_good"
            ),
            F.expr(f"sum(if(_kind = '{BAD}', lines - headers, 0)) AS rows_rejected"),
            F.expr(
                f"sum(decode(_kind, '{ROW}', headers, '{NAMES}', lines - headers, 0)) AS misfiled"
            ),
        )

    def _after_header(self, *kinds: str) -> DataFrame:
        offsets_df = self.blocks.selectExpr(
            *_BLOCK_KEYS,
            "file_name",
            "shift AS _shift",
            "lines_before AS _lines_before",
        )
        joined_df = join_lookup(
            self.lines.filter(F.col("_kind").isin(*kinds)),
            offsets_df,
            _BLOCK_KEYS,
            "inner",
        )
        return joined_df.filter("_row_id + _shift > 1").withColumn(
            "line_no", F.expr("_lines_before + _row_id + _shift")
        )


def parse_feed(
    lines_df: DataFrame, schema: StructType, folder: OwnFolder
) -> ParsedFeed:
    """Parse scanned lines against ``schema`` and materialize the result in ``folder``."""
    validated_df = materialize_to(
        _validate_lines(lines_df, schema), folder / "lines", partition_by="_kind"
    )
    return ParsedFeed(
        schema,
        folder,
        validated_df,
        materialize_to(_summarize_blocks(validated_df), folder / "blocks"),
    )


def _validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    header = ",".join(schema.names).upper()
    kind_sql = f"""CASE WHEN line_text = '' THEN '{EMPTY}' WHEN fault IS NOT NULL THEN '{BAD}'
        WHEN octet_length(line_text) = octet_length('{header}') AND upper(line_text) = '{header}' THEN '{NAMES}'
        ELSE '{ROW}' END"""
    metadata_exprs = {
        "_path": "path",
        "_depth": "depth",
        "_block": "block_start",
        "_row_id": "monotonically_increasing_id()",
        "_fault": "fault",
        "_text": "if(fault IS NULL, NULL, line_text)",
        "_kind": kind_sql,
    }
    validated_df = split_fields(lines_df).withColumn(
        "fault",
        isolate_codegen(
            F.when(~is_fast_path_valid(schema), first_validation_error(schema))
        ),
    )
    return validated_df.select(
        *cast_fields(schema),
        *[F.expr(f"{sql} AS {name}") for name, sql in metadata_exprs.items()],
    )


def _summarize_blocks(validated_df: DataFrame) -> DataFrame:
    """Count ``lines`` and ``headers`` per block and kind, and compute the offset (``shift``) from row ID to line number.

    For later parts of a file, add ``lines_before`` to that line number. Those parts' own headers are not counted.
    """
    counts_df = validated_df.groupBy(*_BLOCK_KEYS, "_depth").agg(
        F.count("*").alias("lines"), F.min("_row_id").alias("first_id")
    )
    blocks_df = counts_df.withColumn(
        "file_name", _source_file_name(F.col("_path"), F.col("_depth"))
    )
    # Order by path length first so that part 10 sorts after part 9.
    running_part_window = Window.partitionBy("file_name").orderBy(
        F.length("_path"), "_path"
    )
    part_window = Window.partitionBy("file_name", "_path")
    lines_before = (
        F.sum("lines").over(running_part_window)
        - F.sum("lines").over(part_window)
        - F.dense_rank().over(running_part_window)
        + 1
    )
    running_block_window = part_window.orderBy("_block")
    block_window = running_block_window.rangeBetween(0, 0)
    row_id_offset = (
        F.sum("lines").over(running_block_window)
        - F.sum("lines").over(block_window)
        - F.min("first_id").over(block_window)
        + 1
    )
    offsets_df = blocks_df.withColumns(
        {"lines_before": lines_before, "shift": row_id_offset}
    )
    header_count_expr = "int(first_id + shift = 1) AS headers"
    return offsets_df.selectExpr(
        *_BLOCK_KEYS, "file_name", "lines", header_count_expr, "shift", "lines_before"
    )


def _source_file_name(uri: Column, depth: Column) -> Column:
    path = _url_decode(F.regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""))
    relative_path = F.regexp_replace(
        path, F.format_string("^([^/]+/?+){%d}", depth), F.lit("")
    )
    name = F.regexp_replace(relative_path, "^delivery=[^/]*/", "")
    multipart_pattern = "^(.*/|)file=([^/]+)/"
    multipart_name = F.concat(
        F.regexp_extract(name, multipart_pattern, 1),
        _url_decode(F.regexp_extract(name, multipart_pattern, 2)),
    )
    single_file_case = F.when(name == "", F.substring_index(path, "/", -1))
    return single_file_case.when(
        name.rlike(multipart_pattern), multipart_name
    ).otherwise(name)


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_errors: int | None = MAX_ERRORS,
) -> DataFrame:
    """Read the valid lines of a CSV file or directory as typed rows.

    Raises ``FeedRefused`` if any file has more than ``max_errors`` malformed lines.
    """
    feed = parse_feed(
        scan_lines(Folder(spark, path).require()),
        schema,
        create_scratch_folder(spark, "feed"),
    )
    if rejection_reason := feed.summary.refusal(max_errors):
        raise FeedRefused(rejection_reason)
    return feed.rows().select(*schema.names)

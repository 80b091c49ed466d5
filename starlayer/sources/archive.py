"""Restore delivered CSV files for reloading from the archive table, which has one row per line."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.text import map_code_to_label
from starlayer.schemas import BRONZE_SCHEMAS
from starlayer.sources.folders import Folder, OwnFolder

LINES_PER_PART = 250_000

_FILE_PART_COLUMNS = ["delivery", "feed", "file", "part"]


def restore_files(
    archive_df: DataFrame, source_dir: Folder, lines_per_part: int = LINES_PER_PART
) -> Folder:
    """Write the archived files of all known feeds to ``<source_dir>/<feed>`` and return ``source_dir``."""
    for _ in restore_files_in_batches(archive_df, source_dir, 1, lines_per_part):
        pass
    return source_dir


def restore_files_in_batches(
    archive_df: DataFrame,
    source_dir: Folder,
    num_batches: int,
    lines_per_part: int = LINES_PER_PART,
) -> Iterator[None]:
    """Restore the files in batches, yielding after each one. A file never spans multiple batches.

    Files are split into parts of ``lines_per_part`` lines so that large files are written in parallel.
    """
    lines_df = _split_lines_into_parts(
        archive_df.filter(F.col("feed").isin(*BRONZE_SCHEMAS)),
        num_batches,
        lines_per_part,
    )
    with OwnFolder(source_dir, "_staging-") as staging_dir:
        lines_df.write.partitionBy(*_FILE_PART_COLUMNS).text(
            staging_dir.path, compression="none", lineSep="\n"
        )
        for delivery_partition in staging_dir.names():
            for feed_partition in (staging_dir / delivery_partition).names():
                target_dir = OwnFolder(
                    source_dir / feed_partition.removeprefix("feed="), "delivery="
                )
                staging_dir.hand_over(
                    f"{delivery_partition}/{feed_partition}", target_dir
                )
            yield


def _split_lines_into_parts(
    archive_df: DataFrame, num_batches: int, lines_per_part: int
) -> DataFrame:
    """Return each line's partition columns and ``text``, in order. Add a header to parts that don't start at line 1."""
    parts_df = archive_df.withColumns(
        {
            "delivery": F.pmod(F.xxhash64("file_name"), F.lit(num_batches)),
            "file": F.col("file_name"),
            "part": F.floor(
                F.greatest(F.col("line_no") - 1, F.lit(0)) / lines_per_part
            ),
        }
    )
    is_first_in_part = (
        F.row_number().over(Window.partitionBy(*_FILE_PART_COLUMNS).orderBy("line_no"))
        == 1
    )
    headers_by_feed = {
        feed: ",".join(schema.names) for feed, schema in BRONZE_SCHEMAS.items()
    }
    header = F.when(
        is_first_in_part & (F.col("line_no") != 1),
        map_code_to_label("feed", headers_by_feed),
    )
    text_df = parts_df.withColumn("text", F.concat_ws("\n", header, "line_text"))
    return text_df.sortWithinPartitions(*_FILE_PART_COLUMNS, "line_no").select(
        *_FILE_PART_COLUMNS, "text"
    )

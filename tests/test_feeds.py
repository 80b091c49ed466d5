"""Reading CSV feeds. All lines are made up for the tests, and the broken ones are broken on purpose."""

import gzip
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from starlayer.schemas import (
    BRONZE_SCHEMAS,
    DATE,
    DEMOGRAPHICS,
    FEED_LINES,
    LOCATIONS,
    SALES,
)
from starlayer.session import session_settings
from starlayer.sources.archive import restore_files
from starlayer.sources.extracts import read_extract
from starlayer.sources.feeds import FeedRefused, parse_feed, read_feed, scan_lines
from starlayer.sources.folders import Folder
from starlayer.sources.scratch import create_scratch_folder
from tests.made_up import EDGE_CASE_FIELDS, write_extracts, write_feed_file
from tests.support import assert_same_table, row_multiset, expected, arrow_to_tuples


def test_text_is_preserved_and_only_empty_fields_are_null(spark, tmp_path):
    write_feed_file(
        tmp_path,
        DEMOGRAPHICS,
        "a.csv",
        [' "a" ,2024-02-29,NULL', "", ",,", "x\ry,,\t", "b,2023-02-29,F"],
    )
    expected_rows = [
        (' "a" ', date(2024, 2, 29), "NULL"),
        (None, None, None),
        ("x\ry", None, "\t"),
    ]
    assert row_multiset(
        read_feed(
            spark, str(tmp_path / DEMOGRAPHICS / "a.csv"), BRONZE_SCHEMAS[DEMOGRAPHICS]
        )
    ) == Counter(expected_rows)


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    (tmp_path / "repeated.csv").write_text("cid,cntry\ncid,cntry\n")
    (tmp_path / "blank.csv").write_text("\nK1,DE\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"CID,CNTRY\r\nK2,US\r\n"))
    expected_rows = [("cid", "cntry"), ("K1", "DE"), ("K2", "US")]
    assert row_multiset(
        read_feed(spark, str(tmp_path), BRONZE_SCHEMAS[LOCATIONS])
    ) == Counter(expected_rows)


def test_max_errors_applies_per_file(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_feed_file(
            tmp_path, LOCATIONS, name, ["K1,DE", "too few", "too,many,fields"]
        )
    assert (
        read_feed(spark, str(tmp_path), BRONZE_SCHEMAS[LOCATIONS], max_errors=2).count()
        == 2
    )
    with pytest.raises(FeedRefused, match="b.csv has 2 rejected lines"):
        read_feed(spark, str(tmp_path), BRONZE_SCHEMAS[LOCATIONS], max_errors=1)


def test_same_named_files_in_different_folders_are_validated_separately(
    spark, tmp_path
):
    for month in ("jan", "feb 1+1%"):
        (tmp_path / "a feed" / month).mkdir(parents=True)
        (tmp_path / "a feed" / month / "loc.csv").write_text(
            "cid,cntry\nK1,DE\n" + "broken\n" * 6
        )
    assert (
        read_feed(spark, str(tmp_path / "a feed"), BRONZE_SCHEMAS[LOCATIONS]).count()
        == 2
    )
    for path, file_names in {
        "a feed": ["jan/loc.csv", "feb 1+1%/loc.csv"],
        "a feed/jan/loc.csv": ["loc.csv"],
    }.items():
        lines_df = scan_lines(Folder(spark, str(tmp_path / path)))
        feed = parse_feed(
            lines_df, BRONZE_SCHEMAS[LOCATIONS], create_scratch_folder(spark, "feed")
        )
        assert row_multiset(feed.files()) == Counter(
            (name, 1, 6) for name in file_names
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    malformed_line_nos = range(2, 3000, 97)
    lines = [
        f"line {n}" if n in malformed_line_nos else f"K{n},DE" for n in range(2, 3000)
    ]
    for name in ("a.csv", "b.csv"):
        write_feed_file(tmp_path, LOCATIONS, name, lines)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = scan_lines(Folder(spark, str(tmp_path / LOCATIONS)))
        assert lines_df.select("block_start").distinct().count() > 5
        feed = parse_feed(
            lines_df, BRONZE_SCHEMAS[LOCATIONS], create_scratch_folder(spark, "feed")
        )
    rejects = row_multiset(feed.rejects().select("file_name", "line_no", "line_text"))
    assert rejects == Counter(
        (name, n, f"line {n}")
        for name in ("a.csv", "b.csv")
        for n in malformed_line_nos
    )
    assert (
        feed.rows().count()
        == feed.summary.rows_good
        == 2 * (len(lines) - len(malformed_line_nos))
    )


@pytest.mark.parametrize(
    ("text", "wanted", "misfiled"),
    [
        ("CID,cntry\nK1,DE\n", [("K1", "DE")], 0),
        ("customer,country\nK1,DE\n", [("K1", "DE")], 1),
        ("cid,cntry\nK1,DE\ncid,cntry\n", [("K1", "DE"), ("cid", "cntry")], 1),
        ("cid,cntry\n", [], 0),
    ],
)
def test_parsed_files_are_rewritten_only_if_header_was_misclassified(
    spark, warehouse, tmp_path, text, wanted, misfiled
):
    (tmp_path / "a.csv").write_text(text)
    lines_df = scan_lines(Folder(spark, str(tmp_path / "a.csv")))
    feed = parse_feed(
        lines_df, BRONZE_SCHEMAS[LOCATIONS], create_scratch_folder(spark, "feed")
    )
    parsed_files = {Path(uri).name for uri in feed.lines.inputFiles()}
    feed.move_rows(warehouse.bronze(LOCATIONS), max_errors=0).publish()

    bronze_df = warehouse.read_bronze(LOCATIONS)
    assert (row_multiset(bronze_df), feed.summary.misfiled) == (
        Counter(wanted),
        misfiled,
    )
    assert all(
        Path(uri).name in parsed_files for uri in bronze_df.inputFiles()
    ) == bool(wanted and not misfiled)


def test_files_restored_in_parts_match_archive(spark, tmp_path, awkward_extracts):
    archive_df = read_extract(spark, awkward_extracts, FEED_LINES)
    source = restore_files(archive_df, Folder(spark, str(tmp_path)), lines_per_part=20)
    feed = parse_feed(
        scan_lines(source / SALES),
        BRONZE_SCHEMAS[SALES],
        create_scratch_folder(spark, "feed"),
    )
    assert_same_table(
        feed.rows().drop("file_name").toArrow(),
        expected(awkward_extracts, "bronze_sales_from_files"),
    )
    counts_query = f"SELECT file_name, good, bad FROM result WHERE feed = '{SALES}'"
    assert row_multiset(feed.files()) == Counter(
        arrow_to_tuples(expected(awkward_extracts, "file_counts", counts_query))
    )
    expected_rejects = expected(
        awkward_extracts, "rejected_feed_lines", f"FROM result WHERE feed = '{SALES}'"
    )
    assert max(expected_rejects["line_no"].to_pylist()) > 10 * 20
    assert_same_table(
        feed.rejects().drop("path").toArrow(), expected_rejects.drop_columns("feed")
    )


@pytest.mark.parametrize("name", list(BRONZE_SCHEMAS))
def test_edge_case_field_validation_matches_plain_sql(spark, tmp_path, name):
    schema, lines = BRONZE_SCHEMAS[name], []
    for position, field in enumerate(schema):
        raw_values = EDGE_CASE_FIELDS[field.dataType] + EDGE_CASE_FIELDS[DATE]
        lines += [
            "," * position + raw_value + "," * (len(schema) - position - 1)
            for raw_value in raw_values
        ]
    archive = [
        ("a.csv", line_no, name, line)
        for line_no, line in enumerate(["header", *lines], 1)
    ]
    data_dir = write_extracts(tmp_path / "extracts", {FEED_LINES: archive})
    source = restore_files(
        read_extract(spark, data_dir, FEED_LINES),
        Folder(spark, str(tmp_path / "files")),
    )

    feed = parse_feed(
        scan_lines(source / name), schema, create_scratch_folder(spark, "feed")
    )
    expected_rejects = expected(data_dir, "rejected_feed_lines").drop_columns("feed")
    assert_same_table(feed.rejects().drop("path").toArrow(), expected_rejects)
    assert feed.summary.rows_good == len(lines) - expected_rejects.num_rows

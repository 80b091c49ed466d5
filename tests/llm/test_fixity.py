"""Test WARC I/O and replica audits. All pages and file corruption are synthetic."""

import gzip
import random
import shutil
from collections import Counter
from datetime import datetime

import pytest

from starlayer.llm import fixity
from starlayer.llm.fixity import MerkleTree, audit_replica
from starlayer.llm.warc import read_warc, write_warc
from starlayer.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import row_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 1)
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rng = random.Random(0)
    archive_dir = tmp_path_factory.mktemp("archives") / "the original"
    pages = [
        (page_id, f"https://example.org/{page_id}", prose(rng, 400))
        for page_id in range(900)
    ]
    write_warc(
        create_small_dataframe(spark, pages, PAGES_SCHEMA).coalesce(2),
        str(archive_dir),
        CAPTURE_TIME,
        file_bytes=250_000,
    )
    return archive_dir


@pytest.fixture(scope="module")
def tree(spark, archive):
    return MerkleTree.build(spark, str(archive), f"{archive}-tree")


@pytest.fixture
def replica(archive, tmp_path):
    return shutil.copytree(
        archive, tmp_path / "replica", ignore=shutil.ignore_patterns(".*")
    )


def records_by_file(tree: MerkleTree) -> list[list]:
    records = tree.records().orderBy("offset").collect()
    return [
        [record for record in records if record.file == file]
        for file in sorted({r.file for r in records})
    ]


def test_edge_case_pages_round_trip_through_standard_warc_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, "long " * 3_500_000]
    pages = [
        (page_id, f"https://example.org/é{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        pages[3],
        (None, None, "nameless"),
        (99, "https://example.org/a b\r\nContent-Length: 1", "tricky"),
    ]
    write_warc(
        with_conflicting_columns(
            create_small_dataframe(spark, pages, PAGES_SCHEMA).coalesce(2)
        ),
        str(tmp_path),
        CAPTURE_TIME,
    )

    urls = [url for _, url, _ in pages[:-2]] + [
        "about:blank",
        "https://example.org/a%20b%0D%0AContent-Length:%201",
    ]
    expected = Counter(
        (url, (html or "").encode())
        for url, (_, _, html) in zip(urls, pages, strict=True)
    )
    assert (
        row_multiset(read_warc(spark, str(tmp_path)).select("url", "block")) == expected
    )
    for file in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: resource\r\n"
        )


def test_merkle_leaves_match_warc_records(spark, archive, tree):
    columns = ["file", "offset", "record_id", "url"]
    assert row_multiset(tree.records().select(*columns)) == row_multiset(
        read_warc(spark, str(archive)).select(*columns)
    )
    file_sizes = dict(tree.records().groupBy("file").sum("length").collect())
    assert file_sizes == {
        file.name: file.stat().st_size for file in archive.glob("*.warc.gz")
    }


def test_audit_of_identical_replica_compares_only_roots(
    spark, tree, replica, monkeypatch
):
    replica_tree = MerkleTree.build(spark, str(replica), f"{replica}-tree")
    levels_read = set()
    original_nodes = MerkleTree.nodes
    monkeypatch.setattr(
        MerkleTree,
        "nodes",
        lambda self, level: levels_read.add(level) or original_nodes(self, level),
    )
    assert (
        replica_tree.root() == tree.root()
        and audit_replica(tree, replica_tree).collect() == []
    )
    assert levels_read == {"root"}


def test_audit_locates_bit_flip_by_traversing_one_branch(
    spark, tree, replica, monkeypatch
):
    corrupted = records_by_file(tree)[1][70]
    content = bytearray((replica / corrupted.file).read_bytes())
    content[corrupted.offset + corrupted.length - 20] ^= 1
    (replica / corrupted.file).write_bytes(content)
    replica_tree = MerkleTree.build(spark, str(replica), f"{replica}-tree")

    node_counts = []
    original_differing = fixity._differing
    monkeypatch.setattr(
        fixity,
        "_differing",
        lambda a, b: node_counts.append(a.count()) or original_differing(a, b),
    )
    audit_df = audit_replica(tree, replica_tree).select(
        "status", "file", "url", "expected_offset", "actual_offset"
    )
    assert row_multiset(audit_df) == {
        (
            "altered",
            corrupted.file,
            corrupted.url,
            corrupted.offset,
            corrupted.offset,
        ): 1
    }
    assert replica_tree.root() != tree.root() and sum(node_counts) < 90


def test_audit_classifies_each_corruption_type(spark, tree, replica):
    deleted, truncated, spliced, copied, *_ = records_by_file(tree)
    (replica / deleted[0].file).unlink()
    (replica / truncated[0].file).write_bytes(
        (replica / truncated[0].file).read_bytes()[: truncated[-2].offset + 600]
    )
    content = (replica / spliced[0].file).read_bytes()
    (replica / spliced[0].file).write_bytes(
        content[: spliced[-3].offset] + content[spliced[-2].offset :]
    )
    (replica / "more").mkdir()
    shutil.copy(replica / copied[0].file, replica / "more")

    records_by_status = {
        "missing": [*deleted, truncated[-1], spliced[-3]],
        "altered": [truncated[-2]],
        "moved": spliced[-2:],
    }
    expected = [
        (status, record.file, record.url)
        for status, records in records_by_status.items()
        for record in records
    ]
    expected += [("unexpected", f"more/{record.file}", record.url) for record in copied]
    audit_df = audit_replica(
        tree, MerkleTree.build(spark, str(replica), f"{replica}-tree")
    )
    assert row_multiset(audit_df.select("status", "file", "url")) == Counter(expected)


def test_empty_archive_matches_itself_and_reports_all_records_missing(
    spark, tree, tmp_path
):
    write_warc(
        create_small_dataframe(spark, [], PAGES_SCHEMA),
        str(tmp_path / "empty"),
        CAPTURE_TIME,
    )
    empty_tree = MerkleTree.build(
        spark, str(tmp_path / "empty"), str(tmp_path / "tree")
    )
    assert audit_replica(empty_tree, empty_tree).collect() == []
    assert row_multiset(audit_replica(tree, empty_tree).select("status")) == {
        ("missing",): 900
    }

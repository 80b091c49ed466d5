"""Audit two replicas of a web archive with Merkle trees and locate the records that differ.

The leaves are SHA-256 digests of the stored records. They are hashed, in order, into progressively larger offset
ranges, then into files, hash buckets of files (the ``shelves`` level) and a single root. Nodes are keyed by
location rather than record index, so a node covers the same bytes in every replica and has at most a few thousand
children.

Each tree is built alongside its replica and stored level by level. An audit never reads the archives: it compares
the roots, then at each lower level only the children of mismatched nodes.
"""

import hashlib
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlayer.llm.staging import Staging, checkpoint_result
from starlayer.llm.tasks import map_slices
from starlayer.llm.warc import read_record_header, read_files
from starlayer.operators.joins import semi_join
from starlayer.session import create_small_dataframe
from starlayer.sources.folders import Folder

# Sizes of the block and region offset ranges, and the number of buckets that files are hashed into.
BLOCK_BYTES = 1 << 16
REGION_BYTES = 1 << 22
NUM_FILE_BUCKETS = 4096

# Ordered from the root down. A node's key consists of the fields of its own level and all levels above it.
MERKLE_LEVELS = {
    "root": None,
    "shelves": "shelf int",
    "files": "file string",
    "regions": "region long",
    "blocks": "block long",
}
RECORD_SCHEMA = (
    "file string, offset long, length long, record_id string, url string, digest binary"
)
FINDING_SCHEMA = (
    "file string, status string, record_id string, url string, "
    "expected_offset long, expected_length long, actual_offset long, actual_length long"
)

# Gzip member header: magic number, deflate method, flags, modification time, compression level and OS.
_GZIP_HEADER_PATTERN = re.compile(
    rb"\x1f\x8b\x08[\x00-\x1f]....[\x00\x02\x04][\x00-\x13\xff]", re.DOTALL
)


class MerkleTree:
    """The persisted Merkle tree of one replica."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def build(cls, spark: SparkSession, archive_path: str, path: str) -> "MerkleTree":
        """Hash every byte of the archive files under ``archive_path`` and write the tree to a new folder."""
        tree = cls(spark, path)
        records = map_slices(
            read_files(spark, archive_path), _hash_records, RECORD_SCHEMA, most_bytes=0
        )
        key_columns = {
            "shelf": F.pmod(F.hash("file"), F.lit(NUM_FILE_BUCKETS)),
            "region": F.expr(f"offset div {REGION_BYTES}"),
            "block": F.expr(f"offset div {BLOCK_BYTES}"),
        }
        records.withColumns(key_columns).write.parquet((tree._folder / "records").path)

        children, child_key = tree.records(), "offset"
        for level in reversed(MERKLE_LEVELS):
            sorted_children = F.sort_array(
                F.collect_list(F.struct(child_key, "digest"))
            )
            digest = F.unhex(
                F.sha2(F.concat(F.lit(level), F.to_json(sorted_children)), 256)
            )
            children.groupBy(*_get_level_key_columns(level)).agg(
                digest.alias("digest")
            ).write.parquet((tree._folder / level).path)
            children = tree.nodes(level)
            child_key = "".join(_get_level_key_columns(level)[-1:])
        return tree

    def root(self) -> str:
        """Return the root digest in hex. This is all two sites need to exchange as long as their replicas match."""
        return self.nodes("root").first().digest.hex()

    def nodes(self, level: str) -> DataFrame:
        """Return the nodes at one of the ``MERKLE_LEVELS``, each with its ``digest``."""
        return self._read(
            level, ", ".join([*_get_level_key_fields(level), "digest binary"])
        )

    def records(self) -> DataFrame:
        """Return the leaves, which also serve as an index from record ids and URLs to files and offsets."""
        return self._read(
            "records", f"shelf int, region long, block long, {RECORD_SCHEMA}"
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet((self._folder / name).path)


def audit_replica(expected: MerkleTree, actual: MerkleTree) -> DataFrame:
    """Return a ``FINDING_SCHEMA`` row for each record that differs between the ``expected`` and ``actual`` replicas.

    ``status`` is ``moved`` for identical bytes at another offset in the same file, ``altered`` for different bytes
    with the same record id or, failing that, the same offset, and otherwise ``missing`` or ``unexpected``. Duplicate
    records are matched in offset order. Corruption in a record's first bytes hides its boundary, so it is reported
    as missing and the preceding record as altered. Identical replicas, including empty ones, produce no rows.
    """
    with Staging(expected.spark) as stage:
        frontier = None
        for level in MERKLE_LEVELS:
            frontier = stage(
                _differing(
                    *(
                        _filter_to_frontier(frontier, tree.nodes(level))
                        for tree in (expected, actual)
                    )
                )
            )
            if frontier.isEmpty():
                return create_small_dataframe(expected.spark, [], FINDING_SCHEMA)
            frontier = (
                frontier.select(*_get_level_key_columns(level))
                if _get_level_key_columns(level)
                else None
            )
        mismatched_records = _differing(
            *(
                _filter_to_frontier(frontier, tree.records())
                for tree in (expected, actual)
            )
        )
        schema = to_arrow_schema(StructType.fromDDL(FINDING_SCHEMA))

        def classify_mismatches(records: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_match_records(records.sort_by("offset").to_pylist())), schema
            )

        return checkpoint_result(
            mismatched_records.groupBy("file").applyInArrow(
                classify_mismatches, FINDING_SCHEMA
            )
        )


def _get_level_key_fields(level: str) -> list[str]:
    return list(MERKLE_LEVELS.values())[1 : list(MERKLE_LEVELS).index(level) + 1]


def _get_level_key_columns(level: str) -> list[str]:
    return [field.split()[0] for field in _get_level_key_fields(level)]


def _hash_records(files: pa.Array, contents: pa.Array) -> list[list]:
    """Split a file at apparent gzip member headers and hash each record.

    Finding the boundaries needs no decompression, so the scan resynchronises after corrupt data.
    """
    file = files[0].as_py()
    content = memoryview(contents[0].as_buffer())
    rows = []
    boundaries = {
        0,
        *(match.start() for match in _GZIP_HEADER_PATTERN.finditer(content)),
        len(content),
    }
    for start, end in pairwise(sorted(boundaries)):
        header = read_record_header(content[start:end])
        digest = hashlib.sha256(content[start:end]).digest()
        rows.append(
            (
                file,
                start,
                end - start,
                header.get("warc-record-id"),
                header.get("warc-target-uri"),
                digest,
            )
        )
    return [[row[column] for row in rows] for column in range(6)]


def _filter_to_frontier(frontier: DataFrame | None, nodes: DataFrame) -> DataFrame:
    return nodes if frontier is None else semi_join(nodes, frontier)


def _differing(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the symmetric difference of the inputs, with a boolean ``expected`` column marking each row's side."""
    combined = expected.withColumn("expected", F.lit(True)).union(
        actual.withColumn("expected", F.lit(False))
    )
    side_counts = combined.groupBy(*expected.columns).agg(
        F.max("expected").alias("expected"), F.count("*").alias("sides")
    )
    return side_counts.where("sides = 1").drop("sides")


def _match_records(records: list[dict]) -> Iterator[dict]:
    """Yield findings for one file's differing records, matching by digest, then record id, then offset."""
    expected_records = [record for record in records if record["expected"]]
    actual_by_offset = {
        record["offset"]: record for record in records if not record["expected"]
    }
    for match_key, status in (
        ("digest", "moved"),
        ("record_id", "altered"),
        ("offset", "altered"),
    ):
        offsets_by_key, unmatched = defaultdict(deque), []
        for record in actual_by_offset.values():
            offsets_by_key[record[match_key]].append(record["offset"])
        for record in expected_records:
            if record[match_key] is not None and offsets_by_key[record[match_key]]:
                yield _build_finding(
                    status,
                    expected=record,
                    actual=actual_by_offset.pop(
                        offsets_by_key[record[match_key]].popleft()
                    ),
                )
            else:
                unmatched.append(record)
        expected_records = unmatched
    yield from (
        _build_finding("missing", expected=record) for record in expected_records
    )
    yield from (
        _build_finding("unexpected", actual=record)
        for record in actual_by_offset.values()
    )


def _build_finding(status: str, **records_by_side: dict) -> dict:
    reference_record = records_by_side.get("expected") or records_by_side["actual"]
    locations = {
        f"{side}_{field}": record[field]
        for side, record in records_by_side.items()
        for field in ("offset", "length")
    }
    return {
        "status": status,
        **{name: reference_record[name] for name in ("file", "record_id", "url")},
        **locations,
    }

"""Write and read web archives in the WARC 1.1 format, with every record compressed as its own gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.arrays import as_objects
from starlayer.llm.tasks import map_slices, prepare_workers, slice_batch
from starlayer.sources.folders import Folder, OwnFolder

WARC_SUFFIX = ".warc.gz"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# A gzip member ends with its 4-byte uncompressed size. Up to this limit the last byte is zero, as ``write_files`` requires.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_READ_BYTES = 1 << 14


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime, file_bytes: int = 32 << 20
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a resource record, in files of about ``file_bytes``.

    ``captured_at`` is in UTC. No shuffle is needed. Null HTML is written as empty, a null URL as ``about:blank``, and
    spaces and control characters in a URL are percent-encoded. The record ID is derived from the page ID, URL and
    content, so a duplicate row is written again with the same ID.
    """
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bytes_written = 0
        for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
            rows = []
            for partition_id, page_id, url, html in zip(
                *map(as_objects, chunk.columns), strict=True
            ):
                content = _compress(
                    _build_resource_record(
                        page_id, url or "about:blank", html or b"", warc_date
                    )
                )
                file_name = (
                    f"{partition_id:05d}-{bytes_written // file_bytes:04d}{WARC_SUFFIX}"
                )
                rows.append(
                    {"file": file_name, "place": bytes_written, "content": content}
                )
                bytes_written += len(content)
            yield pa.RecordBatch.from_pylist(rows)

    prepare_workers(pages.sparkSession)
    input_df = pages.selectExpr(
        "spark_partition_id() AS task", "string(page_id)", "url", "binary(html)"
    )
    write_files(
        input_df.mapInArrow(
            serialize_records, "file string, place long, content binary"
        ),
        path,
    )


def write_files(chunks_df: DataFrame, path: str) -> None:
    """Write each ``file`` under ``path`` by concatenating its ``content`` in ``place`` order. It must not exist yet.

    Uses Spark's text writer, so any file system works and retried tasks leave no partial output. That writer always
    appends a line separator, so every ``content`` value must end in a zero byte, which serves as the separator.
    """
    body = F.expr(
        "if(substring(content, -1) = X'00', string(substring(content, 1, length(content) - 1)), "
        "raise_error('Every part of a file must end in a zero byte')) AS value"
    )
    folder = Folder(chunks_df.sparkSession, path).create()
    with OwnFolder(folder, "_writing-") as staging:
        sorted_df = chunks_df.sortWithinPartitions("file", "place").select("file", body)
        sorted_df.write.partitionBy("file").text(
            staging.path, compression="none", lineSep="\0"
        )
        for partition_dir in staging.names():
            (part_file,) = (staging / partition_dir).names()
            staging.hand_over(
                f"{partition_dir}/{part_file}",
                folder / partition_dir.removeprefix("file="),
            )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive under ``path``, with its relative path as ``file`` and its raw ``content``.

    Files are not split, so each must fit in a task's memory.
    """
    folder = Folder(spark, path).require()
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(folder.uri()).select(
        F.substr("path", F.lit(len(folder.uri()) + 2)).alias("file"), "content"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record: ``file``, ``offset``, ``record_type``, ``record_id``, ``url`` and ``block``.

    A corrupt file raises an error; run a fixity audit to locate the corruption.
    """

    def parse_records(files: pa.Array, contents: pa.Array) -> list[list]:
        file = files[0].as_py()
        rows = [
            (
                file,
                offset,
                fields.get("warc-type"),
                fields.get("warc-record-id"),
                fields.get("warc-target-uri"),
                block,
            )
            for offset, fields, block in _iter_records(
                file, memoryview(contents[0].as_buffer())
            )
        ]
        return [[row[column] for row in rows] for column in range(6)]

    schema = "file string, offset long, record_type string, record_id string, url string, block binary"
    return map_slices(read_files(spark, path), parse_records, schema, most_bytes=0)


def read_record_header(member: bytes) -> dict[str, str]:
    """Return a compressed record's header fields by lowercase name, or an empty dict if the header is unreadable."""
    for size in (1 << 9, 1 << 16):
        try:
            header, separator, _ = (
                zlib.decompressobj(_GZIP_WBITS)
                .decompress(member, size)
                .partition(_BLANK_LINE)
            )
        except zlib.error:
            break
        if separator and header.startswith(b"WARC/"):
            return _parse_header_fields(header)
    return {}


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _build_resource_record(
    page_id: str | None, url: str, block: bytes, warc_date: str
) -> bytes:
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def _compress(record: bytes) -> bytes:
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[start : start + _MAX_MEMBER_BYTES], 1, _GZIP_WBITS)
        for start in starts
    )


def _iter_gzip_members(content: memoryview) -> Iterator[tuple[int, bytes]]:
    pos = 0
    while pos < len(content):
        offset = pos
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof and pos < len(content):
            chunks.append(decompressor.decompress(content[pos : pos + _READ_BYTES]))
            pos = min(pos + _READ_BYTES, len(content)) - len(decompressor.unused_data)
        if not decompressor.eof:
            raise ValueError(f"The gzip member at byte {offset} is cut short")
        yield offset, b"".join(chunks)


def _iter_records(
    file: str, content: memoryview
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record with the offset of its first gzip member. Content-Length, not a delimiter, sets its end."""
    buffer, record_offset = b"", 0
    for member_offset, decompressed in _iter_gzip_members(content):
        buffer, record_offset, pos = (
            buffer + decompressed,
            record_offset if buffer else member_offset,
            0,
        )
        while (header_end := buffer.find(_BLANK_LINE, pos)) >= 0:
            fields = _parse_header_fields(buffer[pos:header_end])
            start = header_end + len(_BLANK_LINE)
            end = start + int(fields["content-length"])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            yield record_offset, fields, buffer[start:end]
            record_offset = member_offset
            pos = end + len(_BLANK_LINE)
        buffer = buffer[pos:]
    if buffer:
        raise ValueError(f"{file} ends inside the record at byte {record_offset}")

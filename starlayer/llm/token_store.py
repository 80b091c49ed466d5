"""Store a tokenised corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is sorted by ascending ``doc_id`` and stored in *segments* of whole documents. Each segment is a Parquet row
under ``segments/`` that holds the token ids as raw little-endian integers, the encoded boundaries and the document
ids. The segments written by one task form a *shard*. ``manifest.json`` records the token id dtype and each shard's
start offset. It is written last, so a folder without it is an incomplete write.
"""

import json
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlayer.llm.arrays import to_list_array, sizes_to_offsets
from starlayer.llm.byte_bpe import ByteBpeEncoder
from starlayer.llm.elias_fano import EliasFano
from starlayer.llm.staging import LOW_DISK_CONF
from starlayer.llm.tasks import map_slices, prepare_workers, release_memory, slice_batch
from starlayer.session import session_settings
from starlayer.sources.folders import Folder

MANIFEST_FILE = "manifest.json"
SEGMENT_SCHEMA = (
    "shard int, start_in_shard long, first_doc_id long, last_doc_id long, doc_ids array<long>, ids binary, "
    "boundaries struct<count int, low_width int, low binary, high binary, samples binary>"
)
# Segments are large rows, so Parquet must check sizes after every row. Otherwise a row group would hold 100 of them.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: ByteBpeEncoder,
    end_id: int,
    segment_bytes: int = 2 << 20,
) -> dict:
    """Tokenise each text in full, append ``end_id``, write the store to a new folder and return its manifest.

    A segment holds up to ``segment_bytes`` of text, or a single larger document. A null text is treated as empty.
    Every row is written: null ids sort first, and rows that share an id are ordered by the hash of their text.
    """
    if not 0 <= end_id <= np.iinfo(tokenizer.dtype).max:
        raise ValueError(f"The end id {end_id} does not fit the tokenizer's type of id")
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch, segment_bytes)
        ):
            ids, offsets = broadcast_tokenizer.value.encode(batch_slice["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            boundaries = EliasFano.encode(offsets + np.arange(len(offsets)))
            doc_ids = batch_slice["doc_id"].to_pylist()
            non_null_doc_ids = batch_slice["doc_id"].drop_null().to_pylist() or [None]
            row = (
                batch_slice["shard"][0].as_py(),
                start,
                non_null_doc_ids[0],
                non_null_doc_ids[-1],
                doc_ids,
                ids.tobytes(),
                boundaries._asdict(),
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            start += len(ids)
        release_memory()

    # Use the input partition id as the last sort key so that a heavily duplicated row can be spread across shards.
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    shards = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    folder = Folder(spark, path)
    with session_settings(spark, LOW_DISK_CONF):
        encoded = shards.select(
            "doc_id", "text", F.spark_partition_id().alias("shard")
        ).mapInArrow(encode_segments, SEGMENT_SCHEMA)
        encoded.write.options(**_ROW_GROUP_OPTIONS).parquet(
            f"{folder.path}/segments", compression="none"
        )

    bytes_per_token = np.dtype(tokenizer.dtype).itemsize
    shard_end = F.max(F.expr(f"start_in_shard + length(ids) div {bytes_per_token}"))
    shard_sizes = dict(_read_segments(folder).groupBy("shard").agg(shard_end).collect())
    *shard_starts, total_tokens = sizes_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)]
    ).tolist()
    manifest = {
        "dtype": tokenizer.dtype,
        "end_id": end_id,
        "tokens": total_tokens,
        "shard_starts": shard_starts,
    }
    folder.write_text(MANIFEST_FILE, json.dumps(manifest))
    return manifest


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset in the whole array, and ``ids`` including the end id.

    Pass a small collection of ``doc_ids`` to read only their segments and decode only their boundaries.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.require().read_text(MANIFEST_FILE))
    segments = _read_segments(folder)
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        predicates = [
            f"first_doc_id <= {int(doc_id)} AND last_doc_id >= {int(doc_id)}"
            for doc_id in requested_ids
        ]
        segments = segments.where(" OR ".join(predicates) or "false")

    def unpack_segment(shard, start_in_shard, doc_ids, ids, boundaries):
        doc_ids, boundaries = doc_ids.flatten(), EliasFano(**boundaries[0].as_py())
        ids = np.frombuffer(ids[0].as_buffer(), manifest["dtype"])
        segment_start = (
            manifest["shard_starts"][shard[0].as_py()] + start_in_shard[0].as_py()
        )
        if requested_ids is None:
            offsets = boundaries.select(0, boundaries.count)
            return (
                doc_ids,
                segment_start + offsets[:-1],
                to_list_array(ids.astype(np.int32), offsets),
            )
        matches = [
            (doc_id, position)
            for position, doc_id in enumerate(doc_ids.to_pylist())
            if doc_id in requested_ids
        ]
        token_ranges = [
            (doc_id, *boundaries.select(position, 2)) for doc_id, position in matches
        ]
        rows = [
            (doc_id, segment_start + start, ids[start:end].astype(np.int32))
            for doc_id, start, end in token_ranges
        ]
        return [[row[column] for row in rows] for column in range(3)]

    segment_data = segments.drop("first_doc_id", "last_doc_id")
    return map_slices(
        segment_data,
        unpack_segment,
        "doc_id long, start long, ids array<int>",
        most_bytes=0,
    )


def _read_segments(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder.path}/segments")

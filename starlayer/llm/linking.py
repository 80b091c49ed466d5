"""Find connected components of a document graph, contracting edges within each partition before the global merge."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlayer.llm.staging import checkpoint_result
from starlayer.llm.tasks import prepare_workers
from starlayer.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def find_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the smallest node in its component as ``parent``. Root nodes have no row.

    Each task contracts a bounded partition of the materialised ``edges`` into star graphs, which shortens paths and
    removes redundant edges. Stars from different partitions are then merged by ``connected_components``.
    """
    prepare_workers(edges.sparkSession)
    num_partitions = math.ceil(edges.count() / LINKS_PER_TASK)
    star_edges = (
        edges.select("node", "parent")
        .repartition(max(num_partitions, 1))
        .mapInArrow(_contract_edges, "node long, parent long")
    )
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else checkpoint_result(star_edges)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[roots][is_non_root]}
    )

"""Connected components of a graph represented as an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import join_lookup
from starlayer.operators.relational import drop_null_keys
from starlayer.sources.scratch import IterationMaterializer


def link_by_shared_values(
    df: DataFrame, id_column: str, match_cols: Sequence[str]
) -> DataFrame:
    """Build ``(node, parent)`` edges from each ID to the smallest ID with the same non-null ``match_cols`` values.

    This connects a group of n IDs with n - 1 edges instead of one edge per pair.
    """
    nodes = drop_null_keys(df, [id_column, *match_cols]).select(
        F.col(id_column).alias("node"), *match_cols
    )
    groups = nodes.groupBy(*match_cols).agg(
        F.min("node").alias("parent"), F.max("node").alias("largest")
    )
    edges = join_lookup(nodes, groups.filter("parent < largest"), match_cols, "inner")
    return edges.filter("node != parent").select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the smallest node of its component as ``parent``. Root nodes have no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither adds edges, and a chain of n nodes converges in about log n iterations.
    """
    oriented_edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    materializer = IterationMaterializer()
    edges = materializer.store(oriented_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materializer.store(_small_star(_large_star(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_parent = join_lookup(edges, _get_min_parents(edges), ["node"], "inner")
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.expr("bool_or(role = 'node') AS has_parent")
    )
    return degrees.filter("has_parent AND links > 1").isEmpty()

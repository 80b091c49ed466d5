"""Generate all member pairs within or between groups, including very large groups.

A plain self-join produces a group's n * n pairs in one task, and adaptive query execution misses the skew because
it only considers input bytes. Instead, each group is split into tiles and the tile pairs are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import join_lookup, semi_join
from starlayer.sources.scratch import materialize

TILE_SIZE = 250


def expand_group_pairs(
    links_df: DataFrame, members_df: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Expand each (``group_a``, ``group_b``) link into member pairs, ordered so that ``member_a`` < ``member_b``.

    ``members_df`` has one row per ``group`` and ``member``. A group linked to itself produces each of its pairs
    once. Any other columns of ``links_df`` are preserved.
    """
    links_df, num_partitions = materialize(links_df), int(
        links_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    linked_groups_df = links_df.select(
        F.explode(F.array("group_a", "group_b")).alias("group")
    )
    tiles_df = materialize(
        _build_tiles(materialize(semi_join(members_df, linked_groups_df)), tile_size)
    )
    left_df, right_df = (
        tiles_df.toDF(*(f"{name}_{side}" for name in tiles_df.columns)) for side in "ab"
    )

    link_tile_counts_df = join_lookup(
        links_df,
        right_df.filter("tile_b = 0").select("group_b", "tiles_b"),
        ["group_b"],
        "inner",
    )
    link_tiles_df = join_lookup(
        link_tile_counts_df, left_df, ["group_a"], "inner"
    ).repartition(num_partitions, "group_a", "group_b", "tile_a")
    tile_grid_df = link_tiles_df.withColumn(
        "tile_b",
        F.expr("explode(sequence(if(group_a = group_b, tile_a, 0), tiles_b - 1))"),
    )
    tile_pairs_df = join_lookup(
        tile_grid_df, right_df.drop("tiles_b"), ["group_b", "tile_b"], "inner"
    )
    pairs_df = (
        tile_pairs_df.repartition(
            num_partitions, "group_a", "group_b", "tile_a", "tile_b"
        )
        .select("*", F.posexplode("members_a").alias("place", "a"))
        .withColumn(
            "skipped", F.expr("if(group_a = group_b AND tile_a = tile_b, place + 1, 0)")
        )
        .withColumn(
            "b", F.expr("explode(slice(members_b, skipped + 1, size(members_b)))")
        )
    )
    member_cols = [
        F.least("a", "b").alias("member_a"),
        F.greatest("a", "b").alias("member_b"),
    ]
    return pairs_df.filter("a != b").select(
        *member_cols, *links_df.drop("group_a", "group_b").columns
    )


def _build_tiles(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per group and ``tile``, even if empty, with its ``members`` and the tile count ``tiles``."""
    tile_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    assigned_df = join_lookup(
        members_df, tile_counts_df, ["group"], "inner"
    ).withColumn("tile", F.pmod(F.xxhash64("member"), "tiles"))
    placeholders_df = tile_counts_df.filter("tiles > 1").withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    grouped = assigned_df.unionByName(
        placeholders_df, allowMissingColumns=True
    ).groupBy("group", "tiles", "tile")
    return grouped.agg(F.collect_list("member").alias("members"))

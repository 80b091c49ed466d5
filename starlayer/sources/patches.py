"""Merge-on-read updates for large tables, writing only the new rows of changed keys.

A *patch* contains the new rows for a set of keys, plus a delete marker for each key. A row is current unless a later
patch has a marker for its key. Keys are SQL expressions over the table's columns, and key comparison is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from starlayer.operators.joins import join_lookup, split_possible_matches
from starlayer.operators.sizing import is_large, is_broadcastable
from starlayer.schemas import INT, columns

# Patches add overhead to every read, so a table is compacted once it has this many.
MOST_PATCHES = 16


def patch_schema(schema: StructType) -> StructType:
    """Return the table schema extended with the patch metadata columns."""
    return StructType([*schema, *columns(_patch=INT, _marker=BooleanType())])


def build_patch(
    replaced_keys_df: DataFrame, new_rows_df: DataFrame, patch_number: int
) -> DataFrame:
    """Build a patch that replaces the rows of the given keys. ``replaced_keys_df`` must contain only the key columns."""
    markers_df = replaced_keys_df.distinct().withColumn("_marker", F.lit(True))
    patch_df = new_rows_df.withColumn("_marker", F.lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )
    return patch_df.withColumn("_patch", F.lit(patch_number))


def patched(base_df: DataFrame, patches_df: DataFrame, key_expr: str) -> DataFrame:
    """Apply patches, numbered from 1, to a base table and return the current rows.

    For a large table, only rows that a patch may have replaced are shuffled.
    """
    latest_markers_df = (
        patches_df.filter("_marker")
        .groupBy(F.expr(key_expr).alias("_key"))
        .agg(F.max("_patch").alias("_newest"))
    )

    def apply_patches(df: DataFrame) -> DataFrame:
        all_rows_df = df.withColumn("_patch", F.lit(0)).unionByName(
            patches_df.filter("NOT _marker").drop("_marker")
        )
        keyed_df = all_rows_df.withColumn("_key", F.expr(key_expr))
        is_superseded = F.col("_patch") < F.col("_newest")
        current_df = join_lookup(
            keyed_df,
            latest_markers_df,
            ["_key"],
            "left_anti",
            nulls_match=True,
            conditions=[is_superseded],
        )
        return current_df.select(*base_df.columns)

    if not is_large(base_df) or is_broadcastable(latest_markers_df):
        return apply_patches(base_df)
    candidates_df, unchanged_df = split_possible_matches(
        base_df.withColumn("_key", F.expr(key_expr)), latest_markers_df.select("_key")
    )
    return unchanged_df.drop("_key").union(apply_patches(candidates_df.drop("_key")))


def build_patched_sql(
    base_query: str, patches_table: str, key_expr: str, column_names: Sequence[str]
) -> str:
    """Build the SQL equivalent of ``patched`` for use in a permanent view."""
    select_list = ", ".join(column_names)
    return f"""
        WITH all_rows AS (
            SELECT *, 0 AS _patch FROM ({base_query}) UNION ALL SELECT {select_list}, _patch FROM {patches_table} WHERE NOT _marker
        ), newest AS (
            SELECT {key_expr} AS _key, max(_patch) AS _newest FROM {patches_table} WHERE _marker GROUP BY ALL
        )
        SELECT {select_list} FROM all_rows LEFT ANTI JOIN newest ON {key_expr} <=> _key AND _patch < _newest"""

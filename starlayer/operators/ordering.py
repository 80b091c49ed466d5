"""Global row numbers, running totals and quantiles that avoid a single-partition window.

The table is range-partitioned, sorted and materialized. Each partition is then offset by the total of the
preceding partitions. Materializing fixes the partition boundaries, so executor loss cannot change the results.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions import ColumnOrName
from starlayer.functions.measures import total, integer_divide
from starlayer.operators.joins import join_lookup
from starlayer.operators.lanes import PARTITION_SALT, with_partition_salt
from starlayer.sources.scratch import materialize

_RANGE_ID = "_range"
_ROW_ID = "_row_id"


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Using the salt as the last sort key lets a heavily repeated value be split across partitions.
    partitioned_df = (
        with_partition_salt(df)
        .repartitionByRange(*order_by, PARTITION_SALT)
        .sortWithinPartitions(*order_by)
        .drop(PARTITION_SALT)
    )
    id_cols = {
        _RANGE_ID: F.spark_partition_id(),
        _ROW_ID: F.monotonically_increasing_id(),
    }
    return materialize(partitioned_df.withColumns(id_cols))


def _compute_range_offset(
    partitioned_df: DataFrame, size: Column, origin: Column
) -> Column:
    """Return each row's offset: the total ``size`` of preceding partitions minus its own partition's ``origin``.

    Collects one row per partition to the driver.
    """
    partition_stats = sorted(
        partitioned_df.groupBy(_RANGE_ID).agg(size, origin).collect()
    )
    offsets = [0] * (partition_stats[-1][_RANGE_ID] + 1 if partition_stats else 1)
    cumulative_size = 0
    for range_id, range_size, range_origin in partition_stats:
        offsets[range_id] = cumulative_size - range_origin
        cumulative_size += range_size
    return F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE_ID}]"
    )


def assign_surrogate_key(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Prepend a 64-bit key column that numbers the rows consecutively from ``start`` in the given order."""
    partitioned_df = _materialize_range_partitions(df, order_by)
    offset = _compute_range_offset(
        partitioned_df, size=F.count("*"), origin=F.min(_ROW_ID)
    )
    return partitioned_df.select(
        (F.col(_ROW_ID) + offset + start).alias(output_col), *df.columns
    )


def rank_within_groups(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Number the rows of each group from 1, supporting groups too large for a single task."""
    numbered_df = assign_surrogate_key(df, output_col, [*group_cols, *order_by])
    group_starts_df = numbered_df.groupBy(*group_cols).agg(
        F.min(output_col).alias("_first")
    )
    joined_df = join_lookup(
        numbered_df, group_starts_df, group_cols, "inner", nulls_match=True
    )
    return joined_df.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    rank: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of the integer ``value_col`` and, optionally, a row number named ``rank``."""
    partitioned_df = _materialize_range_partitions(df, order_by)
    running_window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_running_total = F.coalesce(
        F.sum(value_col).over(running_window), F.lit(0)
    )
    new_cols = {
        output_col: partition_running_total
        + _compute_range_offset(partitioned_df, size=total(value_col), origin=F.lit(0))
    }
    if rank:
        new_cols[rank] = (
            F.col(_ROW_ID)
            + _compute_range_offset(
                partitioned_df, size=F.count("*"), origin=F.min(_ROW_ID)
            )
            + 1
        )
    return partitioned_df.withColumns(new_cols).drop(_RANGE_ID, _ROW_ID)


def quantile_columns(
    value_col: str,
    cumulative_count: Column,
    total_count: Column,
    quantiles: Mapping[str, Fraction],
) -> list[Column]:
    """Build aggregate expressions that compute nearest-rank quantiles from a cumulative histogram."""
    agg_exprs = []
    for name, quantile in quantiles.items():
        target_rank = integer_divide(
            total_count * quantile.numerator + (quantile.denominator - 1),
            F.lit(quantile.denominator),
        )
        agg_exprs.append(
            F.min(F.when(cumulative_count >= target_rank, F.col(value_col))).alias(name)
        )
    return agg_exprs


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``row_count`` and exact ``quantiles``, ignoring rows where ``value_col`` is null.

    Rows are first aggregated into a histogram. The running total of a high-cardinality group can span partitions.
    """
    histogram_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_df = with_running_total(
        histogram_df, "_so_far", "_rows", [*group_cols, value_col]
    )
    group_stats_df = cumulative_df.groupBy(*group_cols).agg(
        F.min(F.col("_so_far") - F.col("_rows")).alias("_before"),
        F.sum("_rows").alias("row_count"),
    )
    agg_exprs = quantile_columns(
        value_col, F.col("_so_far") - F.col("_before"), F.col("row_count"), quantiles
    )
    joined_df = join_lookup(
        cumulative_df, group_stats_df, group_cols, "inner", nulls_match=True
    )
    return joined_df.groupBy(*group_cols, "row_count").agg(*agg_exprs)

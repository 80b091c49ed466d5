"""Deterministic random sampling.

Each row gets an exponentially distributed arrival time derived from the hash of its values, and the earliest rows
are selected. The sample therefore depends on the data and the seed, but not on row order or partitioning. Duplicate
rows are separate candidates: of n copies, the first arrives at rate n, the second follows at rate n - 1, and so on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.joins import join_lookup
from starlayer.sources.scratch import materialize

# Number of histogram slots per group. Rows are assigned to a slot by their first random value.
SLOTS = 2**14


def sample_per_group(
    df: DataFrame, group_col: str, quota: int, seed: int = 0, size: str | None = None
) -> DataFrame:
    """Sample ``quota`` rows from each group, uniformly and without replacement.

    If given, ``size`` names an additional column holding the group's total row count.
    """

    def hash_to_uniform(copy_index: Column) -> Column:
        # xxhash64 skips nulls, so include null indicators to distinguish their positions.
        row_hash = F.xxhash64(
            *df.columns, *map(F.isnull, df.columns), copy_index, F.lit(seed)
        )
        return F.shiftrightunsigned(row_hash, 11) / float(2**53)

    def draw_interarrival_time(copy_index: Column) -> Column:
        return -F.log1p(-hash_to_uniform(copy_index)) / (F.col("_copies") - copy_index)

    def take_earliest_arrivals(arrivals_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(group_col).orderBy("_arrival"))
        return arrivals_df.withColumn("_rank", rank).filter(F.col("_rank") <= quota)

    candidates_df = _prefilter_sample_candidates(
        df.withColumn("_slot", F.floor(hash_to_uniform(F.lit(0)) * SLOTS)),
        group_col,
        quota,
    )
    distinct_df = candidates_df.groupBy(*df.columns, "_size").agg(
        F.count("*").alias("_copies")
    )
    # If a row's first copy ranks outside the quota, so do all of its later copies.
    top_candidates_df = take_earliest_arrivals(
        distinct_df.withColumn("_arrival", draw_interarrival_time(F.lit(0)))
    )
    max_copy_index = F.least("_copies", F.lit(quota)).cast("int") - 1
    copies_df = top_candidates_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), max_copy_index))
    )
    arrival_time = F.sum(draw_interarrival_time(F.col("_copy"))).over(
        Window.partitionBy(group_col, "_rank").orderBy("_copy")
    )
    extra_cols = [F.col("_size").alias(size)] if size else []
    return take_earliest_arrivals(
        copies_df.withColumn("_arrival", arrival_time)
    ).select(*df.columns, *extra_cols)


def _prefilter_sample_candidates(
    df: DataFrame, group_col: str, quota: int
) -> DataFrame:
    """Keep the rows that could be sampled and add their group's ``_size``.

    This leaves a few percent of a large group, and only those rows need their duplicates counted. A slot is pruned
    if its rows would arrive after the cutoff even if they were all identical. The cutoff is chosen so that the
    probability of fewer than ``quota`` rows arriving before it is below 1e-30.
    """
    slot_counts_df = (
        df.groupBy(group_col, "_slot")
        .count()
        .withColumn("_size", F.sum("count").over(Window.partitionBy(group_col)))
    )
    cutoff_fraction = (2 * quota + 100) / F.col("_size")
    min_arrival_time = F.col("_slot") / SLOTS / F.col("count")
    candidate_slots_df = materialize(
        slot_counts_df.filter(
            (cutoff_fraction >= 1) | (min_arrival_time <= -F.log1p(-cutoff_fraction))
        ).drop("count")
    )
    return join_lookup(
        df, candidate_slots_df, [group_col, "_slot"], "inner", nulls_match=True
    )

"""High-cardinality aggregations that keep task size bounded as the table grows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import split_by_keys
from starlayer.operators.sizing import is_large, estimate_key_distribution
from starlayer.sources.scratch import materialize


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    store: bool = False,
) -> DataFrame:
    """Return ``reduce_fn(df)``. The function must reduce each key to a few rows, independently of other keys.

    In a large table, hot keys are pre-aggregated map-side. For the other keys that would only use up task memory,
    so they are first repartitioned according to their row count. This scans the table three times; set ``store``
    to materialize it first if it is expensive to compute.
    """
    if not is_large(df):
        return reduce_fn(df)
    return _reduce_with_skew_split(materialize(df) if store else df, keys, reduce_fn)


def _reduce_with_skew_split(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    distribution = estimate_key_distribution(df, keys)
    hot_df, cold_df = split_by_keys(df, distribution.frequent)
    return reduce_fn(hot_df).unionByName(
        reduce_fn(cold_df.repartition(distribution.tasks, *keys))
    )


def aggregate_with_distinct_counts(
    df: DataFrame,
    key: str,
    distinct_counts: Mapping[str, str],
    metrics: Mapping[str, tuple[Callable[[str], Column], Column]],
) -> DataFrame:
    """Return one row per ``key``, with an exact count for each entry in ``distinct_counts``, then the ``metrics``.

    Each metric pairs an aggregate function with its input. The function must support re-aggregation, like sum, min or max.
    """
    count_cols = list(distinct_counts.values())
    input_df = df.select(
        key, *count_cols, *[value.alias(name) for name, (_, value) in metrics.items()]
    )
    metric_aggs = [agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items()]
    if not is_large(input_df):
        return input_df.groupBy(key).agg(
            *[
                F.count_distinct(col).alias(name)
                for name, col in distinct_counts.items()
            ],
            *metric_aggs
        )

    def mask_except(*names: str) -> Column:
        return F.struct(
            *[
                F.when(F.lit(name in names), F.col(name)).alias(name)
                for name in (*count_cols, *metrics)
            ]
        )

    def expand_rows(subset_df: DataFrame) -> DataFrame:
        """Emit each row once per counted column. Only the first copy carries the metric values."""
        return subset_df.select(
            key,
            F.inline(
                F.array(
                    mask_except(count_cols[0], *metrics),
                    *map(mask_except, count_cols[1:])
                )
            ),
        )

    def aggregate_by_value(expanded_df: DataFrame) -> DataFrame:
        return expanded_df.groupBy(key, *count_cols).agg(*metric_aggs)

    def aggregate_by_key(partial_df: DataFrame) -> DataFrame:
        return partial_df.groupBy(key).agg(
            *[F.count(col).alias(name) for name, col in distinct_counts.items()],
            *metric_aggs
        )

    # A cold key is fully aggregated in one task. A hot key may have too many distinct values for that.
    materialized_df = materialize(input_df)
    distribution = estimate_key_distribution(materialized_df, [key])
    hot_df, cold_df = split_by_keys(materialized_df, distribution.frequent)
    hot_partial_df = _reduce_with_skew_split(
        expand_rows(hot_df), [key, *count_cols], aggregate_by_value
    )
    cold_partial_df = aggregate_by_value(
        expand_rows(cold_df.repartition(distribution.tasks * len(count_cols), key))
    )
    return aggregate_by_key(hot_partial_df).unionByName(
        aggregate_by_key(cold_partial_df)
    )

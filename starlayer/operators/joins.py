"""Skew-resistant joins.

Spark broadcasts a side that it estimates to be small enough, and shuffles otherwise. A broadcast is forced only for
data already capped at the session's broadcast threshold: a list of hot keys, or a Bloom filter.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_if_string
from starlayer.operators.lanes import PARTITION_SALT, with_partition_salt
from starlayer.operators.relational import drop_null_keys, filter_any
from starlayer.operators.sizing import (
    SAMPLE_STEP,
    broadcast_limit,
    is_large,
    estimate_key_distribution,
    is_broadcastable,
)
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize

# A lookup key with more rows than this is a hot key. Hot keys are detected by sampling.
HOT_KEY_ROWS = 10_000
# Minimum size assumed per row, because duplicate rows compress to almost nothing in Parquet but not in memory.
MIN_ROW_BYTES = 4
# Each Bloom filter row holds a 64-bit word and its index.
BLOOM_FILTER_ROW_BYTES = 16

_MATCH_KEY = "_match"
_SALT = "_piece"

# A join whose lookup side has been analyzed once and can be reused across tables or batches.
PreparedJoin = Callable[[DataFrame], DataFrame]
_PreparedJoinWithSource = Callable[[DataFrame, DataFrame | None], DataFrame]


class Lookup(NamedTuple):
    """A lookup table, its join key, and the columns to select from it."""

    table: DataFrame
    key: str
    columns: Sequence[str]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    conditions: Sequence[Column] = (),
    shuffle: bool = False,
) -> DataFrame:
    """Join on shared key columns, using a plan that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    depends on the join's partitioning. An aggregation on the same key, before or after the join, prevents that.
    A lookup that is too large to broadcast is therefore also joined on the key's hash. This does not change the
    result, but gives the join its own shuffle. ``shuffle`` forces this even if the lookup appears small.
    """
    if shuffle:
        lookup = lookup.hint("merge")
    return _join(
        df,
        lookup,
        keys,
        how,
        nulls_match,
        conditions,
        on_hash=shuffle or not is_broadcastable(lookup),
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    conditions: Sequence[Column] = (),
    on_hash: bool = False,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        F.expr(f"`{left}` {'<=>' if nulls_match else '='} `{right}`")
        for left, right in key_aliases.items()
    ]
    if on_hash:
        # Put the hash first so the pre-join sort rarely has to compare the keys. Keep it an expression: a column would
        # be shuffled too, and hashes don't compress. The seed stops consecutive joins on a key from sharing a shuffle.
        seed = F.lit(crc32(" ".join([how, *df.columns, *lookup.columns]).encode()))
        key_conditions.insert(
            0,
            F.hash(seed, *keys) == F.hash(seed, *_cast_keys_to_match(df, key_aliases)),
        )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    ).drop(*key_aliases.values())


def _cast_keys_to_match(df: DataFrame, key_aliases: Mapping[str, str]) -> list[Column]:
    """Cast the right-side keys to their types in ``df``, so that equal keys have equal hashes."""
    return [
        F.col(right).try_cast(df.schema.toNullable()[left].dataType)
        for left, right in key_aliases.items()
    ]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None,
    conditions: Sequence[Column] = (),
    shuffle: bool = False,
) -> DataFrame:
    """Left join facts to a dimension like ``join_lookup``, keeping task size bounded as the fact table grows.

    If neither side is small, facts with hot keys are broadcast-joined to just their dimension rows and are not
    shuffled. The remaining facts have no hot keys and are repartitioned according to their row count.

    Key frequencies are estimated from ``source``, the facts before any other join. Pass None for facts that are
    expensive to compute, to join them in a single pass.
    """
    if (
        source is not None
        and (shuffle or not is_broadcastable(dimension))
        and is_large(source)
    ):
        hot_keys, num_partitions = estimate_key_distribution(source, keys)
        hot_dimension = materialize(
            _join(dimension, F.broadcast(hot_keys), keys, "left_semi")
        )
        if can_broadcast(hot_dimension):
            hot_facts, cold_facts = split_by_keys(facts, hot_keys)
            repartitioned = [
                side.repartition(num_partitions, *keys)
                for side in (cold_facts, dimension)
            ]
            cold_joined = _join(
                repartitioned[0],
                repartitioned[1].hint("merge"),
                keys,
                conditions=conditions,
            )
            return _join(
                hot_facts, hot_dimension, keys, conditions=conditions
            ).unionByName(cold_joined)
    return join_lookup(facts, dimension, keys, conditions=conditions, shuffle=shuffle)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into rows that match a small, materialized ``keys_df`` and the rest. Null-safe, with no shuffle."""
    return [
        _join(df, F.broadcast(keys_df), keys_df.columns, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    ]


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row that matches ``keys_df`` (null-safe) and for a few false positives.

    If the keys are too large to broadcast, a Bloom filter of them is broadcast instead. ``df`` is shuffled only if
    broadcasts are disabled for the session.
    """
    num_words = broadcast_limit(df) // BLOOM_FILTER_ROW_BYTES
    flagged_keys = keys_df.distinct().withColumn(flag_col, F.lit(True))
    if num_words < 1 or is_broadcastable(flagged_keys):
        return join_lookup(
            df, flagged_keys, keys_df.columns, nulls_match=True
        ).withColumn(flag_col, F.isnotnull(flag_col))

    def word_index(key_hash: Column) -> Column:
        return F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))

    def bit_mask(key_hash: Column) -> Column:
        positions = [
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions],
        )

    probe_hash = F.xxhash64(*keys_df.columns)
    build_hash = F.xxhash64(
        *_cast_keys_to_match(df, {key: key for key in keys_df.columns})
    )
    bloom_filter = keys_df.groupBy(word_index(build_hash).alias("_word")).agg(
        F.bit_or(bit_mask(build_hash)).alias("_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_filter), word_index(probe_hash) == F.col("_word"), "left"
    )
    return probed_df.withColumn(
        flag_col,
        F.col("_bits")
        .bitwiseAND(bit_mask(probe_hash))
        .eqNullSafe(bit_mask(probe_hash)),
    ).drop("_word", "_bits")


def split_possible_matches(df: DataFrame, keys_df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into rows flagged by ``flag_possible_matches`` and definite non-matches. Each result scans ``df``."""
    flagged_df = flag_possible_matches(df, keys_df, "_suspect")
    return [
        flagged_df.filter(predicate).drop("_suspect")
        for predicate in ("_suspect", "NOT _suspect")
    ]


def semi_join(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False, few: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns.

    Set ``few`` when few rows are expected to match, to filter out non-matching rows before any shuffle.
    """
    if few and broadcast_limit(df) > 0 and not is_broadcastable(keys_df):
        df, _ = split_possible_matches(df, keys_df)
    return join_lookup(
        df, keys_df.distinct(), keys_df.columns, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``: the complement of ``semi_join``."""
    return join_lookup(
        df, keys_df.distinct(), keys_df.columns, "left_anti", nulls_match
    )


def anti_join_aggregated(aggregated_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``anti_join``, for a DataFrame that is aggregated by the join keys.

    Spark pushes an anti join below the aggregation, where it shuffles and sorts every row. An outer join is not pushed down.
    """
    flagged_keys = keys_df.distinct().withColumn("_known", F.lit(True))
    return (
        aggregated_df.join(flagged_keys, keys_df.columns, "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join to a lookup that may itself be skewed. See ``join_dimension`` for ``source``.

    Spark cannot split the right side of a left join. If the lookup is too large to broadcast, its hot keys
    are therefore salted, and each row of ``df`` with a hot key is replicated once per salt value.
    """
    return _prepare_skewed_join(lookup, keys)(df, source)


def _prepare_skewed_join(
    lookup: DataFrame, keys: Sequence[str]
) -> _PreparedJoinWithSource:
    if can_broadcast(lookup):
        return lambda df, source: join_lookup(df, lookup, keys)
    hot_keys = materialize(_find_hot_keys(lookup, keys))
    if hot_keys.isEmpty():
        # Spark estimates the lookup's size after column pruning, which may leave only the keys.
        keys_df = lookup.select(*keys)
        shuffle = is_broadcastable(lookup) or (
            is_broadcastable(keys_df) and not can_broadcast(keys_df)
        )
        return lambda df, source: join_dimension(
            df, lookup, keys, source, shuffle=shuffle
        )

    salt = F.coalesce(
        F.pmod(F.hash(*lookup.columns, PARTITION_SALT), "_pieces") + 1, F.lit(0)
    )
    with_salt_counts = join_lookup(with_partition_salt(lookup), hot_keys, keys)
    salted_lookup = materialize(
        with_salt_counts.select(*lookup.columns, salt.alias(_SALT))
    )
    hot_key_salts = materialize(
        salted_lookup.filter(F.col(_SALT) > 0).select(*keys, _SALT).distinct()
    )

    def join_salted(df: DataFrame, source: DataFrame | None) -> DataFrame:
        replicated_df = join_lookup(df, hot_key_salts, keys).fillna(0, [_SALT])
        return join_lookup(
            replicated_df,
            salted_lookup,
            [*keys, _SALT],
            shuffle=is_broadcastable(salted_lookup),
        ).drop(_SALT)

    return join_salted


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold by both estimated size and actual row count."""
    return is_broadcastable(df) and df.coalesce(
        1
    ).count() * MIN_ROW_BYTES <= broadcast_limit(df)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the hot keys and their salt counts (``_pieces``). Sampling error does not affect the join result."""
    num_salts = F.ceil(F.count("*") * SAMPLE_STEP / HOT_KEY_ROWS).alias("_pieces")
    return (
        drop_null_keys(df, keys)
        .sample(1 / SAMPLE_STEP, seed=0)
        .groupBy(*keys)
        .agg(num_salts)
        .filter("_pieces > 1")
    )


def enrich(
    df: DataFrame, lookup: DataFrame, on: tuple[str, str], cols: Sequence[str]
) -> DataFrame:
    """Left join ``cols`` from ``lookup``; ``on`` names the join key in ``df`` and in ``lookup``.

    String keys are normalized before matching, and null keys never match. Unmatched rows are kept, with nulls.
    A row with multiple matches appears once per match.
    """
    own_key, lookup_key = on
    return _prepare_lookup(own_key, Lookup(lookup, lookup_key, cols))(df, None)


def _with_match_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(_MATCH_KEY, normalize_if_string(df, key))


def _prepare_lookup(own_key: str, lookup: Lookup) -> _PreparedJoinWithSource:
    join = _prepare_skewed_join(
        _with_match_key(lookup.table, lookup.key).select(_MATCH_KEY, *lookup.columns),
        [_MATCH_KEY],
    )

    def apply_lookup(df: DataFrame, source: DataFrame | None) -> DataFrame:
        return join(
            _with_match_key(df, own_key),
            None if source is None else _with_match_key(source, own_key),
        ).drop(_MATCH_KEY)

    return apply_lookup


def _prepare_lookups(lookups: Sequence[tuple[str, Lookup]]) -> _PreparedJoinWithSource:
    jobs = [partial(_prepare_lookup, own_key, lookup) for own_key, lookup in lookups]
    joins = run_concurrently(lookups[0][1].table.sparkSession, jobs) if lookups else []
    return lambda df, source: reduce(lambda acc, join: join(acc, source), joins, df)


def integrate_sources(
    master: DataFrame, key: str, sources: Sequence[Lookup]
) -> DataFrame:
    """Enrich ``master`` with columns from several source systems, joined on ``key``."""
    return _prepare_lookups([(key, source) for source in sources])(master, None)


def resolve_keys(facts: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Replace each business key in ``lookups`` with its dimension's columns, which are null if there is no match."""
    return make_key_resolver(lookups)(facts)


def make_key_resolver(lookups: Mapping[str, Lookup]) -> PreparedJoin:
    """Return a reusable form of ``resolve_keys``. The dimensions are analyzed, and salted if needed, only once."""
    join = _prepare_lookups(list(lookups.items()))
    return lambda facts: join(facts, facts).drop(*lookups)


def flag_dimension_matches(
    facts: DataFrame, dimensions: Mapping[str, Lookup]
) -> DataFrame:
    """Add a ``_has_<key>`` column for each key in ``dimensions``, true if the row's key exists in that dimension.

    Only distinct fact keys are joined to a dimension. The fact rows are joined to just the missing keys, usually few.
    """

    def find_missing_keys(key: str, dimension: Lookup) -> DataFrame:
        fact_keys = (
            _with_match_key(drop_null_keys(facts, [key]), key)
            .select(_MATCH_KEY)
            .distinct()
        )
        return materialize(
            anti_join_aggregated(
                fact_keys,
                _with_match_key(dimension.table, dimension.key).select(_MATCH_KEY),
            )
        )

    jobs = [
        partial(find_missing_keys, key, dimension)
        for key, dimension in dimensions.items()
    ]
    result_df = facts
    for key, missing_keys in zip(
        dimensions, run_concurrently(facts.sparkSession, jobs), strict=True
    ):
        flagged_df = join_lookup(
            _with_match_key(result_df, key),
            missing_keys.withColumn("_missing", F.lit(True)),
            [_MATCH_KEY],
        )
        result_df = flagged_df.withColumn(
            f"_has_{key}", F.isnotnull(key) & F.isnull("_missing")
        ).drop(_MATCH_KEY, "_missing")
    return result_df


def find_orphans(facts: DataFrame, dimensions: Mapping[str, Lookup]) -> DataFrame:
    """Return the fact rows with no match in at least one dimension, enriched from the dimensions that do match.

    Dimension attributes are joined only to the orphans, after filtering each dimension to the rows they may reference.
    """
    orphan_conditions = [~F.col(f"_has_{key}") for key in dimensions]
    result_df = orphans = materialize(
        filter_any(
            flag_dimension_matches(facts, dimensions), *orphan_conditions
        ).select(*facts.columns)
    )
    for key, dimension in dimensions.items():
        orphan_keys = _with_match_key(orphans, key).select(_MATCH_KEY)
        filtered_dimension, _ = split_possible_matches(
            _with_match_key(dimension.table, dimension.key), orphan_keys
        )
        result_df = enrich(
            result_df, filtered_dimension, (key, dimension.key), dimension.columns
        )
    return result_df

"""Test the sketch's theoretical properties, and near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starlayer.llm import linking, near_dedup
from starlayer.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starlayer.llm.set_sketch import JointEstimate, merge, sketch
from starlayer.session import session_settings, create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONF,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import row_multiset


def sketch_rows(sets: np.ndarray) -> np.ndarray:
    return sketch(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1], 200)


def random_sets(count: int, size: int) -> np.ndarray:
    return np.random.default_rng(size).integers(0, 2**64, (count, size), np.uint64)


@pytest.mark.parametrize("size", [1, 2, 40, 3000])
def test_merged_sketch_equals_sketch_of_union(size):
    sets = random_sets(5, size)
    merged = merge(sketch_rows(sets[:, : size // 2]), sketch_rows(sets[:, size // 3 :]))
    assert np.array_equal(merged, sketch_rows(sets))


@pytest.mark.parametrize(
    ("ours", "theirs", "similarity"),
    [(90, 90, 0.8), (80, 100, 0.8), (70, 60, 0.3), (50, 50, 0)],
)
def test_register_collision_rate_and_estimate_match_jaccard_similarity(
    ours, theirs, similarity
):
    sets = random_sets(1000, 100)
    a = sketch_rows(sets[:, :ours])
    b = sketch_rows(sets[:, -theirs:])
    estimate = JointEstimate(a, b, np.full(1000, ours), np.full(1000, theirs))
    assert (a == b).mean() == pytest.approx(similarity, abs=0.005)
    assert (a == b).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        similarity**5, abs=0.01
    )
    assert estimate.similarity.mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.similarity.std() <= (a == b).mean(axis=1).std() + 0.002
    assert set(estimate.may_reach(0.8, risk=1e-8)) == {similarity >= 0.8}


def brute_force(rows: list[tuple], config: SimilarityConfig) -> Counter:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.shingle + 1, 1)) if words else []
        return {tuple(words[start : start + config.shingle]) for start in starts}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    threshold_pct = round(100 * config.threshold)
    for (a, shingles_a), (b, shingles_b) in combinations(candidates, 2):
        if component_ids[a] != component_ids[b] and 100 * len(
            shingles_a & shingles_b
        ) >= threshold_pct * len(shingles_a | shingles_b):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def build_edge_case_corpus() -> list[tuple]:
    """Build near-duplicate chains, edited copies above and below the threshold, and texts dominated by a shared passage."""
    rng, texts = random.Random(0), []
    chain_words = random_words(rng, 300)
    passage = random_words(rng, 100)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 8)]
    texts += [passage + random_words(rng, rng.randint(6, 40)) for _ in range(120)]
    texts += [passage[start : start + 65] + random_words(rng, 9) for start in range(35)]
    for original in (random_words(rng, 120) for _ in range(4)):
        texts += [
            [
                word if rng.random() > 0.022 else rng.choice(chain_words)
                for word in original
            ]
            for _ in range(40)
        ]
    for shingle_size in (4, 5):
        base_words = random_words(rng, 9 + shingle_size)
        texts += [base_words, base_words[:-2], base_words[3:]]
    doc_texts = [
        *map(" ".join, texts),
        " ".join(chain_words[:100]).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(doc_texts)), doc_texts))
    return [*rows, *rows[:3], (None, doc_texts[0]), (rows[0][0], doc_texts[-4])]


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(shingle=4),
        SimilarityConfig(2, threshold=0.9, band_registers=8),
    ],
)
def test_groups_match_brute_force(spark, likeness):
    with session_settings(spark, NO_BROADCAST_CONF):
        groups_df = find_near_duplicate_groups(
            documents(spark, build_edge_case_corpus()), likeness
        )
        assert row_multiset(groups_df) == brute_force(
            build_edge_case_corpus(), likeness
        )


def test_skewed_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_confirm = near_dedup._SimilarityLinker._confirm
    original = random_words(rng, 200)
    passage = random_words(rng, 100)
    near_duplicates = [original + random_words(rng, 2) for _ in range(1000)]
    partial_overlaps = [
        passage + random_words(rng, rng.randint(14, 50)) for _ in range(1000)
    ]

    def spy_confirm(linker, pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(linker, pairs_df)

    monkeypatch.setattr(near_dedup._SimilarityLinker, "_confirm", spy_confirm)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, near_duplicates + partial_overlaps)))
    )
    assert row_multiset(groups_df.select("component_id")) == Counter(
        {(0,): 1000, **{(doc_id,): 1 for doc_id in range(1000, 2000)}}
    )
    assert sum(pair_counts) < 10 * 2000


def test_keeps_lowest_doc_id_per_group_unchanged(spark):
    rows = [
        (2, "same  TEXT"),
        (1, "Same text"),
        (1, "Same text"),
        (None, "same text"),
        (3, None),
        (4, None),
        (5, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert row_multiset(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows[1:]
    )


@pytest.mark.parametrize("links_per_task", [1_000_000, 60])
def test_connected_components_merge_long_chains_within_and_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(2).sample(range(-500, 500), 200)
    chains = [nodes[:150], nodes[150:198], nodes[198:]]
    edges_df = create_small_dataframe(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "node long, parent long",
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert row_multiset(linking.find_components(edges_df)) == Counter(expected)

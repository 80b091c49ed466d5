"""Test the prefix-filtered join against a brute-force comparison of every window at every position."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from starlayer.llm import screens
from starlayer.llm.decontamination import (
    MatchConfig,
    find_contamination,
    drop_contaminated,
)
from starlayer.session import session_settings, create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONF,
    documents,
    with_conflicting_columns,
)
from tests.support import row_multiset

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    doc_id: int | None, text: str | None, items: list[tuple], config: MatchConfig
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        window_size = min(len(item_words), config.window)
        shingle_size = min(window_size, config.shingle)
        starts = (
            range(len(item_words) - window_size + 1)
            if set(item_words) & set(words)
            else []
        )
        for window in (item_words[start : start + window_size] for start in starts):
            for pos in range(len(words) - window_size + 1):
                matches = [
                    words[pos + k : pos + k + shingle_size]
                    == window[k : k + shingle_size]
                    for k in range(window_size - shingle_size + 1)
                ]
                if sum(matches) >= config.containment * len(matches):
                    hit_positions.update(range(pos, pos + window_size))
                    matched_item_ids.update([] if item_id is None else [str(item_id)])
    return (
        doc_id,
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_item_ids)),
    )


@pytest.mark.parametrize(
    ("matching", "most_bits"),
    [
        (MatchConfig(), 1 << 28),
        (MatchConfig(), 64),
        (MatchConfig(8, 2, Fraction(2, 3)), 1 << 28),
    ],
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, matching, most_bits
):
    monkeypatch.setattr(screens, "MOST_BITS", most_bits)
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "7"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(num_words)
        )

    items = [(7 * size, random_text(size)) for size in (3, 4, 5, 6, 9, 10, 11, 16)]
    items += [
        items[-1],
        (1, "WORD!"),
        (2, "two words"),
        (3, None),
        (4, "?!"),
        (None, "1234"),
        (5, items[5][1]),
    ]
    excerpts = [rng.choice(items[:8])[1][rng.randint(0, 6) :] for _ in range(80)]
    texts = [
        random_text(rng.randint(0, 9)) + excerpt + random_text(rng.randint(0, 9))
        for excerpt in excerpts
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (None, items[6][1]),
        (3, "word"),
        (3, "other"),
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        result_rows = find_contamination(
            documents(spark, rows),
            create_small_dataframe(spark, items, ITEMS_SCHEMA),
            matching,
        ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids))
        for r in result_rows
    )
    assert actual == Counter(brute_force(*row, items, matching) for row in rows)


@pytest.mark.parametrize(
    ("items", "dropped"), [([(1, "the secret answer")], 2), ([], 0)]
)
def test_drops_only_contaminated_rows(spark, items, dropped):
    rows = [
        (1, "So: The secret, answer!"),
        (None, "the secret answer"),
        (1, "the secret"),
        (2, "answer"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
    )
    assert row_multiset(clean_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows[dropped:]
    )

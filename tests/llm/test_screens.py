"""Test that bitmap pre-filtering preserves join results at any bitmap saturation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import screens
from starlayer.llm.staging import checkpoint_result
from starlayer.session import session_settings
from tests.llm.corpora import NO_BROADCAST_CONF
from tests.support import row_multiset, final_plan


@pytest.mark.parametrize("most_bits", [64, 128, 1 << 28])
def test_semi_and_anti_joins_are_exact(spark, monkeypatch, most_bits):
    monkeypatch.setattr(screens, "MOST_BITS", most_bits)
    docs_df = spark.range(0, 1000, 1, 2).selectExpr("int(id) AS doc_id")
    keys_df = spark.range(0, 1000, 10, 1).toDF("doc_id")
    with session_settings(spark, NO_BROADCAST_CONF):
        assert row_multiset(
            screens.semi_join_documents(docs_df, keys_df)
        ) == row_multiset(docs_df.filter("doc_id % 10 = 0"))
        assert row_multiset(
            screens.anti_join_documents(docs_df, keys_df)
        ) == row_multiset(docs_df.filter("doc_id % 10 > 0"))


def test_avoids_sort_merge_join_when_only_packed_keys_fit_broadcast_threshold(spark):
    docs_df = checkpoint_result(
        spark.range(0, 40_000, 1, 2).selectExpr(
            "id AS doc_id", "sha2(string(id), 256) AS text"
        )
    )
    keys_df = checkpoint_result(spark.range(0, 20_000, 1, 2).toDF("doc_id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}):
        assert "SortMergeJoin" not in final_plan(
            screens.semi_join_documents(docs_df, keys_df).distinct()
        )


def test_bitmap_filter_has_low_false_positive_rate(spark):
    bitmap = screens.build_bitmap_filter(
        spark.range(1000).select(F.xxhash64("id"))
    ).value
    assert (
        screens.might_contain(
            bitmap, np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
        ).mean()
        < 0.002
    )

"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is the prompt, which is rendered and tokenised once. The remaining turns
on each side form a completion, with a loss mask marking the tokens to train on.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.arrays import (
    to_list_array,
    flatten_list_array,
    pack_binary,
    unpack_binary,
    expand_indices,
)
from starlayer.llm.byte_bpe import ByteBpeEncoder
from starlayer.llm.staging import checkpoint_result
from starlayer.llm.tasks import make_arrow_udf
from starlayer.operators.joins import join_lookup, semi_join, anti_join
from starlayer.operators.ordering import rank_within_groups

SIDES = ("chosen", "rejected")
SECTIONS = ("prompt", *SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    The two special tokens use the first two ids after the tokenizer's vocabulary, so input text cannot inject them.
    The loss mask covers the text and end token of turns whose role is in ``trained_roles``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: Collection[str] = ("assistant",)
    missing_role: str = "unknown"

    def render(
        self, tokenizer: ByteBpeEncoder, conversations: pa.ListArray
    ) -> pa.StructArray:
        """Return the rendered ``text``, token ``ids`` and loss ``mask`` for each list of turns."""
        turns, offsets = flatten_list_array(conversations)
        roles, texts = (
            turns.field(name).cast(pa.string()) for name in ("role", "text")
        )
        headers = pc.binary_join_element_wise(roles, "\n", "")
        rendered_turns = pc.binary_join_element_wise(
            self.start, headers, texts, self.end + "\n", ""
        )

        newline_ids, _ = tokenizer.encode(pa.array(["\n"]))
        prefix_ids = np.array([tokenizer.vocabulary_size], np.int32)
        suffix_ids = np.array([tokenizer.vocabulary_size + 1, *newline_ids], np.int32)
        (header_ids, header_offsets), (text_ids, text_offsets) = tokenizer.encode(
            headers
        ), tokenizer.encode(texts)
        packed = pack_binary(header_ids.astype(np.int32), header_offsets), pack_binary(
            text_ids.astype(np.int32), text_offsets
        )
        ids, turn_offsets = unpack_binary(
            pc.binary_join_element_wise(
                prefix_ids.tobytes(), *packed, suffix_ids.tobytes(), b""
            ),
            np.int32,
        )

        turn_indices, position_in_turn = expand_indices(np.diff(turn_offsets))
        position_in_text = (
            position_in_turn - len(prefix_ids) - np.diff(header_offsets)[turn_indices]
        )
        is_trainable = pc.is_in(
            roles, pa.array(self.trained_roles, pa.string())
        ).to_numpy(zero_copy_only=False)
        mask = (
            is_trainable[turn_indices]
            & (position_in_text >= 0)
            & (position_in_text <= np.diff(text_offsets)[turn_indices])
        )
        ids_and_mask = [
            to_list_array(values, turn_offsets[offsets])
            for values in (ids, mask.astype(np.int8))
        ]
        rendered = pc.binary_join(to_list_array(rendered_turns, offsets), "")
        return pa.StructArray.from_arrays(
            [rendered, *ids_and_mask], ["text", "ids", "mask"]
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: ByteBpeEncoder,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``, matched on ``conv_id``.

    Returns ``conv_id``, ``part``, ``prompt_turns``, ``trainable`` and the texts ``prompt``, ``chosen`` and
    ``rejected``. Each text has an ``_ids`` column, and each completion a ``_mask`` column. The prompt followed by a
    completion is that side's full conversation. A pair is ``trainable`` if both completions have a turn to train on.
    Identical conversations and pairs with a missing side are still returned, but are not trainable.

    A pair is normally one row, with part 0. Pairs longer than ``turns_per_row`` are split into multiple parts, whose
    columns should be concatenated, so that no task has to hold a very long conversation in memory.

    Turns are ordered by ``turn`` (nulls last), then role and text, and are compared by role and text. Duplicate rows
    count once. Null text is treated as empty, a null role becomes the template's ``missing_role``, and rows with a
    null ``conv_id`` are dropped.
    """
    turns = _union_turns(chosen, rejected, template)
    turn_counts = turns.groupBy("conv_id", "side").agg(F.count("*").alias("turns"))
    oversized_ids = checkpoint_result(
        turn_counts.filter(F.col("turns") > turns_per_row).select("conv_id")
    )
    pairs = _build_single_row_pairs(anti_join(turns, oversized_ids), template)
    if not oversized_ids.isEmpty():
        pairs = pairs.unionByName(
            _build_chunked_pairs(
                semi_join(turns, oversized_ids), template, turns_per_row
            )
        )

    broadcast_tokenizer = chosen.sparkSession.sparkContext.broadcast(tokenizer)
    render_udf = make_arrow_udf(
        chosen.sparkSession,
        lambda *sections: pa.StructArray.from_arrays(
            [
                template.render(broadcast_tokenizer.value, section)
                for section in sections
            ],
            SECTIONS,
        ),
        ", ".join(
            f"{name} struct<text string, ids array<int>, mask array<tinyint>>"
            for name in SECTIONS
        ),
    )
    completions = (
        F.filter(side, lambda turn: ~_is_prompt_turn(turn)) for side in SIDES
    )
    rendered = pairs.select(
        "conv_id",
        "part",
        "prompt_turns",
        (F.col("last_trained") >= F.col("prompt_turns")).alias("trainable"),
        render_udf(F.filter("chosen", _is_prompt_turn), *completions).alias("sections"),
    )
    columns = [f"sections.{name}.text AS {name}" for name in SECTIONS] + [
        "sections.prompt.ids AS prompt_ids"
    ]
    columns += [
        f"sections.{side}.{field} AS {side}_{field}"
        for side in SIDES
        for field in ("ids", "mask")
    ]
    return rendered.selectExpr("conv_id", "part", "prompt_turns", "trainable", *columns)


def _is_prompt_turn(turn: Column) -> Column:
    return turn["position"] < F.col("prompt_turns")


def _union_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    chosen_turns, rejected_turns = (
        turns.select(
            "conv_id",
            F.lit(side).alias("side"),
            "turn",
            role.alias("role"),
            text.alias("text"),
        )
        for side, turns in zip(SIDES, (chosen, rejected), strict=True)
    )
    return chosen_turns.union(rejected_turns).filter(F.isnotnull("conv_id"))


def _build_single_row_pairs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build the pairs that fit in one row. Texts are shuffled once and then sorted within the row."""

    def with_position(turn: Column, position: Column) -> Column:
        return F.struct(
            position.cast("long").alias("position"),
            turn["role"].alias("role"),
            turn["text"].alias("text"),
        )

    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    sorted_turns = {
        side: F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
        for side in SIDES
    }
    pairs = turns.groupBy("conv_id").agg(
        *(
            F.transform(side_turns, with_position).alias(side)
            for side, side_turns in sorted_turns.items()
        )
    )
    return pairs.select(
        "conv_id",
        F.lit(0).cast("long").alias("part"),
        *SIDES,
        F.coalesce(_first_differing_position(), F.size("chosen")).alias("prompt_turns"),
        F.least(*(_last_trainable_position(side, template) for side in SIDES)).alias(
            "last_trained"
        ),
    )


def _build_chunked_pairs(
    turns: DataFrame, template: ChatTemplate, chunk_size: int
) -> DataFrame:
    """Build pairs of any length with the single-row schema, ranking turns across tasks and chunking them into parts."""
    ranked = rank_within_groups(
        turns.distinct(),
        "number",
        ["conv_id", "side"],
        [F.asc_nulls_last("turn"), "role", "text"],
    )
    turn = F.struct((F.col("number") - 1).alias("position"), "role", "text")
    parts = checkpoint_result(
        ranked.groupBy("conv_id", F.expr(f"(number - 1) div {chunk_size} AS part")).agg(
            F.max("number").alias("turns_so_far"),
            *(
                F.sort_array(F.collect_list(F.when(F.col("side") == side, turn))).alias(
                    side
                )
                for side in SIDES
            ),
        )
    )
    pair_stats = parts.groupBy("conv_id").agg(
        F.coalesce(F.min(_first_differing_position()), F.max("turns_so_far")).alias(
            "prompt_turns"
        ),
        F.least(
            *(F.max(_last_trainable_position(side, template)) for side in SIDES)
        ).alias("last_trained"),
    )
    return join_lookup(parts.drop("turns_so_far"), pair_stats, ["conv_id"], "inner")


def _first_differing_position() -> Column:
    """Return the first turn ``position`` in the row where the two sides differ, or null if they are identical."""
    differences = F.zip_with(
        *SIDES,
        lambda a, b: F.when(~a.eqNullSafe(b), F.coalesce(a["position"], b["position"])),
    )
    return F.array_min(differences)


def _last_trainable_position(side: str, template: ChatTemplate) -> Column:
    trainable_turns = F.filter(
        side, lambda turn: turn["role"].isin(list(template.trained_roles))
    )
    return F.coalesce(F.array_max(trainable_turns["position"]), F.lit(-1))

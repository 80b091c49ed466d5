"""Segment words into SentencePiece ids using only joins and higher-order functions.

All substrings of a word, up to the maximum piece length, are joined to the piece table. The matches form the
edges of the word's lattice, and ``aggregate`` runs the Viterbi recursion over them.

A unigram model selects the path with the highest total score. BPE scores are merge ranks, so maximising their sum
does not reproduce BPE. Instead, all edges have equal weight, and a transition between two pieces is blocked if a
merge across their boundary would have been applied first. The only remaining path is the BPE segmentation.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions import let_bind
from starlayer.llm.vocabularies import PieceModel
from starlayer.session import create_small_dataframe

# Sentinel rank for a merge that is never applied.
NO_MERGE_RANK = 2**31 - 1


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Return one row per ``piece`` the encoder can emit, with its ``id`` and lattice ``weight``.

    ``rank`` is the rank of the merge that produces the piece, and ``joints`` holds the merge rank at each internal
    character boundary. For pieces without merges, ``rank`` is ``NO_MERGE_RANK`` and ``joints`` is null.
    """
    if model.kind == "bpe":
        rows = _replay_merges(model.pieces)
    else:
        rows = (
            (piece, piece_id, score, NO_MERGE_RANK, None)
            for piece, (piece_id, score) in model.pieces.items()
        )
    return create_small_dataframe(
        spark, rows, "piece string, id int, weight double, rank int, joints array<int>"
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each ``word``. Words must be distinct, short and non-empty.

    Grouping the edges needs no shuffle if the input is already partitioned by word.
    """
    max_piece_length = max(map(len, model.pieces))
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.greatest(F.col("end") - max_piece_length, F.lit(0)),
                    F.col("end") - 1,
                )
            ),
        )
        .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    )
    # The broadcast table scales with the vocabulary, not the corpus. Out-of-vocabulary characters are kept as edges.
    matches = substrings.join(
        F.broadcast(build_piece_table(words.sparkSession, model)), "piece", "left"
    )
    edges = matches.filter("id IS NOT NULL OR end = start + 1").fillna(
        {"weight": 0.0, "rank": NO_MERGE_RANK}
    )
    is_weighted = model.kind != "bpe"
    edge = F.struct(
        "end", "start", "id", *(["weight"] if is_weighted else ["rank", "joints"])
    )
    lattices = edges.groupBy(*words.columns).agg(F.collect_list(edge).alias("edges"))
    compute_backpointers = _viterbi_backpointers if is_weighted else _bpe_backpointers

    def find_best_path(sorted_edges: Column) -> Column:
        return let_bind(
            compute_backpointers(sorted_edges),
            lambda backpointers: _backtrack(sorted_edges, backpointers, model.byte_ids),
        )

    return lattices.select(
        *words.columns, let_bind(F.sort_array("edges"), find_best_path).alias("ids")
    )


def _viterbi_backpointers(edges: Column) -> Column:
    """For each position from 0, return the index in ``edges`` of the last edge on the best-scoring path to it."""

    def relax(best: Column, edge_index: Column) -> Column:
        edge = edges[edge_index]
        score = best[edge["start"]]["total"] + edge["weight"]
        is_better = (F.size(best) == edge["end"]) | (
            score > F.get(best, edge["end"])["total"]
        )
        candidate = F.struct(score.alias("total"), edge_index.alias("place"))
        return F.when(
            is_better, F.concat(F.slice(best, 1, edge["end"]), F.array(candidate))
        ).otherwise(best)

    initial_state = F.array(
        F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("place"))
    )
    return F.aggregate(F.sequence(F.lit(0), F.size(edges) - 1), initial_state, relax)[
        "place"
    ]


def _bpe_backpointers(edges: Column) -> Column:
    """Like ``_viterbi_backpointers``, but for the unique path to each position that has no blocked transition.

    Edges are sorted by end and then start, so any edge that could block a transition lies between its two edges.
    """

    def relax(backpointers: Column, edge_index: Column) -> Column:
        edge = edges[edge_index]
        prev_index = backpointers[edge["start"]]
        indices_between = F.sequence(prev_index + 1, edge_index, F.lit(1))
        is_blocked = F.exists(
            indices_between,
            lambda i: _merges_across_boundary(edges[i], edges[prev_index], edge),
        )
        extends_path = (F.size(backpointers) == edge["end"]) & (
            (edge["start"] == 0) | ~is_blocked
        )
        return F.when(
            extends_path, F.concat(backpointers, F.array(edge_index))
        ).otherwise(backpointers)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(edges) - 1), F.array(F.lit(0)), relax
    )


def _merges_across_boundary(candidate: Column, left: Column, right: Column) -> Column:
    """Check whether ``candidate`` spans two adjacent pieces and forms before either of its ends is merged away."""

    def merge_rank_at(edge: Column, position: Column) -> Column:
        return F.coalesce(
            F.get(edge["joints"], position - edge["start"] - 1), F.lit(NO_MERGE_RANK)
        )

    crosses = (
        (candidate["start"] < right["start"])
        & (candidate["end"] > right["start"])
        & (candidate["start"] >= left["start"])
    )
    # Rank ties are broken in favour of the leftmost merge.
    rank = candidate["rank"]
    merges_first = (rank < merge_rank_at(left, candidate["start"])) & (
        rank <= merge_rank_at(right, candidate["end"])
    )
    return crosses & merges_first


def _backtrack(edges: Column, backpointers: Column, byte_ids: list[int]) -> Column:
    """Follow the backpointers from the end of the word and return the piece ids along the best path."""
    byte_to_id = F.expr(f"array({', '.join(map(str, byte_ids))})")

    def get_edge_ids(edge: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", edge["end"], 1)), F.lit(".."), 0
        )
        byte_fallback = F.transform(
            hex_bytes, lambda byte: byte_to_id[F.conv(byte, 16, 10).cast("int")]
        )
        return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(
            byte_fallback
        )

    def step(state: Column, edge_index: Column) -> Column:
        edge = edges[edge_index]
        next_state = F.struct(
            edge["start"].alias("position"),
            F.concat(get_edge_ids(edge), state["ids"]).alias("ids"),
        )
        return F.when(edge["end"] == state["position"], next_state).otherwise(state)

    initial_state = F.struct(
        (F.size(backpointers) - 1).alias("position"),
        F.array().cast("array<int>").alias("ids"),
    )
    return F.aggregate(F.reverse(backpointers), initial_state, step)["ids"]


def _replay_merges(pieces: Mapping[str, tuple[int, float]]) -> Iterator[tuple]:
    """Replay the BPE merges within each piece, skipping pieces that cannot be reached from their own characters."""
    scores = sorted({score for _, score in pieces.values()}, reverse=True)
    score_to_rank = {score: rank for rank, score in enumerate(scores)}
    ranks = {piece: score_to_rank[score] for piece, (_, score) in pieces.items()}
    for piece, (piece_id, _) in pieces.items():
        boundaries = list(range(len(piece) + 1))
        boundary_ranks = [NO_MERGE_RANK] * (len(piece) - 1)
        max_rank = 0
        while len(boundaries) > 2 and max_rank < NO_MERGE_RANK:
            merges = zip(boundaries, boundaries[1:], boundaries[2:])
            rank, boundary = min(
                (ranks.get(piece[start:end], NO_MERGE_RANK), boundary)
                for start, boundary, end in merges
            )
            boundary_ranks[boundary - 1] = max_rank = max(max_rank, rank)
            boundaries.remove(boundary)
        if max_rank < NO_MERGE_RANK:
            yield piece, piece_id, 0.0, (
                max_rank if boundary_ranks else NO_MERGE_RANK
            ), boundary_ranks or None

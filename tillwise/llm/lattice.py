"""Subword tokenization using only joins and higher-order functions.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches
form the edges of the word's lattice, and a Viterbi pass keeps the best edge into each position.

For a unigram model, the best edge maximizes the total score. BPE scores only define the merge order,
so summing them would not reproduce the model's tokenization. For BPE, an edge instead replaces the
current best edge if it results from merging that edge with its left neighbour at the time of the merge.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillwise.llm.piece_model import PieceModel
from tillwise.operators.execution import materialize


class Lattice:
    """Lattice tokenizer backed by a table of the model's pieces, bounded by the vocabulary size."""

    def __init__(self, spark: SparkSession, model: PieceModel) -> None:
        self.model = model
        self.facts = (
            ["id", "rank", "right_length", "tails"] if model.is_bpe else ["id", "score"]
        )
        columns = {
            name: [getattr(piece, name) for piece in model.pieces.values()]
            for name in self.facts
        }
        types = {
            "id": "int",
            "rank": "int",
            "right_length": "int",
            "tails": "array<int>",
            "score": "double",
        }
        table = spark.createDataFrame(pa.table({"piece": list(model.pieces)} | columns))
        self.pieces = materialize(
            table.select("piece", *(col(name).cast(types[name]) for name in self.facts))
        )

    def encode(self, words: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return the token ``ids`` of each ``word``, along with the ``key_cols`` that uniquely identify its row.

        Each word must be a single character or contain only in-vocabulary characters. If the input is
        partitioned by any of ``key_cols``, the edges are not shuffled.
        """
        max_piece_length = max(map(len, self.model.pieces))
        substrings = (
            words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
            .withColumn(
                "length", explode(sequence(lit(1), least("end", lit(max_piece_length))))
            )
            .withColumn(
                "piece", substr("word", col("end") - col("length") + 1, "length")
            )
        )
        matched = substrings.join(broadcast(self.pieces), "piece", "left")
        lattices = (
            matched.where(isnotnull("id") | (col("length") == 1))
            .groupBy(*key_cols)
            .agg(
                sort_array(collect_list(struct("end", "length", *self.facts))).alias(
                    "edges"
                ),
                F.max(when(isnull("id"), F.hex("piece"))).alias("unknown"),
            )
        )
        best_edges = _best_bpe_edges() if self.model.is_bpe else _best_unigram_edges()
        piece_ids = transform(
            _backtrack(best_edges), lambda index: _get_edge(index)["id"]
        )
        byte_fallback_ids = transform(
            regexp_extract_all("unknown", lit(".."), 0),
            lambda hex_byte: conv(hex_byte, 16, 10).cast("int")
            + self.model.first_byte_id,
        )
        return lattices.select(
            *key_cols, coalesce(byte_fallback_ids, piece_ids).alias("ids")
        )


def piece_starts(word: str, model: PieceModel) -> list[int]:
    """Return the start offset of each piece in a word, using the lattice recurrence without storing edges.

    Used to split words whose lattice would be too large for one row.
    """
    max_piece_length = max(map(len, model.pieces))
    lengths, path_scores, tails = [0], [0.0], [()]
    for end in range(1, len(word) + 1):
        best_length = 1
        best_piece = model.pieces[word[end - 1]]
        for length in range(2, min(end, max_piece_length) + 1):
            if (piece := model.pieces.get(word[end - length : end])) is None:
                continue
            if model.is_bpe:
                left_merge_rank = tails[end - best_length][
                    length - best_length - 1 : length - best_length
                ]
                is_better = piece.right_length == best_length and left_merge_rank > (
                    piece.rank,
                )
            else:
                is_better = (
                    path_scores[end - length] + piece.score
                    >= path_scores[end - best_length] + best_piece.score
                )
            if is_better:
                best_length, best_piece = length, piece
        path_scores.append(path_scores[end - best_length] + best_piece.score)
        lengths.append(best_length)
        tails.append(best_piece.tails)
    starts = [len(word)]
    while starts[-1]:
        starts.append(starts[-1] - lengths[starts[-1]])
    return starts[:0:-1]


def _get_edge(index: Column) -> Column:
    return get("edges", index)


def _edge_indices() -> Column:
    """Return all edge indices, ordered by end and length so each position's single-character edge comes first."""
    return sequence(lit(0), size("edges") - 1)


def _best_bpe_edges() -> Column:
    """Return the index of the last edge in the BPE encoding of each prefix of the word."""

    def relax(best: Column, index: Column) -> Column:
        edge = _get_edge(index)
        right = _get_edge(get(best, edge["end"] - 1))
        left = _get_edge(get(best, edge["end"] - edge["right_length"] - 1))
        left_merge_rank = get(left["tails"], edge["length"] - edge["right_length"] - 1)
        can_merge = (right["length"] == edge["right_length"]) & (
            edge["rank"] < left_merge_rank
        )
        updated = concat(F.slice(best, 1, edge["end"] - 1), array(index))
        return when((edge["length"] == 1) | can_merge, updated).otherwise(best)

    return aggregate(_edge_indices(), array().cast("array<int>"), relax)


def _best_unigram_edges() -> Column:
    """Return the index of the last edge on the best-scoring path to each position, breaking ties by longest edge."""

    def relax(best: Column, index: Column) -> Column:
        edge = _get_edge(index)
        path_score = (
            coalesce(get(best, edge["end"] - edge["length"] - 1)["total"], lit(0.0))
            + edge["score"]
        )
        updated = concat(
            F.slice(best, 1, edge["end"] - 1),
            array(struct(index.alias("edge"), path_score.alias("total"))),
        )
        return when(path_score < get(best, edge["end"] - 1)["total"], best).otherwise(
            updated
        )

    return aggregate(
        _edge_indices(), array().cast("array<struct<edge: int, total: double>>"), relax
    )["edge"]


def _backtrack(best_edges: Column) -> Column:
    """Backtrack from the end of the word and return the best path's edge indices from left to right."""

    def prepend_edge(path: Column, index: Column) -> Column:
        head = _get_edge(get(path, 0))
        overlaps_path = _get_edge(index)["end"] > head["end"] - head["length"]
        return when(overlaps_path, path).otherwise(concat(array(index), path))

    return aggregate(reverse(best_edges), array().cast("array<int>"), prepend_edge)

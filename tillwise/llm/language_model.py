"""Score text fluency for quality filtering, using a language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-sequence (EOS)
token. The most frequent tokens each get a dedicated symbol in a `MaxEnt` model. The rest are hashed
by suffix to shared symbols, and split a symbol's probability using add-one smoothed counts. Each
shared symbol reserves one pseudocount for out-of-vocabulary words.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillwise.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    broadcast_with_code,
    slice_by_size,
    to_struct_array,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tillwise.llm.hashing import hash_spans
from tillwise.llm.maxent import MaxEnt
from tillwise.llm.words import (
    Vocabulary,
    Words,
    count_words,
    most_frequent,
    split_on_whitespace,
)
from tillwise.operators.execution import materialize

# Number of classes, and of symbols per class. Must be even and below 256.
NUM_CLASSES = 32
# Each feature type is hashed into 2**HASH_BITS rows.
HASH_BITS = 16
# Maximum number of token counts to broadcast. The remaining counts are looked up with a join.
COMMON_TOKENS = 2**19
SUFFIX_BYTES = 3

# Training runs one epoch in this many steps. Each step's data is partitioned into shards of about SHARD_TOKENS tokens.
TRAINING_STEPS = 3
SHARD_TOKENS = 2**21
MAX_SHARDS = 4_096

_ROWS_PER_BLOCK = 1_024
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_common long, log_shares double, log_counts double, rare array<string>"
_SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Lexicon:
    """Common tokens and their counts, most frequent first. Half of the symbols are dedicated and half are shared."""

    common: Vocabulary
    counts: np.ndarray
    symbols: int

    def look_up(self, tokens: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank in the common vocabulary (-1 if absent) and its symbol."""
        encoded = tokens.dictionary_encode()
        n_dedicated = self.symbols // 2
        ranks, (data, offsets) = self.common.find(encoded.dictionary), to_utf8_buffers(
            encoded.dictionary
        )
        suffix_hashes = hash_spans(
            data, np.maximum(offsets[:-1], offsets[1:] - SUFFIX_BYTES), offsets[1:]
        )
        symbols = np.where(
            (ranks >= 0) & (ranks < n_dedicated),
            ranks,
            n_dedicated + (suffix_hashes % n_dedicated).astype(np.int32),
        )
        return ranks.take(encoded.indices), symbols.astype(_SYMBOL_DTYPE).take(
            encoded.indices
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the token count table (``word``, ``count``), its totals, and the broadcast components."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    masses: np.ndarray
    lexicon: Broadcast
    maxent: Broadcast


def train_language_model(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    hash_bits: int = HASH_BITS,
    common_tokens: int = COMMON_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count all tokens and train on them for one epoch of distributed gradient updates.

    In each step, every shard starts from the current weights and trains on its own texts. The weight
    deltas are then averaged row by row through a shuffle. Shards are hash partitioned by ``doc_id``
    and text, which spreads duplicate texts across shards. The parameters bound how much data is
    broadcast and collected. Empty input yields a model trained on zero tokens.
    """
    if classes % 2 or not 0 < classes < 256:
        raise ValueError("classes must be even and below 256")
    spark = docs.sparkSession
    counts = materialize(count_words(docs, tokenize_with_eos))
    common = (
        most_frequent(counts, common_tokens)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    lexicon = broadcast_with_code(
        spark,
        Lexicon(
            Vocabulary(common["word"].combine_chunks()),
            common["count"].to_numpy(),
            classes**2,
        ),
    )

    symbol = map_texts(
        lambda words: pa.array(lexicon.value.look_up(words)[1], pa.int32()),
        "int",
        "word",
    )
    symbol_stats = (
        counts.select(symbol.alias("symbol"), "count")
        .groupBy("symbol")
        .agg(F.sum("count"), count("*"))
    )
    symbols, n_tokens, n_distinct = (
        column.to_numpy() for column in symbol_stats.toArrow()
    )
    masses = np.repeat([0.0, 1.0], classes**2 // 2)
    masses[symbols] += n_tokens + n_distinct

    def encode_symbols(texts: pa.LargeStringArray) -> pa.BinaryArray:
        words = tokenize_with_eos(texts)
        packed = from_utf8_buffers(
            lexicon.value.look_up(words.values)[1],
            lengths_to_offsets(words.counts) * _SYMBOL_DTYPE.itemsize,
        )
        return packed.view(pa.large_binary()).cast(pa.binary())

    maxent = MaxEnt.untrained(masses.reshape(classes, classes), hash_bits)
    n_shards = min(
        max(math.ceil(n_tokens.sum() / TRAINING_STEPS / shard_tokens), 1), MAX_SHARDS
    )
    hashed = docs.select(
        "text", shiftrightunsigned(xxhash64("doc_id", "text"), 1).alias("draw")
    )
    for step in range(TRAINING_STEPS):
        step_docs = hashed.where(col("draw") % TRAINING_STEPS == step)
        step_docs = step_docs.select(
            "draw", map_texts(encode_symbols, "binary").alias("symbols")
        )
        sharded = step_docs.repartitionById(
            n_shards, (shiftright("draw", 32) % n_shards).cast("int")
        )
        _apply_weight_updates(
            maxent, sharded.sortWithinPartitions("draw").select("symbols")
        )
    return LanguageModel(
        counts,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        masses,
        lexicon,
        broadcast_with_code(spark, maxent),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning only ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the whole
    text, and ``base_score`` is the add-one smoothed unigram baseline. An empty or null text is a single
    EOS token. Texts are not shuffled; only their rare words are, to join them to their counts.
    """
    lexicon = model.lexicon
    maxent = model.maxent
    log_masses = np.log10(np.maximum(model.masses, 1))

    def compute_partial_scores(texts: pa.LargeStringArray) -> pa.StructArray:
        tokens = tokenize_with_eos(texts)
        ranks, symbols = lexicon.value.look_up(tokens.values)
        is_common = ranks >= 0
        text_indices = tokens.owners()
        log_shares = (
            maxent.value.log10_probabilities(symbols, tokens.counts)
            - log_masses[symbols]
        )
        log_counts = np.bincount(
            text_indices[is_common],
            np.log10(lexicon.value.counts[ranks[is_common]] + 1),
            len(texts),
        )
        rare_tokens = tokens.where(~is_common)
        return to_struct_array(
            n_tokens=tokens.counts,
            n_common=tokens.counts - rare_tokens.counts,
            log_shares=np.bincount(text_indices, log_shares, len(texts)),
            log_counts=log_counts.astype(np.float64),
            rare=to_list_array(
                rare_tokens.values.cast(pa.string()), rare_tokens.counts
            ),
        )

    scores = map_texts(compute_partial_scores, _PARTIAL_SCORES_SCHEMA)
    with_row_id = docs.select("doc_id", scores.alias("scores")).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialize(with_row_id.select("row", "doc_id", "scores.*"))
    rare_stats = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )

    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return partial_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def tokenize_with_eos(texts: pa.LargeStringArray) -> Words:
    """Split each text into words and append an EOS token, represented by the empty string."""
    words = split_on_whitespace(texts)
    data, offsets = to_utf8_buffers(words.values)
    ends = lengths_to_offsets(words.counts)[1:]
    return Words(
        from_utf8_buffers(data, np.insert(offsets, ends, offsets[ends])),
        words.counts + 1,
    )


def _apply_weight_updates(maxent: MaxEnt, shards: DataFrame) -> None:
    """Train on each partition and apply the mean weight delta, weighted by how often each partition used the row."""
    broadcast_model = broadcast_with_code(shards.sparkSession, maxent)
    schema = "block int, uses binary, change binary"

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = broadcast_model.value
        local = copy.deepcopy(broadcast_model.value)
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["symbols"]).to_numpy()):
                data, offsets = to_utf8_buffers(
                    batch["symbols"][rows].cast(pa.large_binary())
                )
                local.learn(
                    np.frombuffer(data, _SYMBOL_DTYPE),
                    np.diff(offsets) // _SYMBOL_DTYPE.itemsize,
                )
        for block in range(0, len(local.uses), _ROWS_PER_BLOCK):
            rows = slice(block, block + _ROWS_PER_BLOCK)
            yield _serialize_block(
                block,
                local.uses[rows] - initial.uses[rows],
                local.weights[rows] - initial.weights[rows],
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_uses = weighted_sum = n_shards = 0
        for block, uses, delta in (
            block for batch in batches for block in _deserialize_blocks(batch)
        ):
            total_uses = total_uses + uses
            weighted_sum = weighted_sum + uses[:, None] * delta
            n_shards = n_shards + 1
        yield _serialize_block(
            block,
            total_uses / n_shards,
            weighted_sum / np.maximum(total_uses, 1)[:, None],
        )

    averaged = (
        shards.mapInArrow(train_partition, schema)
        .groupBy("block")
        .applyInArrow(average_deltas, schema)
    )
    for block, uses, delta in _deserialize_blocks(averaged.toArrow()):
        maxent.weights[block : block + _ROWS_PER_BLOCK] += delta
        maxent.uses[block : block + _ROWS_PER_BLOCK] += uses
    broadcast_model.destroy()


def _serialize_block(block: int, uses: np.ndarray, delta: np.ndarray) -> pa.RecordBatch:
    packed = [uses.astype("<f4").tobytes()], [delta.astype("<f2").tobytes()]
    return pa.record_batch(
        [pa.array([block], pa.int32()), *packed], names=["block", "uses", "change"]
    )


def _deserialize_blocks(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in blocks.to_pylist():
        uses = np.frombuffer(row["uses"], "<f4")
        yield row["block"], uses, np.frombuffer(row["change"], "<f2").reshape(
            len(uses), -1
        )

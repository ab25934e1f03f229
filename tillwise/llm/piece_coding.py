"""SentencePiece encoding and decoding of whole texts, matching the output of the reference library."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tillwise.llm.batches import (
    SLICE_SIZE,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    broadcast_with_code,
    slice_by_size,
    from_utf8_buffers,
    to_utf8_buffers,
    sanitize_utf8,
)
from tillwise.llm.corpus import row_key, unique_column_name
from tillwise.llm.lattice import Lattice, piece_starts
from tillwise.llm.piece_model import PieceModel, to_code_points
from tillwise.llm.words import Vocabulary, Words, count_words, most_frequent
from tillwise.operators.execution import materialize

# Maximum number of words whose token ids are broadcast.
MAX_COMMON_WORDS = 2**19
# Words with more characters than this are split at a piece boundary to bound the lattice size.
MAX_WORD_LENGTH = 128
# A lattice is hundreds of times the size of its word, so tasks are kept much smaller than Spark would make them.
WORDS_PER_TASK = 2**19
MAX_TASKS = 200_000


def encode(
    docs: DataFrame, model: PieceModel, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Add a ``token_ids`` column, without BOS or EOS tokens. Empty or null text produces no tokens.

    Every word is encoded by the `Lattice`. The most common words are encoded once and their ids
    broadcast. Rare words are encoded per document, which avoids a join on word and the resulting
    skew. Each row is shuffled once, keyed by ``doc_id`` and text, with its words stored as word ids.
    """
    spark = docs.sparkSession
    lattice = Lattice(spark, model)
    pre_tokenizer = broadcast_with_code(spark, PreTokenizer(model))

    counts = materialize(
        count_words(docs, lambda texts: pre_tokenizer.value.cut(texts), min_in_batch=2)
    )
    target_partitions = min(
        (counts.agg(F.sum("count")).first()[0] or 0) // WORDS_PER_TASK, MAX_TASKS
    )
    num_partitions = max(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    common = lattice.encode(
        most_frequent(counts, common_words).repartition(num_partitions, "word"),
        ["word", "count"],
    )
    common = common.toArrow().sort_by([("count", "descending")])
    vocabulary = broadcast_with_code(spark, Vocabulary(common["word"].combine_chunks()))
    common_ids = broadcast_with_code(spark, common["ids"].combine_chunks())

    def encode_word_ids(texts: pa.LargeStringArray) -> pa.BinaryArray:
        words = pre_tokenizer.value.cut(texts)
        return _encode_varints(vocabulary.value.find(words.values) + 1, words.counts)

    def extract_rare_words(texts: pa.LargeStringArray) -> pa.ListArray:
        words = pre_tokenizer.value.cut(texts)
        rare_words = words.where(vocabulary.value.find(words.values) < 0)
        return to_list_array(rare_words.values.cast(pa.string()), rare_words.counts)

    def assemble_batch(word_ids: pa.Array, rare_ids: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(word_ids).to_numpy(), SLICE_SIZE // 4)
        ids = pa.concat_arrays(
            [
                _assemble_token_ids(word_ids[rows], common_ids.value, rare_ids[rows])
                for rows in slices
            ]
        )
        release_memory()
        return ids

    join_key, word_ids_col, rare_ids_col = (
        unique_column_name(docs, name) for name in ("key", "numbers", "rare_ids")
    )
    rare_words = docs.select(
        row_key().alias(join_key),
        map_texts(extract_rare_words, "array<string>").alias("words"),
    )
    rare_words = (
        rare_words.repartition(num_partitions, join_key)
        .dropDuplicates([join_key])
        .select(join_key, posexplode("words").alias("place", "word"))
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    rare_ids_by_doc = (
        lattice.encode(rare_words, [join_key, "place"])
        .groupBy(join_key)
        .agg(ordered_ids.alias(rare_ids_col))
    )

    keyed_docs = docs.withColumns(
        {join_key: row_key(), word_ids_col: map_texts(encode_word_ids, "binary")}
    )
    joined = keyed_docs.join(rare_ids_by_doc.hint("merge"), join_key, "left")
    # Keep the UDF deterministic so Spark can run it in one Python process with downstream UDFs such as `decode`.
    token_ids = arrow_udf(assemble_batch, "array<int>")(word_ids_col, rare_ids_col)
    return joined.withColumn("token_ids", token_ids).drop(
        join_key, word_ids_col, rare_ids_col
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. The round trip is lossless except for U+2581, which decodes to a space.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-range ids
    decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    vocab_size = len(model.surfaces)
    unknown_id = model.unknown_id
    # The first piece of a text uses a second copy of the table, with the space added by encoding stripped.
    strippable_ids = {piece.id for piece in model.pieces.values() if model.adds_space}
    first_surfaces = (
        data.removeprefix(b" ") if i in strippable_ids else data
        for i, data in enumerate(model.surfaces)
    )
    surfaces = pa.array([*model.surfaces, *first_surfaces], pa.large_binary())
    is_visible = np.array([bool(data) for data in model.surfaces])

    def decode_slice(id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        bounds = lengths_to_offsets(_list_lengths(id_lists))
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)
        visible_mask = is_visible.take(ids)
        visible_positions = np.flatnonzero(visible_mask)
        first_visible = np.searchsorted(visible_positions, bounds[:-1])
        ids[
            visible_positions[first_visible[first_visible < len(visible_positions)]]
        ] += vocab_size
        data, offsets = to_utf8_buffers(surfaces.take(ids))
        # Split at control ids so the bytes on either side cannot combine into one character.
        splits = np.union1d(bounds, np.flatnonzero(~visible_mask))
        data, offsets = to_utf8_buffers(
            sanitize_utf8(from_utf8_buffers(data, offsets[splits]))
        )
        return from_utf8_buffers(data, offsets[np.searchsorted(splits, bounds)]).cast(
            pa.string()
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_slice(id_lists[rows])
                for rows in slice_by_size(_list_lengths(id_lists))
            ]
        )

    return arrow_udf(decode_batch, "string")(token_ids)


class PreTokenizer:
    """Splits text between characters that are not adjacent in any piece, so words can be encoded independently."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        pairs = np.array(
            [
                [ord(a), ord(b)]
                for a, b in {pair for text in model.pieces for pair in pairwise(text)}
            ],
            int,
        )
        # Characters that occur in a multi-character piece are numbered from 1; all others map to 0.
        paired_chars = np.unique(pairs)
        self.numbers = np.zeros(paired_chars.max(initial=0) + 2, np.int32)
        self.numbers[paired_chars] = np.arange(1, len(paired_chars) + 1)
        self.apart = np.ones((len(paired_chars) + 1,) * 2, bool)
        self.apart[tuple(self.numbers[pairs.reshape(-1, 2).T])] = False

    def cut(self, texts: pa.LargeStringArray) -> Words:
        """Split texts into words that concatenate back to the normalized texts."""
        texts = self.model.normalize(texts)
        code_points, lengths = to_code_points(texts)
        char_ids = self.numbers.take(code_points, mode="clip")
        text_starts = lengths_to_offsets(lengths)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self.apart.take(
            char_ids[:-1] * len(self.apart) + char_ids[1:]
        )
        is_boundary[text_starts] = True

        boundaries = np.flatnonzero(is_boundary)
        for long_word in np.flatnonzero(np.diff(boundaries) > MAX_WORD_LENGTH):
            word_start, word_end = boundaries[long_word : long_word + 2]
            starts = np.array(
                piece_starts(
                    code_points[word_start:word_end].tobytes().decode("utf-32-le"),
                    self.model,
                )
            )
            is_boundary[
                word_start + starts[np.diff(starts // MAX_WORD_LENGTH, prepend=0) > 0]
            ] = True

        boundaries = np.flatnonzero(is_boundary)
        data = to_utf8_buffers(texts)[0]
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        return Words(
            from_utf8_buffers(data, byte_offsets[boundaries]),
            np.diff(np.searchsorted(boundaries, text_starts)),
        )


def _encode_varints(word_ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Encode each text's word ids as varints, so frequent words take the least space in the shuffle."""
    sizes = 1 + sum(word_ids >= 1 << bits for bits in (7, 14, 21, 28))
    remaining = np.repeat(word_ids, sizes) >> 7 * concat_ranges(
        np.zeros_like(sizes), sizes
    )
    data = (remaining & 127 | (remaining > 127) << 7).astype(np.uint8)
    return (
        from_utf8_buffers(data, lengths_to_offsets(sizes)[lengths_to_offsets(counts)])
        .view(pa.large_binary())
        .cast(pa.binary())
    )


def _decode_varints(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints` into a flat array of word ids and per-text offsets."""
    data, offsets = to_utf8_buffers(packed.cast(pa.large_binary()))
    raw_bytes = np.frombuffer(data, np.uint8)
    starts = np.append(0, np.flatnonzero(raw_bytes < 128) + 1)
    values = (raw_bytes & 127) << 7 * concat_ranges(
        np.zeros_like(starts[1:]), np.diff(starts)
    )
    return np.diff(lengths_to_offsets(values)[starts]), np.searchsorted(starts, offsets)


def _assemble_token_ids(
    packed: pa.BinaryArray, common_ids: pa.ListArray, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Concatenate the token ids of each text's words. Common word ids start at 1; 0 means the next rare word."""
    (word_ids, text_starts), rare_tokens = _decode_varints(packed), rare_ids.flatten()
    word_ids[word_ids == 0] = len(common_ids) + 1 + np.arange(len(rare_tokens))
    word_tokens = pa.concat_arrays(
        [common_ids, rare_tokens.cast(common_ids.type)]
    ).take(word_ids - 1)
    return to_list_array(
        word_tokens.flatten(),
        np.diff(lengths_to_offsets(_list_lengths(word_tokens))[text_starts]),
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()

"""Toxicity scoring by a k-nearest-neighbour vote over labelled examples, which are also returned as evidence.

Texts are compared by the cosine similarity of their TF-IDF vectors. With a full vocabulary, neighbours
would match on topic rather than toxicity, so the vectors contain only discriminative terms selected
from the labels. A term is a word or a stem (a word prefix), which also matches unseen word forms.
Each term has a companion length feature holding the total word count of a text that contains it, which
distinguishes an isolated use in a long text from sustained abuse.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    octet_length,
    size,
    sqrt,
    struct,
    xxhash64,
)

from tillwise.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    broadcast_with_code,
    to_struct_array,
)
from tillwise.llm.block_max import BlockMaxIndex, SparseRows
from tillwise.llm.calibration import Calibration, calibrate
from tillwise.llm.corpus import deterministic_sample, with_row_struct
from tillwise.llm.sketches import sketch
from tillwise.llm.words import (
    MAX_SHARED_WORD_BYTES,
    Vocabulary,
    Words,
    count_words,
    split_on_non_alnum,
)
from tillwise.operators.execution import materialize
from tillwise.operators.joins import broadcast_if_small

NUM_NEIGHBOURS = 10
MAX_EXAMPLES = 100_000
MAX_TERMS = 20_000
MAX_POSTINGS = 4_000_000
STEM_LENGTHS = (3, 5)
# Minimum toxic-to-clean frequency ratio for a term. With enough labels, even common words show a small lift.
MIN_LIFT = 2
# Accepted probability of selecting any candidate term by chance, assuming independent occurrences.
SIGNIFICANCE_LEVEL = 0.05
# A stem is counted once per distinct word in an example that starts with it, up to this limit.
FORMS_PER_EXAMPLE = 3
# Maximum terms selected per toxic example, so a frequently quoted passage cannot add all of its words.
TERMS_PER_EXAMPLE = 4
# Size of the bottom-k sketch used to detect near-duplicate examples.
DEDUP_SKETCH_SIZE = 16
# Vote weight of the base rate, roughly that of a neighbour with a cosine similarity of 0.5.
PRIOR_WEIGHT = 0.25
# Added to every distance so that one example with an identical vector does not dominate the vote.
DISTANCE_OFFSET = 0.1

_EVIDENCE_TYPE = "array<struct<doc_id: long, toxic: boolean, similarity: double>>"


@dataclass(frozen=True)
class ExampleIndex:
    """An index of labelled example vectors, with the vocabulary and IDF weights needed to vectorize new texts."""

    terms: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray

    def nearest(self, texts: pa.LargeStringArray, k: int) -> pa.ListArray:
        """Return up to ``k`` examples that share a term with each text, ordered by descending similarity."""
        indices, similarities = self.index.nearest(
            _tfidf_vectors(_count_terms(texts, self.terms), self.idf), k
        )
        is_match = indices >= 0
        indices = indices[is_match]
        evidence = to_struct_array(
            doc_id=self.doc_ids[indices],
            toxic=self.toxic[indices],
            similarity=similarities[is_match],
        )
        return to_list_array(evidence, is_match.sum(axis=1))


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast `ExampleIndex` with the neighbour count, toxic base rate and vote-to-score calibration."""

    examples: Broadcast
    neighbours: int
    base_rate: float
    calibration: Calibration


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_postings: int = MAX_POSTINGS,
) -> ToxicityModel:
    """Index the documents listed in ``labels`` (``doc_id``, ``toxic``) and calibrate their votes.

    The examples are a deterministic sample of at most ``max_examples`` labels. The index holds as
    many as fit in ``max_postings`` postings, over at most ``max_terms`` terms. These limits bound
    the broadcast size. Document frequencies are computed over all documents. Scores are
    calibrated on leave-one-out votes.

    Null labels are ignored. Identical texts are merged into one example, which is toxic if any of its labels is.
    If there are no toxic examples, no document scores as toxic.
    """
    labelled = _labelled_texts(docs, labels, max_examples)
    num_examples, num_toxic = labelled.agg(F.count("*"), count_if("toxic")).first()
    terms = _select_discriminative_terms(_deduplicate_examples(labelled), max_terms)
    examples = broadcast_with_code(
        docs.sparkSession, _index(labelled, terms, _idf(docs, terms), max_postings)
    )

    base_rate = (num_toxic + 0.5) / (num_examples + 2)
    nearest = labelled.select(
        "doc_id", "toxic", _nearest_examples(examples, neighbours + 1).alias("evidence")
    )
    other_examples = F.slice(
        F.filter("evidence", lambda example: example["doc_id"] != col("doc_id")),
        1,
        neighbours,
    )
    votes = (
        nearest.select(_log_odds(other_examples, base_rate).alias("vote"), "toxic")
        .toArrow()
        .sort_by("vote")
    )
    calibration = (
        calibrate(*(column.to_numpy() for column in votes))
        if num_examples
        else Calibration(1.0, 0.0)
    )
    return ToxicityModel(examples, neighbours, base_rate, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``evidence``, the examples that voted.

    The score depends only on the text. A text that shares no terms with any example, such as an empty
    one, has no evidence and scores the same as examples with no neighbours. No shuffle is needed.
    """
    slope, intercept = model.calibration
    score = 1 / (
        1 + exp(-(slope * _log_odds(col("evidence"), model.base_rate) + intercept))
    )
    return docs.withColumn(
        "evidence", _nearest_examples(model.examples, model.neighbours)
    ).withColumn("score", score)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return (
        score_toxicity(with_row_struct(docs), model)
        .where(col("score") < threshold)
        .select("row.*")
    )


def _nearest_examples(examples: Broadcast, k: int) -> Column:
    return map_texts(lambda texts: examples.value.nearest(texts, k), _EVIDENCE_TYPE)


def _log_odds(evidence: Column, base_rate: float) -> Column:
    """Compute the log ratio of toxic to clean votes, weighting each by squared cosine over unit-vector distance."""

    def vote_weight(cosine: Column) -> Column:
        return cosine**2 / (DISTANCE_OFFSET + sqrt(F.abs(2 - 2 * cosine)))

    def sum_votes(label: bool, class_prior: float) -> Column:
        class_examples = F.filter(evidence, lambda example: example["toxic"] == label)
        return aggregate(
            class_examples,
            lit(PRIOR_WEIGHT * class_prior),
            lambda acc, x: acc + vote_weight(x["similarity"]),
        )

    return log(sum_votes(True, base_rate) / sum_votes(False, 1 - base_rate))


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    sample = deterministic_sample(
        labels.select("doc_id", col("toxic").cast("boolean")).dropna(),
        "doc_id",
        max_examples,
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return materialize(
        texts.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep examples that are the first with their label to contain most of their shingles. Copies add no evidence."""
    sketched = labelled.select(
        "doc_id", "toxic", sketch("text", DEDUP_SKETCH_SIZE).alias("hashes")
    )
    doc_info = struct("doc_id", size("hashes").alias("size")).alias("holder")
    hashes = sketched.select("toxic", doc_info, explode("hashes").alias("hash"))
    first_seen_counts = (
        hashes.groupBy("toxic", "hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
    )
    retained_ids = materialize(
        first_seen_counts.where(2 * col("count") > col("holder.size")).select(
            "holder.doc_id"
        )
    )
    return labelled.join(broadcast_if_small(retained_ids), "doc_id", "semi")


def _select_discriminative_terms(labelled: DataFrame, max_terms: int) -> Vocabulary:
    """Select the terms that are among the most discriminative in at least one toxic example.

    A term qualifies if it is much more frequent in toxic than in clean examples and the difference
    is significant under a likelihood-ratio test corrected for the number of candidate terms.
    Distinct forms of a stem in one text count as additional evidence; repeats of one word do not.
    """
    toxic_counts, clean_counts = (
        count_words(
            labelled.where(col("toxic") == label), _terms_by_form
        ).withColumnRenamed("count", name)
        for label, name in ((True, "in_toxic"), (False, "in_clean"))
    )
    candidates = toxic_counts.where(
        (col("in_toxic") > 1) & (octet_length("word") <= MAX_SHARED_WORD_BYTES)
    )
    candidates = materialize(candidates.join(clean_counts, "word", "left").fillna(0))

    def entropy(*counts: Column) -> Column:
        terms = [
            count * log(greatest(count, lit(1))) for count in (sum(counts), *counts)
        ]
        return terms[0] - sum(terms[1:])

    toxic_freq = col("in_toxic")
    clean_freq = col("in_clean")
    class_counts = labelled.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    toxic_total, clean_total = (FORMS_PER_EXAMPLE * count for count in class_counts)
    split_entropy = entropy(toxic_freq, clean_freq) + entropy(
        toxic_total - toxic_freq, clean_total - clean_freq
    )
    gain = entropy(lit(toxic_total), lit(clean_total)) - split_entropy
    min_gain = math.log((candidates.count() + 1) / SIGNIFICANCE_LEVEL)
    significant = candidates.where(
        (toxic_freq * clean_total > MIN_LIFT * clean_freq * toxic_total)
        & (gain > min_gain)
    )
    # Break ties in favour of the longest stem length: it matches new word forms but few unrelated words.
    sorted_terms = significant.orderBy(
        gain.desc(), F.abs(F.length("word") - max(STEM_LENGTHS)), "word"
    )
    ranked = _drop_redundant_terms(
        sorted_terms.limit(max_terms).toArrow()["word"].to_pylist()
    )

    top_terms = F.slice(
        _term_counts(labelled, Vocabulary(ranked))["term"], 1, TERMS_PER_EXAMPLE
    )
    selected = (
        labelled.where("toxic")
        .select(top_terms.alias("terms"))
        .select(explode("terms").alias("term"))
    )
    return Vocabulary(
        ranked.take(
            selected.where(col("term") < len(ranked))
            .distinct()
            .toArrow()["term"]
            .sort()
            .to_numpy()
        )
    )


def _drop_redundant_terms(ranked: list[str]) -> pa.StringArray:
    """Drop the stems and longer forms of higher-ranked terms, which would dilute nearest-neighbour matches."""
    selected, selected_stems = {}, set()
    for term in ranked:
        stems = {term[:length] for length in STEM_LENGTHS}
        if term not in selected_stems and selected.keys().isdisjoint(stems):
            selected[term] = None
            selected_stems |= stems
    return pa.array(list(selected), pa.string())


def _idf(docs: DataFrame, terms: Vocabulary) -> np.ndarray:
    """Return the smoothed IDF of each term, then 1 for each length feature. Sentinel term -1 counts the documents."""
    doc_terms = docs.select(
        array_append(_term_counts(docs, terms)["term"], -1).alias("terms")
    )
    doc_counts = (
        doc_terms.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    frequencies = np.ones(2 * len(terms) + 1)
    frequencies[doc_counts["term"].to_numpy()] += doc_counts["count"].to_numpy()
    return np.append(
        1 + np.log(frequencies[-1] / frequencies[: len(terms)]), np.ones(len(terms))
    )


def _index(
    labelled: DataFrame, terms: Vocabulary, idf: np.ndarray, max_postings: int
) -> ExampleIndex:
    examples = labelled.select(
        "doc_id", "toxic", _term_counts(labelled, terms).alias("counts")
    )
    examples = materialize(
        examples.where(size("counts") > 0).withColumn(
            "draw", xxhash64("doc_id", "counts")
        )
    )
    sizes = (
        examples.select("draw", size("counts").alias("size")).toArrow().sort_by("draw")
    )
    excluded = sizes["draw"].filter(np.cumsum(sizes["size"].to_numpy()) > max_postings)
    rows = (
        (examples.where(col("draw") < excluded[0].as_py()) if excluded else examples)
        .toArrow()
        .sort_by("draw")
    )

    term_counts = rows["counts"].combine_chunks()
    term_ids, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
    vectors = _tfidf_vectors(
        SparseRows(term_ids, counts, term_counts.value_lengths().to_numpy()), idf
    )
    # Cluster examples by their highest-weighted term to tighten the block-max bounds.
    weight_order = np.lexsort(
        (-vectors.weights, vectors.terms >= len(terms), vectors.owners())
    )
    top_entries = weight_order[lengths_to_offsets(vectors.counts)[:-1]]
    order = np.lexsort((-vectors.weights[top_entries], vectors.terms[top_entries]))
    doc_ids = rows["doc_id"].to_numpy().astype(np.int64)
    toxic = rows["toxic"].to_numpy()
    return ExampleIndex(
        terms,
        idf,
        BlockMaxIndex(vectors.take(order), len(idf)),
        doc_ids[order],
        toxic[order],
    )


def _term_counts(docs: DataFrame, terms: Vocabulary) -> Column:
    """Return each text's (term, count) pairs, sorted by term id."""
    broadcast_terms = broadcast_with_code(docs.sparkSession, terms)

    def count_batch(texts: pa.LargeStringArray) -> pa.ListArray:
        rows = _count_terms(texts, broadcast_terms.value)
        return to_list_array(
            to_struct_array(
                term=rows.terms.astype(np.int32), count=rows.weights.astype(np.int32)
            ),
            rows.counts,
        )

    return map_texts(count_batch, "array<struct<term: int, count: int>>")


def _count_terms(texts: pa.LargeStringArray, terms: Vocabulary) -> SparseRows:
    """Count the terms in each text and append their length features, with ids offset by the vocabulary size."""
    distinct_terms, term_indices, text_indices = _extract_terms(texts)
    term_ids = terms.find(distinct_terms).take(term_indices)
    form_idx, word_idx = np.nonzero(term_ids >= 0)
    pairs, counts = np.unique(
        (text_indices[word_idx] << 32) + term_ids[form_idx, word_idx],
        return_counts=True,
    )
    pairs, counts = np.hstack(
        [[pairs, counts], [pairs + len(terms), np.bincount(text_indices)[pairs >> 32]]]
    )
    order = np.argsort(pairs)
    return SparseRows(
        pairs[order] % 2**32,
        counts[order],
        np.bincount(pairs >> 32, minlength=len(texts)),
    )


def _tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    row_indices = counts.owners()
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    )


def _terms_by_form(texts: pa.LargeStringArray) -> Words:
    """Return each text's terms, once per distinct word that produces them, up to `FORMS_PER_EXAMPLE` times."""
    distinct_terms, term_indices, text_indices = _extract_terms(texts)
    _, first_occurrences = np.unique(
        (text_indices << 32) + term_indices[0], return_index=True
    )
    words, *stems = (text_indices[first_occurrences] << 32) + term_indices[
        :, first_occurrences
    ]
    pairs, form_counts = np.unique(
        np.concatenate([words, *(stem[stem != words] for stem in stems)]),
        return_counts=True,
    )
    pairs = np.repeat(pairs, np.minimum(form_counts, FORMS_PER_EXAMPLE))
    return Words(
        distinct_terms.take(pairs.astype(np.int32)),
        np.bincount(pairs >> 32, minlength=len(texts)),
    )


def _extract_terms(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term indices of each word and its stems, and the text index of each word."""
    words = split_on_non_alnum(texts)
    encoded_words = words.values.dictionary_encode()
    stems = (
        pc.utf8_slice_codeunits(encoded_words.dictionary, 0, length)
        for length in STEM_LENGTHS
    )
    encoded_terms = pa.concat_arrays(
        [encoded_words.dictionary, *stems]
    ).dictionary_encode()
    term_indices = encoded_terms.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    return (
        encoded_terms.dictionary,
        term_indices.take(encoded_words.indices.to_numpy(), axis=1),
        words.owners(),
    )

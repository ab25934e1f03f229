"""Queries that run each operator on the tables in a corpus folder with default parameters.

The folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    sha2,
    size,
    transform,
)

from tillwise.llm.corpus import in_fold, read_table
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.html_extraction import extract_main_text
from tillwise.llm.language_model import score_texts, train_language_model
from tillwise.llm.piece_coding import decode, encode
from tillwise.llm.piece_model import load_piece_model
from tillwise.llm.pii import detect_pii, train_pii_detector
from tillwise.llm.pii_candidates import HIGH_CONFIDENCE_GENERATORS
from tillwise.llm.pii_examples import generate_synthetic_examples
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillwise.llm.warc import Archive
from tillwise.sources.storage import create_scratch_folder

CONTEXT_TOKENS = 4_096


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with one seventh of the corpus held out and return each document's log10 probability."""
    docs = _read_documents(spark, folder)
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages and summarize the matched items."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one fifth for evaluation."""
    return train_toxicity(
        _read_documents(spark, folder),
        read_table(spark, folder, "labels").where(~_label_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    return score_toxicity(
        _read_documents(spark, folder), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        get("evidence", 0)["doc_id"].alias("nearest_example"),
        get("evidence", 0)["similarity"].alias("nearest_similarity"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's high-confidence PII (counts by kind, digest) and list all spans as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(high_confidence_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, folder)
    high_confidence_spans = F.filter("spans", lambda span: isnull(span.probability))
    return detect_pii(
        docs, train_pii_detector(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(count_spans(generator.kind) for generator in HIGH_CONFIDENCE_GENERATORS),
        sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding restores the original text."""
    model = load_piece_model(model_file)
    docs = _read_documents(spark, folder).withColumn(
        "digest", md5(coalesce("text", lit("")))
    )
    return encode(docs, model).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (md5(decode("token_ids", model)) == col("digest")).alias("round_trip"),
    )


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in a scratch folder by default), then look up and read back each one."""
    pages = read_table(spark, folder, "pages")
    archive = Archive(spark, target or create_scratch_folder(spark))
    archive.write(pages)
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return archive.fetch(archive.find(pages)).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession,
    folder: str,
    model_file: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's byte and token counts, flagging documents that exceed the token limit."""
    return count_tokens(
        _read_documents(spark, folder), load_piece_model(model_file)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _label_is_held_out() -> Column:
    return in_fold(0, 5)

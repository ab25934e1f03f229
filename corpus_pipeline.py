"""Turn raw documents into training tokens: filter toxicity, deduplicate, decontaminate, redact PII, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory that holds
the labels and benchmark tables. All stages except the last preserve the input columns.
Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from tillwise.llm.corpus import read_table
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.piece_coding import encode
from tillwise.llm.piece_model import load_piece_model
from tillwise.llm.pii import redact_pii, train_pii_detector
from tillwise.llm.pii_examples import generate_synthetic_examples
from tillwise.llm.queries import toxicity_model
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.toxicity import drop_toxic
from tillwise.operators.execution import scratch_scope
from tillwise.sources.storage import join_path, create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on the corpus labels. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. All rows are kept, and null text stays null."""
    redacted_df = redact_pii(
        docs, train_pii_detector(generate_synthetic_examples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids`` and the token count ``n_tokens`` to every row."""
    return encode(docs, load_piece_model()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``<stage>.parquet`` in ``output_dir`` and read back by the next
    stage. ``output_dir`` should be a new directory; it defaults to a scratch directory on shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_dir = output_dir or create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(
                join_path(stage_dir, f"{name}.parquet")
            )
        docs = read_table(spark, stage_dir, name)
    return docs

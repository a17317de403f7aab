"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage consumes the full output of the previous stage, and all but the last preserve the input columns.
Every stage accepts duplicate or null ids, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from touchline.llm import bpe, decontamination, jaccard, language, pii
from touchline.llm.batches import text_or_empty
from touchline.llm.pieces import vocabulary_file
from touchline.llm.queries import BYTE_RANKS, read_table
from touchline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, then drop documents with null text, no letters or no
    dominant language. Rows are not dropped for a missing `lang`.
    """
    return language.filter_by_language(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact, edited or partial copy of an item from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by marks, and make `n_chars` the new length. Every row stays, and null stays null."""
    redacted_df = pii.redact(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and return (doc_id, token_ids, n_tokens, round_trip).

    `round_trip` is true if the tokens decode to the original text, treating null text as empty.
    """
    ranks = bpe.read_ranks(vocabulary_file(BYTE_RANKS))
    return bpe.encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator over the full tables in a corpus directory and return compact per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from touchline.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    pii,
    sharding,
    substrings,
    token_store,
)
from touchline.llm.batches import text_or_empty
from touchline.llm.pieces import vocabulary_file
from touchline.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
# PII kinds of the first four recognizers, whose matches are reported regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def stored_token_ids(
    spark: SparkSession,
    corpus_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store and read back each one's offset, token count and checksum."""
    store_dir = store_dir or new_scratch_path(spark, "tokens")
    encoder = token_store.HuggingFaceEncoder(
        vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    )
    token_store.write_tokens(read_table(spark, corpus_dir), store_dir, encoder, END_ID)
    stored_tokens = token_store.read_tokens(spark, store_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_file(BYTE_RANKS, tokenizer_dir))
    return bpe.encode_and_decode(
        read_table(spark, corpus_dir).select("doc_id", "text"), ranks
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a digest of those spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_spans(rule: int) -> Column:
        return size(F.filter("pii", lambda span: span["rule"] == rule)).cast("long")

    return pii.find_spans(
        read_table(spark, corpus_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(rule).alias(f"n_{kind}") for rule, kind in enumerate(BASE_KINDS)),
        sha2(
            format_spans(F.filter("pii", lambda span: span["rule"] < len(BASE_KINDS))),
            256,
        ).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return documents that contain a `benchmark` item, with the matched item and best alignment."""
    items = read_table(spark, corpus_dir, "benchmark")
    return decontamination.find_leaks(read_table(spark, corpus_dir), items).drop(
        "text_key"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.85 on four-word shingles."""
    components = jaccard.find_duplicate_components(
        read_table(spark, corpus_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    held_out_expr = "crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out"
    docs = read_table(spark, corpus_dir).selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    model = language.fit(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, corpus_dir: str, shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more were added in a new region."""
    manifest = read_table(spark, corpus_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    layout = sharding.build_uniform_layout(shards)
    rebalanced_shard = sharding.shard_for_key(
        col("doc_id"), sharding.with_new_shard(layout)
    )
    return sharding.assign_shards(manifest, layout).withColumn(
        "grown_shard", rebalanced_shard
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence, and return word counts and a text digest."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, corpus_dir).select("doc_id", "text"), min_words=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )

"""Decontamination: detect copies of test items in training text, including edited or partial copies.

Matching ignores case and punctuation. Each item's rare n-grams are used as seeds (join keys) to find
candidate passages, and each item-passage pair is scored with Smith-Waterman alignment. The corpus is
scanned twice and never shuffled: tasks emit only word counts and passages that contain a seed.

N-gram rarity is estimated from the corpus frequencies of its words rather than from its own frequency,
so an item that has leaked a million times still keeps its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from touchline.llm.batches import (
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    concat_ranges,
    unique_column_name,
    slice_text_batches,
    with_computed_columns,
)
from touchline.llm.lookup import (
    BroadcastBloomFilter,
    join_on_doc_key,
    select_keyed_texts,
)
from touchline.llm.words import split_lowercase_words, ngram_hashes
from touchline.operators.relational import aggregate, get_max_row_per_key
from touchline.operators.skew import salted_join
from touchline.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, 1, 1
_ALIGNMENT_BATCH_WORDS = 1 << 16


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. Scores are measured in words: an exact copy of n words scores n.

    A passage leaks an item if its score reaches `min_similarity` times the item's length. The required score
    is capped at `enough_words` and is at least `min_words`. Items shorter than `min_words` must match exactly.

    A seed is an n-gram of `seed_words` words. Its estimated probability must be at most 2 ** -`seed_bits`,
    or it must be in the rarer half of its item's n-grams.

    If `template_items` is set, an n-gram shared by more than that many differently worded items is treated as part
    of a prompt template and is not used as a seed. An item with only template n-grams keeps its least shared ones,
    so an exact copy is always found.
    """

    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 13
    seed_words: int = 3
    seed_bits: float = 24.0
    template_items: int | None = None


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the best alignment for each document and leaked item. `items` has columns (item_id, text).

    The output columns are (doc_id, text_key, item_id, score, similarity, start_word, end_word), where
    `similarity` is the score divided by the item's length. Texts and items that are null or shorter than a seed
    never match. Null ids are preserved, duplicate rows count once, and extra columns are ignored. The result is
    empty if either input is empty.
    """
    items = materialize(_hash_items(items, criteria.seed_words))
    seeds = materialize(_select_rare_seeds(docs, items, criteria))
    (max_item_words,) = items.selectExpr("coalesce(max(size(words)), 0)").first()
    seed_filter = BroadcastBloomFilter(seeds.select("gram"), bits_per_key=512)
    passages = materialize(
        _extract_candidate_passages(
            docs, seed_filter, criteria.seed_words, 2 * max_item_words
        )
    )

    hits = salted_join(passages.selectExpr("passage", "inline(hits)"), seeds, ["gram"])
    pairs = materialize(
        aggregate(
            hits, ["passage", "item"], "min(at) AS first_hit", "max(at) AS last_hit"
        )
    )
    pairs_with_items = salted_join(
        pairs, items.selectExpr("item", "item_id", "words AS item_words"), ["item"]
    )
    candidates = pairs_with_items.join(passages.drop("hits"), "passage").selectExpr(
        "doc_id",
        "text_key",
        "item_id",
        "item_words",
        "greatest(0, first_hit - 2 * size(item_words)) AS skipped",
        "slice(words, skipped + 1, last_hit + 2 * size(item_words) - skipped) AS words",
        "first_word + skipped AS origin",
    )

    align_udf = arrow_udf(
        align, "score bigint, start bigint, end bigint"
    ).asNondeterministic()
    scored = candidates.withColumn("best", align_udf("item_words", "words")).selectExpr(
        "doc_id",
        "text_key",
        "item_id",
        "size(item_words) AS length",
        f"best.score / {MATCH} AS score",
        "score / length AS similarity",
        "origin + best.start AS start_word",
        "origin + best.end AS end_word",
    )
    capped_threshold = (
        f"least({criteria.min_similarity} * length, {criteria.enough_words})"
    )
    leaks = scored.filter(
        f"score >= greatest({capped_threshold}, least(length, {criteria.min_words}))"
    )
    return get_max_row_per_key(
        leaks,
        ["doc_id", "text_key", "item_id"],
        ["score", "similarity", "start_word", "end_word"],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    count_col = unique_column_name(docs, "leaks")
    leak_counts = aggregate(
        find_leaks(docs, items, criteria),
        ["doc_id", "text_key"],
        f"count(*) AS {count_col}",
    )
    return (
        join_on_doc_key(docs, materialize(leak_counts))
        .filter(f"{count_col} IS NULL")
        .drop(count_col)
    )


def align(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Return (score, start, end) for the best local alignment of each item's words within its passage.

    Pairs are processed in chunks with a bounded number of passage words, so memory does not grow with batch size.
    """
    chunk_ids = unpack_list_array(passages)[0][:-1] // _ALIGNMENT_BATCH_WORDS
    offsets = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(passages)]
    return pa.concat_arrays(
        [
            _align_batch(items[start:end], passages[start:end])
            for start, end in pairwise(offsets)
        ]
    )


def _align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Run Smith-Waterman on all pairs at once, filling their concatenated score matrices one item word at a time.

    Each cell packs its score in the high bits and its alignment start in the low bits, so no traceback is needed.
    """
    longest_first = np.argsort(-np.diff(unpack_list_array(items)[0]), kind="stable")
    item_offsets, item_words = map(
        np.asarray, unpack_list_array(items.take(longest_first))
    )
    passage_offsets, words = map(
        np.asarray, unpack_list_array(passages.take(longest_first))
    )
    item_lengths = np.diff(item_offsets)
    widths = np.diff(passage_offsets) + 1
    cell_offsets = lengths_to_offsets(widths)
    words = np.insert(words, passage_offsets[:-1], 0)
    scale = 1 << 32
    positions = concat_ranges(0, widths)
    # Adding this bias reduces gap scoring along a passage to a running maximum that cannot carry into the next pair.
    gap_bias = (
        GAP * np.arange(len(words)) + MATCH * np.repeat(item_offsets[:-1], widths)
    ) * scale

    row, best = positions, positions.copy()
    for word_idx in range(item_lengths.max(initial=0)):
        n_pairs = np.count_nonzero(item_lengths > word_idx)
        n_cells = cell_offsets[n_pairs]
        is_match = words[:n_cells] == np.repeat(
            item_words[item_offsets[:n_pairs] + word_idx], widths[:n_pairs]
        )
        scores = np.maximum(row[:n_cells] - GAP * scale, positions[:n_cells])
        scores[1:] = np.maximum(
            scores[1:],
            row[: n_cells - 1]
            + np.where(is_match[1:], MATCH * scale, -MISMATCH * scale),
        )
        scores[cell_offsets[:n_pairs]] = 0
        row = np.maximum.accumulate(scores + gap_bias[:n_cells]) - gap_bias[:n_cells]
        np.maximum(best[:n_cells], row, out=best[:n_cells])

    max_indices = np.flatnonzero(
        best == np.repeat(np.maximum.reduceat(best, cell_offsets[:-1]), widths)
    )
    best_idx = max_indices[np.searchsorted(max_indices, cell_offsets[:-1])][
        np.argsort(longest_first)
    ]
    return pa.StructArray.from_arrays(
        [*np.divmod(best[best_idx], scale), positions[best_idx]],
        ["score", "start", "end"],
    )


def _hash_items(items: DataFrame, seed_words: int) -> DataFrame:
    def hash_words_and_ngrams(texts: pa.Array) -> list[pa.Array]:
        words = split_lowercase_words(texts, digits=True)
        hashes = words.hashes()
        return [
            list_array(words.bounds, values.view(np.int64))
            for values in (hashes, ngram_hashes(hashes, seed_words))
        ]

    distinct_items = items.select("item_id", "text").distinct()
    return with_computed_columns(
        distinct_items,
        hash_words_and_ngrams,
        "words array<bigint>, grams array<bigint>",
    ).selectExpr("xxhash64(item_id, text) AS item", "item_id", "words", "grams")


def _select_rare_seeds(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return each item's rare n-grams as (gram, item), estimating rarity from corpus word frequencies."""
    word_filter = BroadcastBloomFilter(items.selectExpr("explode(words)"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts for the items' words. Rows with a null word hold the total word count."""
        for batch in slice_text_batches(batches):
            hashes = (
                split_lowercase_words(batch["text"], digits=True)
                .hashes()
                .view(np.int64)
            )
            yield pa.record_batch(
                list(np.unique(hashes[word_filter.passes(hashes)], return_counts=True)),
                ["word", "n"],
            )
            yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(hashes)]})

    partial_counts = (
        select_keyed_texts(docs)
        .select("text")
        .mapInArrow(count_words, "word bigint, n bigint")
    )
    word_counts = materialize(aggregate(partial_counts, ["word"], "sum(n) AS n"))
    (total_words,) = word_counts.selectExpr("coalesce(max(n), 0)").first()

    exploded = items.selectExpr(
        "item", "posexplode(arrays_zip(words, grams)) AS (at, hashes)"
    )
    item_hashes = exploded.selectExpr(
        "item", "at", "hashes.words AS word", "hashes.grams AS gram"
    )
    with_counts = item_hashes.join(word_counts, "word", "left")
    window = f"OVER (PARTITION BY item ORDER BY at ROWS BETWEEN CURRENT ROW AND {criteria.seed_words - 1} FOLLOWING)"
    surprisal = f"sum(log2(({total_words} + 1) / (coalesce(n, 0) + 1))) {window}"
    ngrams = with_counts.selectExpr(
        "item", "gram", f"{surprisal} AS bits", f"count(*) {window} AS length"
    )
    ngrams = ngrams.filter(f"length = {criteria.seed_words}")
    if criteria.template_items is not None:
        ngrams = _drop_template_ngrams(
            materialize(ngrams), items, criteria.template_items
        )
    return (
        ngrams.selectExpr(
            "*", "percent_rank() OVER (PARTITION BY item ORDER BY bits DESC) AS rarer"
        )
        .filter(f"bits >= {criteria.seed_bits} OR rarer <= 0.5")
        .select("gram", "item")
        .distinct()
    )


def _drop_template_ngrams(
    ngrams: DataFrame, items: DataFrame, template_items: int
) -> DataFrame:
    """Drop n-grams shared by more than `template_items` differently worded items.

    An item that would lose all its n-grams keeps the least shared ones.
    """
    with_wording = ngrams.join(
        items.selectExpr("item", "xxhash64(words) AS wording"), "item"
    )
    frequent = aggregate(
        with_wording, ["gram"], "count(DISTINCT wording) AS holders"
    ).filter(f"holders > {template_items:d}")
    with_counts = salted_join(ngrams, materialize(frequent), ["gram"], "left").fillna(
        0, "holders"
    )
    return with_counts.selectExpr(
        "*", "min(holders) OVER (PARTITION BY item) AS fewest"
    ).filter("holders = fewest")


def _extract_candidate_passages(
    docs: DataFrame, seed_filter: BroadcastBloomFilter, seed_words: int, radius: int
) -> DataFrame:
    """Extract non-overlapping passages within `radius` words of a possible seed, with seed positions in `hits`."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_lowercase_words(batch["text"], digits=True)
            hashes = words.hashes()
            ngrams = ngram_hashes(hashes, seed_words).view(np.int64)
            hits = np.flatnonzero(
                seed_filter.passes(ngrams) & (words.remaining() >= seed_words)
            )
            if not len(hits):
                continue
            doc_idx = np.searchsorted(words.bounds, hits, "right") - 1
            low = np.maximum(hits - radius, words.bounds[doc_idx])
            high = np.minimum(hits + radius, words.bounds[doc_idx + 1])
            offsets = np.concatenate(
                [[0], np.flatnonzero(low[1:] >= high[:-1]) + 1, [len(hits)]]
            )
            doc_idx = doc_idx[offsets[:-1]]
            starts = low[offsets[:-1]]
            lengths = high[offsets[1:] - 1] - low[offsets[:-1]]
            positions = (hits - np.repeat(starts, np.diff(offsets))).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "text_key": batch["text_key"].take(doc_idx),
                    "first_word": starts - words.bounds[doc_idx],
                    "words": list_array(
                        lengths_to_offsets(lengths),
                        hashes.view(np.int64)[concat_ranges(starts, lengths)],
                    ),
                    "hits": list_array(
                        offsets,
                        pa.StructArray.from_arrays(
                            [ngrams[hits], positions], ["gram", "at"]
                        ),
                    ),
                }
            )

    base_schema = "doc_id bigint, text_key bigint, first_word bigint"
    passages = select_keyed_texts(docs).mapInArrow(
        extract_passages,
        f"{base_schema}, words array<bigint>, hits array<struct<gram bigint, at int>>",
    )
    return passages.withColumn("passage", monotonically_increasing_id())

"""Test that the tiled Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    make_random_text,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import jaccard
from touchline.llm.lookup import select_keyed_texts


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_pairs(texts, size, threshold):
    shingle_sets = [shingles(text, size) for text in texts]
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= min_similarity
    ]


def brute_force_components(rows, size, threshold):
    components = [{i} for i in range(len(rows))]
    for a, b, _ in brute_force_pairs([text for _, text in rows], size, threshold):
        for i in (merged := components[a] | components[b]):
            components[i] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles(row[1], size)), min_id, len(component))
        for row, min_id, component in zip(rows, min_ids, components)
    ]


def make_near_duplicate_texts():
    """Generate clusters that straddle the threshold, a chain of edits, nested prefixes and small-vocabulary texts."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(make_random_text(seed, 40 + 40 * seed), n, n % 7)
        for seed in range(3)
        for n in range(70)
    ]
    texts.append(make_random_text(9, 100))
    for step in range(30):
        texts.append(apply_random_edits(texts[-1], step, 1))
    texts += [make_random_text(8, length) for length in range(1, 40)]
    texts += [
        make_random_text(rng.random(), rng.randrange(1, 25), vocabulary=2)
        for _ in range(120)
    ]
    texts += [
        f"{make_random_text(7, 60)} {make_random_text(rng.random(), rng.randrange(12))}"
        for _ in range(80)
    ]
    # Outliers of a large cluster that match only each other, through words unique to them.
    texts += [
        f"{make_random_text(2, 120)} {make_random_text(-n, n)} {suffix}"
        for n in range(10, 30)
        for suffix in "xy"
    ]
    return [*texts, "One  TWO", "one\ttwo", "É x", "é x", texts[0], texts[0]]


@pytest.mark.parametrize(
    ("size", "threshold", "block_texts"),
    [(4, 0.85, 256), (5, 0.8, 8), (2, 0.5, 16), (1, 1, 8)],
)
def test_components_match_brute_force(spark, size, threshold, block_texts):
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    components_df = jaccard.find_duplicate_components(
        with_conflicting_columns(documents(spark, rows)), size, threshold, block_texts
    )
    assert_rows(
        components_df.drop("text_key", "is_first"),
        brute_force_components(rows, size, threshold),
    )


def test_pairs_match_brute_force(spark):
    docs = documents(spark, list(enumerate(make_near_duplicate_texts())))
    keys, texts = zip(
        *sorted(
            collect_rows(select_keyed_texts(docs).select("text_key", "text").distinct())
        )
    )
    expected = [
        (keys[a], keys[b], similarity)
        for a, b, similarity in brute_force_pairs(texts, 4, 0.85)
    ]
    assert_rows(jaccard.similar_pairs(docs, 4, 0.85, block_texts=16), expected)


def test_link_counts_match_brute_force(spark):
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    degrees = Counter(
        node
        for *edge, _ in brute_force_pairs([text for _, text in rows], 4, 0.85)
        for node in edge
    )
    counts_df = jaccard.link_counts(
        with_conflicting_columns(documents(spark, rows)), 4, 0.85, block_texts=16
    )
    assert_rows(
        counts_df.drop("text_key"),
        [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, make_random_text(1, 20)),
        (2, make_random_text(1, 23)),
        (3, make_random_text(2, 19)),
        (4, make_random_text(2, 22)),
    ]
    components_df = jaccard.find_duplicate_components(documents(spark, rows), 4, 0.85)
    assert_rows(
        components_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_join_cost_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    original_multiply = jaccard._TiledSimilarityJoin.multiply
    tile_sizes = []

    def multiply_spy(similarity_join, tiles_df, *args):
        tile_sizes.extend(
            row[-1]
            for row in collect_rows(
                tiles_df.groupBy("group", "block", "partner_block").count()
            )
        )
        return original_multiply(similarity_join, tiles_df, *args)

    monkeypatch.setattr(jaccard._TiledSimilarityJoin, "multiply", multiply_spy)
    docs = documents(
        spark,
        [(n, apply_random_edits(make_random_text(0, 150), n, 1)) for n in range(3000)],
    )
    assert collect_rows(
        jaccard.find_duplicate_components(docs, block_texts=32)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(tile_sizes) < 2 * 3000 and max(tile_sizes) < 3 * 32


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_random_text(1, 200)
    duplicates = [
        (7, text),
        (5, apply_random_edits(text, 0, 1)),
        (None, text),
        (6, text.upper()),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [*set(EDGE_CASE_ROWS), duplicates[1]]
    )
    assert deduplicated_df.columns == docs.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard.drop_near_duplicates(documents(spark, []))) == []
    assert collect_rows(jaccard.link_counts(documents(spark, []))) == []

"""Tests that seed-and-extend substring deduplication matches a brute-force sliding-window scan."""

import random
import re
from itertools import groupby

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
from touchline.llm import substrings
from touchline.llm.lookup import select_keyed_texts


def brute_force_repeats(docs_df, window):
    rows = collect_rows(select_keyed_texts(docs_df))
    seen = set()
    results = {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1])):
        words = re.findall(r"[^\x20\x09-\x0D]+", row[2])
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(ngram)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results[row] = (
            row[0],
            len(words),
            sum(removal_mask),
            kept_text,
            str([[span[0], span[-1] + 1] for span in removed_spans]),
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(docs_df, window, **options):
    result_df = substrings.remove_repeats(docs_df, window, **options)
    repeats_expr = "string(transform(repeats, r -> array(r.start, r.end)))"
    assert_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_removed", "kept_text", repeats_expr
        ),
        brute_force_repeats(docs_df, window),
    )
    return result_df


def make_overlapping_texts():
    """Generate near-threshold excerpts of one text, near-duplicates, periodic texts and two-word-vocabulary texts."""
    rng = random.Random(0)
    source_words = make_random_text(0, 200).split()
    starts = [rng.randrange(180) for _ in range(200)]
    texts = [
        f"{make_random_text(rng.random(), 9)}\n{'  '.join(source_words[start : start + rng.randrange(15, 30)])} end"
        for start in starts
    ]
    texts += [apply_random_edits(make_random_text(1, 120), n, n % 5) for n in range(60)]
    for period in (1, 2, 7, 19, 20, 21):
        texts += [
            f"{make_random_text(period, period)} " * (min_words // period + 1)
            for min_words in (19, 20, 90)
        ]
    texts += [make_random_text(n, 600, vocabulary=2) for n in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("window", "max_anchor_seeds"), [(20, 256), (20, 2), (50, 10), (3, 10_000), (2, 5)]
)
def test_remove_repeats_matches_brute_force(spark, window, max_anchor_seeds):
    texts = make_overlapping_texts()
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (3, f"{texts[3]} tied"),
        (4, texts[4]),
    ]
    result_df = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)),
        window,
        max_anchor_seeds=max_anchor_seeds,
    )
    assert_extra_columns_preserved(result_df)


def test_results_are_independent_of_batch_boundaries(spark, monkeypatch):
    for limit_name, value in {
        "_WAITING_BYTES": 6000,
        "_WORDS_PER_BATCH": 400,
        "FILTER_CAPACITY": 150,
    }.items():
        monkeypatch.setattr(substrings, limit_name, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        assert_matches_brute_force(
            documents(spark, list(enumerate(make_overlapping_texts()))),
            20,
            max_anchor_seeds=1,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_single_word_window_matches_brute_force(spark):
    assert_matches_brute_force(
        documents(spark, list(enumerate(make_overlapping_texts()))),
        1,
        max_anchor_seeds=5,
    )


def test_handles_empty_input(spark):
    assert collect_rows(substrings.remove_repeats(documents(spark, []))) == []

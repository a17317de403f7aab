"""Test forward-backward against brute-force enumeration, and the fitted CRF on held-out and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import language, queries
from touchline.llm.crf import Posterior
from touchline.operators.relational import create_literal_df

# Three synthetic languages. They share some syllables, so single words can be ambiguous.
SYLLABLES = {
    "aa": "ka ki ku na ni la",
    "bb": "bo be bré on na la",
    "cc": "жи ши ча на la",
}


def make_sentence(lang, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, make_sentence(lang, n, 60), lang) for n in range(60) for lang in SYLLABLES
    ]
    return make_labelled_df(
        spark,
        [
            *rows,
            rows[0],
            (None, None, "aa"),
            (1, "ka", None),
            (2, "123", "dd"),
            (3, "", "ee"),
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return language.fit(
        with_conflicting_columns(examples), docs_per_language=20, steps=30
    )


@pytest.mark.parametrize("row_steps", [1, 2, 3, 128])
def test_forward_backward_matches_brute_force(row_steps):
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 3])
    scores = 3 * rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise([0, *np.cumsum(lengths)]):
        paths = [np.array(path) for path in product(range(3), repeat=stop - start)]
        path_scores = [
            scores[path, range(start, stop)].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        weights = np.exp(path_scores)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, range(start, stop)] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(scores, lengths, transitions, row_steps)
    assert np.allclose(posterior.marginals(), marginals, atol=1e-5)
    assert np.allclose(posterior.expected_transitions(), transition_counts, atol=1e-5)


@pytest.mark.parametrize(("evidence", "persistence"), [(3, 2), (0.1, 4), (0.02, 9)])
def test_chunking_long_sequences_preserves_posterior(evidence, persistence):
    lengths = np.array([0, 700, 1, 16, 0, 17, 32, 300])
    scores = evidence * np.random.default_rng(1).normal(size=(4, lengths.sum()))
    chunked, unchunked = (
        Posterior(scores, lengths, persistence * np.eye(4), row_steps)
        for row_steps in (16, 700)
    )
    assert np.allclose(chunked.marginals(), unchunked.marginals(), atol=1e-4)
    assert np.allclose(
        chunked.expected_transitions(), unchunked.expected_transitions(), rtol=1e-3
    )


def test_context_resolves_ambiguous_words_across_chunk_boundaries(spark, model):
    rows = [
        (n, f"{word} " * n + "la la la")
        for n in range(120, 135)
        for word in ("kiku", "bobe", "жиши")
    ]
    predictions_df = language.identify_languages(documents(spark, rows), model)
    assert_rows(
        predictions_df.selectExpr("doc_id", "explode(segments.n_words)"),
        [(n, n + 3) for n, _ in rows],
    )


def test_fit_is_deterministic_and_favours_self_transitions(examples, model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    assert np.array_equal(
        model.weights,
        language.fit(examples.repartition(5), docs_per_language=20, steps=30).weights,
    )


def test_segments_code_switched_text_and_resolves_ambiguous_words(spark, model):
    aa_text = make_sentence("aa", -1, 200)
    bb_text = make_sentence("bb", -2, 24)
    cc_text = make_sentence("cc", -3, 9)
    text = f"{aa_text} kiku, Bobré la la la bobe {bb_text} bobo! жиши {cc_text}"
    ((*_, predicted_lang, score, segments),) = collect_rows(
        language.identify_languages(documents(spark, [(1, text)]), model)
    )
    assert [(segment["lang"], segment["n_words"]) for segment in segments] == [
        ("aa", 201),
        ("bb", 30),
        ("cc", 10),
    ]
    assert (predicted_lang, score) == ("aa", pytest.approx(201 / 241, abs=0.01))


def test_edge_case_rows_are_assigned_a_language_iff_they_contain_letters(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 ́ ½ …")]
    predictions_df = language.identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [
        (doc_id, *[any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows
    ]
    assert_rows(
        predictions_df.selectExpr(
            "doc_id", "lang_pred <> 'und'", "score > 0 AND score <= 1"
        ),
        expected,
    )
    assert_extra_columns_preserved(predictions_df, replaced=["score"])


def test_filter_drops_letterless_mixed_and_excluded_language_texts(spark, model):
    mixed_text = " ".join(make_sentence(lang, 0, 30) for lang in SYLLABLES)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, make_sentence("aa", -1, 30)),
                (2, make_sentence("bb", -1, 30)),
                (3, mixed_text),
                (4, None),
            ],
        )
    )
    assert_rows(language.filter_by_language(docs, model).select("doc_id"), [(1,), (2,)])
    assert_rows(
        language.filter_by_language(docs, model, languages=["bb"]).select("doc_id"),
        [(2,)],
    )
    assert language.filter_by_language(docs, model).columns == docs.columns


def test_fit_handles_empty_and_single_language_training_data(spark):
    docs = documents(spark, [(1, "ka"), (2, "1")])
    empty_model, monolingual_model = (
        language.fit(make_labelled_df(spark, rows)) for rows in ([], [(1, "ki", "aa")])
    )
    assert_rows(
        language.identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0), ("und", 0)],
    )
    assert_rows(
        language.identify_languages(docs, monolingual_model).select(
            "lang_pred", "score"
        ),
        [("aa", 1), ("und", 0)],
    )
    assert_rows(language.filter_by_language(docs, empty_model), [(1, "ka")])
    assert (
        collect_rows(
            language.identify_languages(documents(spark, []), monolingual_model)
        )
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_feeds):
    held_out_df = queries.language_predictions(spark, sample_feeds).filter("held_out")
    evaluation_df = held_out_df.join(queries.read_table(spark, sample_feeds), "doc_id")
    count, accuracy = evaluation_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy >= 0.98

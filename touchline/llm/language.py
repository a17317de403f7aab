"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its prefixes, suffixes, byte n-grams and
lexicon membership, and learns transition weights between languages. It is trained on a bounded sample, from
which runs of different languages are spliced into synthetic code-switched sequences with known labels.
Inference is map-only (no shuffle) and treats each full text as one sequence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from touchline.llm.batches import (
    unpack_binary_array,
    list_array,
    run_starts,
    share,
    unique_column_name,
    with_computed_columns,
)
from touchline.llm.crf import Posterior
from touchline.llm.words import Words, split_lowercase_words
from touchline.operators.ranking import with_group_row_number

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_AFFIX_BYTES = 4
_GRAM_BYTES = (2, 3)
_LEXICON_WORDS, _LEXICON_MIN_COUNT = 2000, 3
# Learning rates for the feature weights and the transition weights.
_RATES = (0.2, 0.5)
_PREFIX, _SUFFIX, _GRAM, _LEXICON = range(4)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(5)], np.uint32)


def fit(
    docs: DataFrame,
    docs_per_language: int = 500,
    excerpt_chars: int = 1000,
    steps: int = 80,
) -> LanguageModel:
    """Train a model for `steps` gradient steps on the `text` and `lang` of a deterministic random sample.

    Samples at most `docs_per_language` rows per language and takes `excerpt_chars` characters from a random offset
    in each. Rows with a null `lang` or no words are ignored, and duplicate rows count once. If there is no usable
    training data, the model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang)", "text", "xxhash64(doc_id, text) AS draw"
    )
    lang_counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow().to_pydict()
    )
    if len(lang_counts["lang"]) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {MAX_LANGUAGES} values")

    # Downsample to about twice the target size first, to avoid shuffling an entire language into one task.
    fractions = (2.0 * docs_per_language / count for count in lang_counts["count"])
    rate_map = create_map(
        *(lit(value) for pair in zip(lang_counts["lang"], fractions) for value in pair)
    )
    presample = labelled.filter(
        expr("pmod(draw, 1e12BD) / 1e12")
        < rate_map.cast("map<string,double>")[col("lang")]
    )
    start = f"1 + int(pmod(xxhash64(draw), greatest(1, length(text) - {excerpt_chars:d} + 1)))"
    excerpts = presample.selectExpr(
        "lang", "draw", f"substring(text, {start}, {excerpt_chars:d}) AS text"
    )
    sample = with_group_row_number(
        excerpts.filter("text <> ''").distinct(), ["lang"], ["draw"], docs_per_language
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("position", "ascending")])
    return LanguageModel(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), steps
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments` columns, computed from `text` alone.

    The prediction is the language with the highest mean probability over all words, and the score is that mean.
    Ties are broken alphabetically. `segments` holds the (lang, n_words) of each run of words in one language.
    Texts that are null or contain no letters get `und`, 0 and no segments, as do all texts if the model has no
    languages. Rows are processed independently, so null ids and duplicate rows are preserved.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, segments array<struct<lang string, n_words bigint>>"
    return with_computed_columns(
        docs, lambda texts: shared_model.value.label(texts), schema, max_bytes=2 << 20
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` (default: any) with a score of at least `min_score`.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    shared_model = share(docs.sparkSession, model)
    flag_col = unique_column_name(docs, "identified")
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def is_match(texts: pa.Array) -> list[pa.Array]:
        predicted, score, _ = shared_model.value.label(texts)
        return [
            pc.and_(
                pc.is_in(predicted, allowed_languages),
                pc.greater_equal(score, min_score),
            )
        ]

    return (
        with_computed_columns(docs, is_match, f"{flag_col} boolean", max_bytes=2 << 20)
        .filter(flag_col)
        .drop(flag_col)
    )


class LanguageModel:
    """CRF lexicons and weights for language identification, about 0.5 MB per language."""

    def __init__(self, texts: pa.Array, langs: Sequence[str], steps: int):
        words = split_lowercase_words(texts, digits=False)
        words_by_language = defaultdict(list)
        for text_idx, word in zip(
            words.owners().tolist(), words.strings().to_numpy(zero_copy_only=False)
        ):
            words_by_language[langs[text_idx]].append(word)
        self.languages = sorted(words_by_language)

        word_langs = defaultdict(list)
        for language in self.languages:
            for word, count in Counter(words_by_language[language]).most_common(
                _LEXICON_WORDS
            ):
                if count >= _LEXICON_MIN_COUNT:
                    word_langs[word].append(language)
        set_ids = {(): 0}
        self._lexicon = pa.array(list(word_langs), pa.large_binary())
        # Out-of-vocabulary words map to the last entry via index -1.
        self._listing = np.array(
            [
                set_ids.setdefault(tuple(s), len(set_ids))
                for s in [*word_langs.values(), ()]
            ],
            "u4",
        )

        self.weights = np.zeros((len(self.languages), 1 << _FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(self.languages),) * 2)
        if len(self.languages) > 1:
            self._train(
                [words_by_language[language] for language in self.languages], steps
            )

    def label(self, texts: pa.Array) -> list[pa.Array]:
        """Return the predicted language, score and segments for each text."""
        is_scorable = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(self.languages)
        )
        words = split_lowercase_words(pc.if_else(is_scorable, texts, ""), digits=False)
        text_idx = words.owners()
        counts = words.counts()
        lang_names = pa.array([*self.languages, UNDETERMINED])
        marginals = self._marginals(words) if len(text_idx) else np.zeros((1, 0))

        mean_probs = np.array(
            [np.bincount(text_idx, row, len(texts)) for row in marginals]
        ) / np.maximum(counts, 1)
        predicted = lang_names.take(
            np.where(counts > 0, mean_probs.argmax(axis=0), len(self.languages))
        )
        labels = marginals.argmax(axis=0)
        segment_starts = run_starts(text_idx * len(lang_names) + labels)
        segments = [
            lang_names.take(labels[segment_starts]),
            np.diff(segment_starts, append=len(labels)),
        ]
        segments = pa.StructArray.from_arrays(segments, ["lang", "n_words"])
        segments = list_array(np.searchsorted(segment_starts, words.bounds), segments)
        return [
            predicted,
            pa.array(mean_probs.max(axis=0).round(6).clip(0, 1)),
            segments,
        ]

    def _marginals(self, words: Words) -> np.ndarray:
        encoded = words.strings().dictionary_encode()
        scores = self._scores(*self._features(encoded.dictionary)).take(
            encoded.indices.to_numpy(), axis=1
        )
        return Posterior(scores, words.counts(), self.transitions).marginals()

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract hashed features as parallel arrays of feature indices and word indices."""
        offsets, data = unpack_binary_array(words)
        byte_windows = np.ndarray(
            len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
        ).copy()
        word_idx = np.arange(len(words))
        lengths = np.diff(offsets)
        groups = [
            (
                _LEXICON,
                word_idx,
                self._listing[
                    pc.index_in(words, self._lexicon).fill_null(-1).to_numpy()
                ],
            )
        ]
        for size in range(1, _AFFIX_BYTES + 1):
            eligible_idx = word_idx[lengths >= size]
            groups.append(
                (
                    _PREFIX,
                    eligible_idx,
                    byte_windows[offsets[eligible_idx]] & _BYTE_MASKS[size],
                )
            )
            groups.append(
                (
                    _SUFFIX,
                    eligible_idx,
                    byte_windows[offsets[eligible_idx + 1] - size] & _BYTE_MASKS[size],
                )
            )
        byte_to_word = np.repeat(word_idx, lengths)
        remaining = offsets[1:][byte_to_word] - np.arange(len(data))
        for size in _GRAM_BYTES:
            groups.append(
                (
                    _GRAM,
                    byte_to_word[remaining >= size],
                    byte_windows[remaining >= size] & _BYTE_MASKS[size],
                )
            )
        keys = np.concatenate(
            [
                value + np.uint32(0x3C6EF372 * feature_type)
                for feature_type, _, value in groups
            ]
        )
        features = (keys ^ keys >> 15) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        return features.astype(np.intp), np.concatenate(
            [indices for _, indices, _ in groups]
        )

    def _scores(self, features: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(word_idx, weights[features]) for weights in self.weights],
            np.float32,
        )

    def _train(
        self,
        corpora: list[list[bytes]],
        steps: int,
        batch_size: int = 128,
        seq_len: int = 32,
        run_len: int = 12,
    ) -> None:
        """Maximize likelihood with AdaGrad on a new batch per step, spliced from runs of about `run_len` words."""
        rng = np.random.default_rng(0)
        labels = np.arange(len(corpora))
        sizes = np.array([len(corpus) for corpus in corpora])
        starts = np.cumsum(sizes) - sizes
        words = pa.array([w for corpus in corpora for w in corpus], pa.large_binary())
        accumulators = [
            np.full_like(self.weights, 1),
            np.full_like(self.transitions, 1),
        ]
        for _ in range(steps):
            run_ids = np.cumsum(rng.random(batch_size * seq_len) < 1 / run_len)
            targets = rng.integers(len(corpora), size=run_ids[-1] + 1)[run_ids]
            positions = rng.integers(1 << 40, size=run_ids[-1] + 1)[
                run_ids
            ] + np.arange(len(run_ids))
            features, word_idx = self._features(
                words.take(starts[targets] + positions % sizes[targets])
            )
            posterior = Posterior(
                self._scores(features, word_idx),
                np.full(batch_size, seq_len),
                self.transitions,
            )

            errors = (targets == labels[:, None]) - posterior.marginals()
            observed_transitions = np.zeros_like(self.transitions)
            target_seqs = targets.reshape(batch_size, seq_len)
            np.add.at(
                observed_transitions, (target_seqs[:, :-1], target_seqs[:, 1:]), 1
            )
            gradients = (
                np.array(
                    [
                        np.bincount(features, error[word_idx], 1 << _FEATURE_BITS)
                        for error in errors
                    ],
                    np.float32,
                ),
                observed_transitions - posterior.expected_transitions(),
            )
            for params, grad, sum_sq, rate in zip(
                (self.weights, self.transitions), gradients, accumulators, _RATES
            ):
                sum_sq += grad**2
                params += rate * grad / np.sqrt(sum_sq)

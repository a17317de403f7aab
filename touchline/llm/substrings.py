"""Exact substring deduplication using seed-and-extend matching.

Each sliding window of words selects its minimum-hash n-gram as an anchor (winnowing, Schleimer et al., 2003).
Identical windows select the same anchor and adjacent windows usually do, so a few anchors cover every duplicate.

1. Count the anchors. This shuffles roughly one hash per seven words.
2. Emit a seed for each occurrence of a repeated anchor, containing the words of the windows that selected it.
3. Match each seed to earlier seeds with the same anchor and extend the match word by word in both directions.
   Candidates are the first seeds to contain each of its windows, found by hash, which avoids comparing all pairs.
4. Join matches of at least one window back to their documents and merge them into maximal duplicate spans.

To avoid skew, frequent anchors are not shuffled to a single partition. Their seeds are matched locally in each
task, and only the first occurrence of each window in that task is shuffled, keyed by the window's own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from touchline.llm.batches import (
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    run_starts,
    unique_column_name,
    slice_text_batches,
    with_computed_columns,
)
from touchline.llm.lookup import (
    FILTER_CAPACITY,
    BroadcastBloomFilter,
    join_on_doc_key,
    select_keyed_texts,
)
from touchline.llm.words import Words, mix64, ngram_hashes, split_words
from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize

# A seed's `text` holds words `start` to `stop` of its document, and `lead` is the anchor's word offset within it.
# Rows with null `text` are completed matches.
_SEED_SCHEMA = "anchor bigint, doc_id bigint, text_key bigint, start bigint, stop bigint, lead bigint, text binary"
_SEED_SORT_KEYS = ["anchor", "doc_id", "text_key", "start"]
_WAITING_BYTES = 2 << 20
_WORDS_PER_BATCH = 1 << 18


def remove_repeats(
    docs: DataFrame, min_words: int = 50, max_anchor_seeds: int = 256
) -> DataFrame:
    """Add `n_words`, `n_removed`, `kept_text` and `repeats`, the (start, end) word offsets of maximal duplicate spans.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. A word is removed if it
    is part of a sequence of `min_words` words that also starts earlier, either under a smaller `doc_id` or in the
    same text. Duplicates are detected on the original input, not on the text left after removal. `kept_text` is
    the remaining words joined by single spaces.

    Null texts have no words. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text count as one document and all get the same result. Anchors with more than `max_anchor_seeds`
    seeds are treated as frequent, and the threshold is raised if too many qualify. This affects only how seeds
    are shuffled, not the result.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    texts = select_keyed_texts(docs)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"anchor": winnow(split_words(batch["text"]), min_words)[0]}
            )

    counts = aggregate(
        texts.select("text").mapInArrow(extract_anchors, "anchor bigint"),
        ["anchor"],
        "count(*) AS n",
    )
    counts = materialize(counts.filter("n > 1"))
    repeated_anchors = BroadcastBloomFilter(counts.select("anchor"))
    # An over-capacity Bloom filter would send rare anchors down the more expensive frequent-anchor path.
    while counts.filter(f"n > {max_anchor_seeds:d}").count() > FILTER_CAPACITY:
        max_anchor_seeds = 4 * max_anchor_seeds + 1
    frequent_anchors = BroadcastBloomFilter(
        counts.filter(f"n > {max_anchor_seeds:d}").select("anchor")
    )

    matches = (
        texts.mapInArrow(
            lambda batches: _seeds(
                batches, repeated_anchors, frequent_anchors, min_words
            ),
            _SEED_SCHEMA,
        )
        .repartition("anchor")
        .sortWithinPartitions(*map(asc_nulls_last, _SEED_SORT_KEYS))
        .mapInArrow(lambda batches: _find_matches(batches, min_words), _SEED_SCHEMA)
    )
    spans_col = unique_column_name(docs, "spans")
    doc_spans = aggregate(
        matches,
        ["doc_id", "text_key"],
        f"collect_set(shiftleft(start, 32) + stop - start) AS {spans_col}",
    )
    schema = "n_words bigint, n_removed bigint, kept_text string, repeats array<struct<start bigint, end bigint>>"
    return with_computed_columns(
        join_on_doc_key(docs, materialize(doc_spans)), _remove_spans, schema, spans_col
    ).drop(spans_col)


def winnow(words: Words, window_size: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, anchor position and start and stop word of each run of windows sharing an anchor."""
    ngram_size = min(8, (window_size + 1) // 2)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    # Pack the position into the low 32 bits of each hash so the sliding minimum also gives the leftmost argmin.
    minima = hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes))
    width = 1
    ngrams_per_window = window_size - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = np.flatnonzero(words.remaining() >= window_size)
    argmins = minima[window_starts] & 0xFFFFFFFF
    runs = run_starts(argmins)
    starts = window_starts[runs]
    positions = argmins[runs]
    return (
        mix64(hashes[positions]).view(np.int64),
        positions,
        starts,
        starts + np.diff(runs, append=len(argmins)) + window_size - 1,
    )


class _SeedExtender:
    """Matches and extends seeds, which must be sorted by anchor and then by position in the corpus."""

    def __init__(self, seeds: pa.RecordBatch, window_size: int):
        self._seeds, self._window = seeds, window_size
        self._words = split_words(seeds["text"])
        self._hashes = self._words.hashes()
        self._windows = np.flatnonzero(self._words.remaining() >= window_size)
        self._holders = self._words.owners()[self._windows]
        self._prints = ngram_hashes(self._hashes, window_size)[self._windows].view(
            np.int64
        )
        # Dictionary codes are assigned in order of first occurrence.
        codes = pa.array(self._prints).dictionary_encode().indices.to_numpy()
        self._new = run_starts(np.maximum.accumulate(codes))
        self._first_holders = self._holders[self._new][codes]

    def matches(self) -> pa.RecordBatch:
        """Return the spans of at least one window that a seed shares with an earlier seed."""
        is_duplicate = self._first_holders != self._holders
        seed_idx, candidate_idx = (
            self._holders[is_duplicate],
            self._first_holders[is_duplicate],
        )
        distinct_pairs = run_starts(seed_idx * len(self._seeds) + candidate_idx)
        seed_idx, candidate_idx = (
            seed_idx[distinct_pairs],
            candidate_idx[distinct_pairs],
        )

        bounds = self._words.bounds
        lead = self._seeds["lead"].to_numpy()
        anchor_pos = bounds[:-1] + lead
        max_left, max_right = (
            np.minimum(limit[seed_idx], limit[candidate_idx])
            for limit in (lead, bounds[1:] - anchor_pos)
        )
        left = self._agreeing(
            anchor_pos[seed_idx] - 1, anchor_pos[candidate_idx] - 1, -1, max_left
        )
        right = self._agreeing(
            anchor_pos[seed_idx], anchor_pos[candidate_idx], 1, max_right
        )

        location_keys = [
            self._seeds["doc_id"].is_null(),
            *(self._seeds[name].fill_null(0) for name in _SEED_SORT_KEYS[1:]),
        ]
        location_differs = np.any(
            [
                key[seed_idx] != key[candidate_idx]
                for key in map(np.asarray, location_keys)
            ],
            axis=0,
        )
        is_match = location_differs & (left + right >= self._window)
        seed_idx, doc_pos = (
            seed_idx[is_match],
            (self._seeds["start"].to_numpy() + lead)[seed_idx[is_match]],
        )
        # Completed matches can use any partition key that distributes the rows evenly.
        partition_key = (
            np.asarray(location_keys[1])[seed_idx]
            + self._seeds["text_key"].to_numpy()[seed_idx]
            + doc_pos
        )
        return _build_record_batch(
            self._seeds,
            seed_idx,
            partition_key,
            doc_pos - left[is_match],
            doc_pos + right[is_match],
            left[is_match],
            None,
        )

    def leaders(self) -> pa.RecordBatch:
        """Return the seeds containing a window's first occurrence. Later seeds only need comparing with these."""
        return self._seeds.take(np.unique(self._holders[self._new]))

    def new_windows(self) -> pa.RecordBatch:
        """Return the first occurrence of each window as a seed, using the window hash as its anchor."""
        positions = self._windows[self._new]
        seed_idx = self._holders[self._new]
        offsets = positions - self._words.bounds[seed_idx]
        start = self._seeds["start"].to_numpy()[seed_idx] + offsets
        lead = self._seeds["lead"].to_numpy()[seed_idx] - offsets
        text = self._words.passages(positions, positions + self._window)
        return _build_record_batch(
            self._seeds,
            seed_idx,
            self._prints[self._new],
            start,
            start + self._window,
            lead,
            text,
        )

    def _agreeing(
        self,
        seed_pos: np.ndarray,
        candidate_pos: np.ndarray,
        step: int,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of positions in direction `step`, up to `limits`."""
        match_lengths = np.zeros_like(limits)
        active = np.flatnonzero(limits)
        distance = 0
        while len(active):
            offset = step * distance
            active = active[
                self._hashes[seed_pos[active] + offset]
                == self._hashes[candidate_pos[active] + offset]
            ]
            distance += 1
            match_lengths[active] = distance
            active = active[limits[active] > distance]
        return match_lengths


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    repeated_anchors: BroadcastBloomFilter,
    window_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of repeated anchors, keeping batch size bounded regardless of text length."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        runs = winnow(words, window_size)
        repeated_idx = np.flatnonzero(repeated_anchors.passes(runs[0]))
        for chunk in np.array_split(
            repeated_idx, 1 + len(repeated_idx) * window_size // _WORDS_PER_BATCH
        ):
            anchors, positions, starts, stops = (values[chunk] for values in runs)
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            doc_offsets = words.bounds[row_idx]
            text = words.passages(starts, stops)
            yield _build_record_batch(
                batch,
                row_idx,
                anchors,
                starts - doc_offsets,
                stops - doc_offsets,
                positions - starts,
                text,
            )


def _seeds(
    batches: Iterator[pa.RecordBatch],
    repeated_anchors: BroadcastBloomFilter,
    frequent_anchors: BroadcastBloomFilter,
    window_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds to shuffle, plus the matches found map-side for frequent anchors."""

    def build_extender(parts: list[pa.RecordBatch]) -> _SeedExtender:
        return _SeedExtender(
            pa.concat_batches(parts).sort_by(
                [(name, "ascending") for name in _SEED_SORT_KEYS]
            ),
            window_size,
        )

    buffer = []
    for seeds in _extract_seeds(batches, repeated_anchors, window_size):
        is_frequent = frequent_anchors.passes(seeds["anchor"].to_numpy())
        yield seeds.filter(~is_frequent)
        buffer.append(seeds.filter(is_frequent))
        if sum(part.nbytes for part in buffer) > _WAITING_BYTES:
            extender = build_extender(buffer)
            yield extender.matches()
            buffer = [extender.leaders()]
            if buffer[0].nbytes > _WAITING_BYTES // 2:
                yield extender.new_windows()
                buffer = []
    if buffer:
        extender = build_extender(buffer)
        yield from (extender.matches(), extender.new_windows())


def _find_matches(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Match sorted seeds. An anchor can span batches, so the last anchor's first-occurrence seeds are carried over."""
    carryover = []
    for batch in slice_text_batches(batches):
        yield batch.filter(batch["text"].is_null())
        seeds = pa.concat_batches([*carryover, batch.filter(batch["text"].is_valid())])
        if len(seeds):
            extender = _SeedExtender(seeds, window_size)
            yield extender.matches()
            first_seeds = extender.leaders()
            carryover = [
                first_seeds.filter(pc.equal(first_seeds["anchor"], seeds["anchor"][-1]))
            ]


def _build_record_batch(
    source: pa.RecordBatch, row_idx: np.ndarray, *columns: np.ndarray | pa.Array | None
) -> pa.RecordBatch:
    """Build seeds or matches from (anchor, start, stop, lead, text) and the document keys of `source` at `row_idx`."""
    anchor, start, stop, lead, text = columns
    doc_keys = {name: source[name].take(row_idx) for name in ("doc_id", "text_key")}
    text = (
        pa.nulls(len(row_idx), pa.binary()) if text is None else text.cast(pa.binary())
    )
    return pa.record_batch(
        {
            "anchor": anchor,
            **doc_keys,
            "start": start,
            "stop": stop,
            "lead": lead,
            "text": text,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = split_words(texts)
    span_bounds, packed_spans = unpack_list_array(spans)
    doc_offsets, size = (
        np.repeat(words.bounds[:-1], np.diff(span_bounds)),
        len(words.starts) + 1,
    )
    span_starts, lengths = np.divmod(packed_spans.to_numpy(), 1 << 32)
    n_opened, n_closed = (
        np.bincount(doc_offsets + edge, minlength=size)
        for edge in (span_starts, span_starts + lengths)
    )
    is_removed = np.cumsum(n_opened - n_closed)[:-1] > 0

    kept_bounds = lengths_to_offsets(~is_removed)[words.bounds]
    kept_text = pc.binary_join(
        list_array(kept_bounds, words.strings().filter(~is_removed).cast(pa.binary())),
        b" ",
    )
    doc_idx = words.owners()
    runs = run_starts(2 * doc_idx + is_removed)
    starts = runs[is_removed[runs]]
    ends = np.append(runs, len(is_removed))[1:][is_removed[runs]]
    doc_offsets = words.bounds[doc_idx[starts]]
    repeats = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    repeats = list_array(np.searchsorted(starts, words.bounds), repeats)
    return [
        words.counts(),
        words.counts() - np.diff(kept_bounds),
        kept_text.view(pa.string()),
        repeats,
    ]

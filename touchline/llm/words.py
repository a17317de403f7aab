"""Vectorised word splitting into flat arrays, and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _make_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


def _ascii_except(excluded: str) -> str:
    return "".join(char for char in map(chr, range(128)) if char not in excluded)


# Byte translation tables that define word boundaries: any byte mapped to a space is a separator.
CASE_SENSITIVE = _make_separator_table(string.whitespace)
ASCII_LOWER = CASE_SENSITIVE.lower()
_LETTERS = _make_separator_table(_ascii_except(string.ascii_letters))
_LETTERS_AND_DIGITS = _make_separator_table(
    _ascii_except(string.ascii_letters + string.digits)
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(offsets, self.data).take(np.arange(0, len(offsets) - 1, 2))

    def passages(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the bytes of each word span [`start`, `stop`). Spans may overlap."""
        lengths = self.ends[stop - 1] - self.starts[start]
        return binary_array(
            lengths_to_offsets(lengths),
            self.data[concat_ranges(self.starts[start], lengths)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[positions] & _BYTE_MASKS[np.minimum(bytes_left, 8)])
                + bytes_left.view(np.uint64) * _HASH_MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def split_words(texts: pa.Array, translation: bytes = CASE_SENSITIVE) -> Words:
    """Split texts on ASCII whitespace, or on any byte that `translation` maps to a space. Texts must not be null."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    offsets, raw = unpack_binary_array(
        pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), space)
    )
    data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
    in_word = data != ord(" ")
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_lowercase_words(texts: pa.Array, digits: bool) -> Words:
    """Split texts into lowercase runs of Unicode letters and, optionally, `digits`. Each Han character is one word."""
    non_ascii_separator = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    spaced_texts = pc.replace_substring_regex(
        texts, rf"(\p{{Han}})|{non_ascii_separator}", r" \1 "
    )
    return split_words(
        pc.utf8_lower(spaced_texts), _LETTERS_AND_DIGITS if digits else _LETTERS
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each position, zero-padding past the end of the input."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    rolling_hashes = hashes
    for offset in range(1, ngram_size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
        )
    return mix64(rolling_hashes)

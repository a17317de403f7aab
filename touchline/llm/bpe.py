"""Byte-level byte pair encoding (BPE) and decoding from a rank file. Neither requires a shuffle.

A regex pre-tokenizes each text into pieces. The distinct pieces of a slice are bucketed by length into padded
matrices of byte ids. At each step, every row merges its leftmost lowest-rank pair and shifts the remaining ids
left. Rows with no merges remaining are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.batches import (
    binary_array,
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
    run_starts,
    share,
    with_computed_columns,
)
from touchline.llm.pieces import PieceCache
from touchline.llm.words import mix64

# Pre-tokenizer for the 50k byte-level vocabularies: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in row length. Longer pieces use a heap to apply the same merge rule.
MAX_MATRIX_WIDTH = 1024

_NO_TOKEN = np.iinfo(np.int32).max
_IDS_PER_SLICE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full text into a `token_ids` column, without special tokens.

    Null or empty text yields no tokens. Rows are encoded independently, so null document ids and duplicate rows
    are preserved.
    """
    encoder = share(docs.sparkSession, Encoder(ranks, pattern))
    return with_computed_columns(
        docs, lambda texts: [encoder.value(texts)], "token_ids array<int>"
    )


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null yields empty bytes; an unknown id raises an error."""
    vocabulary = _tokens_by_rank(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_starts = run_starts(unpack_list_array(batch)[0][1:] // _IDS_PER_SLICE)
            for start, stop in pairwise([*slice_starts, len(batch)]):
                yield _decode_token_ids(batch[start:stop], vocabulary)

    return docs.withColumn("decoded", arrow_udf(decode_batches, "binary")("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in a single Python worker, which uses less memory than one worker per step."""
    encoder = share(docs.sparkSession, Encoder(ranks, pattern))
    vocabulary = _tokens_by_rank(ranks)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.value(texts)
        return [ids, _decode_token_ids(ids, vocabulary)]

    return with_computed_columns(
        docs, round_trip, "token_ids array<int>, decoded binary"
    )


def _tokens_by_rank(ranks: dict[bytes, int]) -> pa.Array:
    rank_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [rank_to_token.get(rank) for rank in range(max(rank_to_token) + 1)],
        pa.large_binary(),
    )


def _decode_token_ids(token_ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    row_offsets, ids = unpack_list_array(token_ids)
    tokens = vocabulary.take(ids)
    if tokens.null_count:
        raise ValueError("A token id is not in the vocabulary")
    byte_offsets, data = unpack_binary_array(tokens)
    return binary_array(byte_offsets[row_offsets], data).cast(pa.binary())


class PairTable:
    """Open-addressing hash table that maps a pair of adjacent token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._mask = (1 << (4 * len(merges)).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_TOKEN, np.int32)
        initial_slots = self._home(np.array([key for key, _ in merges], np.int64))
        for (key, rank), slot in zip(merges, initial_slots.tolist()):
            while self._keys[slot] >= 0:
                slot = (slot + 1) & self._mask
            self._keys[slot], self._ranks[slot] = key, rank

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys.view(np.uint64)).view(np.int64) & self._mask

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_TOKEN` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        unresolved = np.arange(len(keys))
        while len(unresolved):
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys >= 0)
            ]
            slots[unresolved] = (slots[unresolved] + 1) & self._mask
        return self._ranks[slots].reshape(left.shape)


class Encoder:
    """BPE encoder that converts an array of texts to token ids. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self._pairs = PairTable(ranks)
        self._cache = PieceCache(capacity=300_000)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces_per_text = [
            self._splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        offsets, pieces = unpack_list_array(
            pa.array(pieces_per_text, pa.list_(pa.string()))
        )
        return self._cache.token_ids(pieces, offsets, self._packed_ids)

    def _packed_ids(self, pieces: list[str]) -> list[bytes]:
        """Return each piece's token ids, packed as int32. A piece in the vocabulary maps directly to its id."""
        piece_bytes = [piece.encode() for piece in pieces]
        packed = [b""] * len(piece_bytes)
        buckets = defaultdict(list)
        for index, piece in enumerate(piece_bytes):
            if piece in self._ranks:
                packed[index] = array("i", [self._ranks[piece]]).tobytes()
            elif len(piece) > MAX_MATRIX_WIDTH:
                packed[index] = array("i", self._merge_long(piece)).tobytes()
            else:
                buckets[max(8, 1 << (len(piece) - 1).bit_length())].append(index)
        for width, indices in buckets.items():
            for index, ids in zip(
                indices,
                self._merge_matrix([piece_bytes[index] for index in indices], width),
            ):
                packed[index] = ids
        return packed

    def _merge_matrix(self, pieces: list[bytes], width: int) -> np.ndarray:
        # Pad with one column on each side so that every merged token has two neighbours.
        ids = np.full((len(pieces), width + 2), _NO_TOKEN, np.int32)
        byte_mask = np.arange(width) < np.fromiter(map(len, pieces), np.int64)[:, None]
        ids[:, 1:-1][byte_mask] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        pair_ranks = self._pairs.rank(ids[:, :-1], ids[:, 1:])
        result, piece_indices = np.full_like(ids, _NO_TOKEN), np.arange(len(ids))
        while len(ids):
            merge_pos = pair_ranks.argmin(axis=1)
            merged_ids = pair_ranks[np.arange(len(ids)), merge_pos]
            active = merged_ids != _NO_TOKEN
            result[piece_indices[~active], : ids.shape[1]] = ids[~active]
            ids, pair_ranks, piece_indices, merge_pos, merged_ids = (
                arr[active]
                for arr in (ids, pair_ranks, piece_indices, merge_pos, merged_ids)
            )

            before_merge = np.arange(ids.shape[1] - 1) < merge_pos[:, None]
            rows = np.arange(len(ids))
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            pair_ranks = np.where(
                before_merge[:, :-1], pair_ranks[:, :-1], pair_ranks[:, 1:]
            )
            ids[rows, merge_pos] = merged_ids
            pair_ranks[rows, merge_pos - 1] = self._pairs.rank(
                ids[rows, merge_pos - 1], merged_ids
            )
            pair_ranks[rows, merge_pos] = self._pairs.rank(
                merged_ids, ids[rows, merge_pos + 1]
            )
        token_mask = result != _NO_TOKEN
        return binary_array(
            4 * lengths_to_offsets(token_mask.sum(axis=1)), result[token_mask]
        ).to_numpy(zero_copy_only=False)

    def _merge_long(self, piece: bytes) -> list[int]:
        size = len(piece)
        token_ends = array("i", range(1, size + 2))
        prev_starts = array("i", range(-1, size))

        def get_merge_rank(start: int) -> int | None:
            """Return the rank of merging the token at `start` with the next token, or None if there is no merge."""
            if start < 0 or not 0 < token_ends[start] < size:
                return None
            return self._ranks.get(piece[start : token_ends[token_ends[start]]])

        heap = sorted(
            rank * size + start
            for start in range(size)
            if (rank := get_merge_rank(start)) is not None
        )
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if get_merge_rank(start) == rank:
                next_start = token_ends[start]
                token_ends[start], token_ends[next_start] = token_ends[next_start], 0
                prev_starts[token_ends[start]] = start
                for pair_start in (prev_starts[start], start):
                    if (rank := get_merge_rank(pair_start)) is not None:
                        heapq.heappush(heap, rank * size + pair_start)
        return [
            self._ranks[piece[start : token_ends[start]]]
            for start in range(size)
            if token_ends[start]
        ]

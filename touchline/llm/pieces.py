"""Shared tokenizer utilities: vocabulary path resolution and a cache that avoids re-encoding text pieces."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from touchline.llm.batches import unpack_binary_array, list_array


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Caches token ids for the first `capacity` distinct pieces, which tend to include the most frequent ones."""

    def __init__(self, capacity: int = 600_000):
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def token_ids(
        self,
        pieces: pa.Array,
        bounds: np.ndarray,
        encode: Callable[[list[str]], list[bytes]],
    ) -> pa.Array:
        """Return token ids per text. `bounds` delimits each text's pieces; `encode` must pack ids as native int32."""
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        packed_ids = list(map(self._known.get, distinct_pieces))
        miss_indices = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        uncached_pieces = distinct_pieces[miss_indices].tolist()
        new_ids = encode(uncached_pieces)
        for idx, ids in zip(miss_indices, new_ids):
            packed_ids[idx] = ids
        self._known.update(
            islice(zip(uncached_pieces, new_ids), self._capacity - len(self._known))
        )
        offsets, data = unpack_binary_array(
            pa.array(packed_ids, pa.large_binary()).take(dict_array.indices)
        )
        return list_array(offsets[bounds] // 4, data.view(np.int32))

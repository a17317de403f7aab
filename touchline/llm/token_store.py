"""Store a corpus as a single entropy-coded stream of token ids, with parallel reads and writes.

A store is a directory with two Parquet tables. Each row of `frames` holds one `rans` frame of complete documents,
along with their ids and lengths. `parts` holds the stream offset at which each write task's frames start. It is
written last, so an incomplete store cannot be read. Parquet is only a container format: it lets Spark commit and
retry tasks on any file system and split the frames across readers.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, xxhash64
from tokenizers import Tokenizer

from touchline.llm import rans
from touchline.llm.batches import (
    binary_array,
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    share,
    slice_text_batches,
    text_or_empty,
)
from touchline.llm.pieces import PieceCache
from touchline.llm.words import Words, split_words
from touchline.operators.relational import aggregate, create_literal_df

TOKENS_PER_FRAME = 1 << 21

_FRAME_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
_PARTITION_SCHEMA = "part int, part_start bigint"
# Frames are large and already compressed. Small row groups limit memory use in writers and readers.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_LETTER, _PUNCTUATION = 1, 2
_CHAR_CLASSES = dict.fromkeys(string.ascii_letters, _LETTER) | dict.fromkeys(
    '!"#$%&()*,.:;?', _PUNCTUATION
)
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))


class HuggingFaceEncoder:
    """Encodes texts to token ids using a Hugging Face `tokenizers` file, without adding special tokens.

    If the tokenizer discards whitespace, texts are encoded word by word and each distinct word is encoded only
    once. If it is also case-insensitive and splits on punctuation, "Word," is encoded as "word" and ",", which
    reduces the number of distinct pieces. A probe text detects which case applies. Other tokenizers receive
    whole texts.
    """

    _PROBE = " It's  A\nText,\t12 3 . UPPER!! e.g., Mr. Ab$$ É é.\r\n"
    _DIVIDER, _WORDS_PER_CALL = "\x01", 128

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cache = PieceCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._splitter is None:
            return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
        words = self._splitter(texts)
        return self._cache.token_ids(
            words.strings(),
            words.bounds,
            lambda uncached: list(self._packed_ids(uncached)),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splitter(self) -> Callable[[pa.Array], Words] | None:
        """The finest-grained splitter that preserves the token ids of the probe text and all added tokens, if any."""
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{self._PROBE} {added_tokens} {added_tokens.upper()}"
        for splitter in (_split_normalised_words, split_words):
            expected_ids, *piece_ids = self._ids(
                [
                    probe,
                    *map(
                        bytes.decode, splitter(pa.array([probe])).strings().to_pylist()
                    ),
                ]
            )
            if expected_ids == [token for ids in piece_ids for token in ids]:
                return splitter
        return None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _packed_ids(self, words: list[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        Words are joined with a delimiter and encoded together, which is cheaper. If the delimiter's ids also
        occur inside a word, the words of that chunk are encoded separately instead.
        """
        delimiter = array("i", *self._ids([self._DIVIDER])).tobytes()
        for start in range(0, len(words), self._WORDS_PER_CALL):
            chunk = words[start : start + self._WORDS_PER_CALL]
            joined_ids = array(
                "i", *self._ids([f" {self._DIVIDER} ".join(chunk)])
            ).tobytes()
            packed_ids = joined_ids.split(delimiter) if delimiter else []
            if len(packed_ids) != len(chunk) or any(len(ids) % 4 for ids in packed_ids):
                packed_ids = [array("i", ids).tobytes() for ids in self._ids(chunk)]
            yield from packed_ids


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Callable[[pa.Array], pa.Array],
    end_id: int,
    frame_ids: int = TOKENS_PER_FRAME,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new store at `path` in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`. Null ids sort last, ties on id are broken by a hash of the
    text, and duplicate rows are all stored. Other columns are ignored, and an empty input produces an empty store.

    The texts are shuffled once, by range partitioning. Token ids are never shuffled, and each task buffers about
    `frame_ids` of them at a time.
    """
    spark = docs.sparkSession
    shared_encoder = share(spark, encoder)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, buffer = 0, []
        for batch in slice_text_batches(batches, 4 << 20):
            bounds, ids = unpack_list_array(shared_encoder.value(batch["text"]))
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            buffer.append(
                (
                    doc_ids,
                    np.diff(bounds) + 1,
                    np.insert(ids.to_numpy(), bounds[1:], end_id),
                )
            )
            if (n_tokens := sum(len(ids) for *_, ids in buffer)) >= frame_ids:
                yield _build_frame_batch(offset, *zip(*buffer))
                offset, buffer = offset + n_tokens, []
        if buffer:
            yield _build_frame_batch(offset, *zip(*buffer))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_texts.mapInArrow(encode_frames, _FRAME_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/frames")

    # Collects only one row per write task.
    part_sizes = sorted(
        aggregate(_read_frames(spark, path), ["part"], "sum(n_tokens)").collect()
    )
    part_starts = zip(
        (part for part, _ in part_sizes),
        accumulate((size for _, size in part_sizes), initial=0),
    )
    create_literal_df(spark, part_starts, _PARTITION_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int = 1 << 62
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for the documents whose stream offset is in [`start`, `stop`).

    `ids` is packed as little-endian uint32. Only the required blocks are decoded, and the read fails if one of
    them is corrupt.
    """

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame_start, doc_ids, lengths, frame in zip(*batch.columns):
                bounds = lengths_to_offsets(lengths.values.to_numpy())
                doc_starts = frame_start.as_py() + bounds[:-1]
                lo, hi = np.searchsorted(doc_starts, [start, max(start, stop)])
                bounds = bounds[lo : hi + 1]
                ids = binary_array(
                    4 * (bounds - bounds[0]),
                    rans.decode(frame.as_py(), bounds[0], bounds[-1]),
                )
                columns = [
                    doc_ids.values[lo:hi],
                    doc_starts[lo:hi],
                    np.diff(bounds),
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    parts = broadcast(spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts"))
    frames = (
        _read_frames(spark, path)
        .join(parts, "part")
        .withColumn("origin", expr("part_start + offset"))
    )
    frames_in_range = frames.filter(
        f"origin < {stop:d} AND origin + n_tokens > {start:d}"
    )
    return frames_in_range.select("origin", "doc_ids", "lengths", "frame").mapInArrow(
        decode_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _split_normalised_words(texts: pa.Array) -> Words:
    """Split into words, lowercase leading ASCII capitals, and split again where punctuation follows an ASCII letter."""
    words = split_words(texts)
    classes = np.frombuffer(words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    data = words.data.copy()
    # Some combining accents compose only with lowercase letters, so keep capitals followed by a non-ASCII byte.
    data[
        words.starts[
            (classes[words.starts] == _LETTER) & (data[words.starts + 1] < 128)
        ]
    ] |= ord("a") - ord("A")
    splits = (
        np.flatnonzero((classes[:-1] == _LETTER) & (classes[1:] == _PUNCTUATION)) + 1
    )
    insert_idx = np.searchsorted(words.starts, splits)
    bounds = words.bounds + np.searchsorted(insert_idx, words.bounds, "right")
    return Words(
        data,
        np.insert(words.starts, insert_idx, splits),
        np.insert(words.ends, insert_idx - 1, splits),
        bounds,
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _build_frame_batch(
    offset: int, doc_ids: tuple, lengths: tuple, token_ids: tuple
) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays(doc_ids)
    lengths = np.concatenate(lengths)
    token_ids = np.concatenate(token_ids)
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [len(token_ids)],
            "doc_ids": list_array([0, len(doc_ids)], doc_ids),
            "lengths": list_array([0, len(lengths)], lengths),
            "frame": [rans.encode(token_ids)],
        }
    )

"""Utilities for applying vectorized functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so this determines memory use per task.
SLICE_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class _PickleByValue:
    """Wrapper that pickles an object with its class definition, so executors do not need this package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `max_bytes` of `text` each. A single text is never split."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // max_bytes
        )
        for start, stop in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def with_computed_columns(
    docs: DataFrame,
    compute_fn: Callable[..., Sequence],
    schema: str,
    *extra_columns: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to each slice of `text` and `extra_columns`.

    `compute_fn` returns one array per output column. Only its input columns are sent to the Python workers.
    """
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            map(pa.RecordBatch.from_struct_array, batches), max_bytes
        ):
            yield pa.StructArray.from_arrays(compute_fn(*batch.columns), field_names)

    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    compute_udf = arrow_udf(compute_batches, return_type).asNondeterministic()
    temp_column = unique_column_name(docs, "computed")
    computed = docs.withColumn(
        temp_column, compute_udf(struct(text_or_empty().alias("text"), *extra_columns))
    )
    return computed.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the zero-based offsets and flattened values of a list array, treating null lists as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )

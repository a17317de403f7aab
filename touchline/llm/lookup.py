"""Bloom-filtered joins between a corpus and a sparse lookup table that shuffle only candidate matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, xxhash64

from touchline.llm.batches import text_or_empty
from touchline.operators.relational import aggregate

# 64 MB. The false positive rate is under 1% at capacity and 20% at five times capacity.
MAX_FILTER_WORDS = 1 << 23
FILTER_CAPACITY = 30_000_000
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def text_key() -> Column:
    """Return a 64-bit hash of the text. Combined with `doc_id`, it distinguishes rows with null or duplicate ids."""
    return xxhash64(text_or_empty()).alias("text_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text_key, text), replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"), text_key(), text_or_empty().alias("text")
    )


class BroadcastBloomFilter:
    """A broadcast Bloom filter built from a materialized single-column table of 64-bit hashes.

    Its size is capped regardless of the key count. It has no false negatives, so a downstream exact join gives
    the same result at any size, and a saturated filter just prunes fewer rows. Increase `bits_per_key` when far
    more keys are probed than inserted.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 21, max_words: int = MAX_FILTER_WORDS
    ):
        words = np.zeros(
            min(max_words, 1 << (keys.count() * bits_per_key // 64).bit_length()),
            np.int64,
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        word_masks = aggregate(
            keys.toDF("key"), [f"key & {len(words) - 1}"], f"bit_or({mask_expr})"
        ).toArrow()
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the filter."""
        keys = keys.view(np.int64)
        words = self._words.value
        probed_words = words[keys & len(words) - 1]
        all_bits_set = 1
        for offset in _HASH_BIT_OFFSETS:
            all_bits_set = all_bits_set & probed_words >> (keys >> offset & 63)
        return all_bits_set.astype(bool)

    def may_hold(self, key: Column) -> Column:
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.passes(keys.to_numpy()))

        return arrow_udf(might_contain, "boolean")(key)


def join_on_doc_key(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Left or inner join `docs` to a materialized table that is unique on (doc_id, text_key), with null-safe ids.

    Non-key columns of `lookup` replace columns of the same name in `docs`. Documents ruled out by the Bloom
    filter are not shuffled.
    """
    value_cols = [name for name in lookup.columns if name not in ("doc_id", "text_key")]
    key_hash = xxhash64("doc_id", "text_key")
    may_match = BroadcastBloomFilter(lookup.select(key_hash)).may_hold(key_hash)
    keyed_docs = docs.drop(*value_cols).select(
        col("doc_id").cast("long"), text_key(), struct("*").alias("row")
    )
    lookup = lookup.withColumnsRenamed({"doc_id": "fact_id", "text_key": "fact_key"})
    joined = keyed_docs.filter(may_match).join(
        lookup, expr("doc_id <=> fact_id AND text_key = fact_key"), how
    )
    if how == "left":
        joined = joined.unionByName(
            keyed_docs.filter(~may_match), allowMissingColumns=True
        )
    return joined.select("row.*", *value_cols)

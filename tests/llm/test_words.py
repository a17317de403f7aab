"""Tests for word splitting, hashing and the document-key join that avoids shuffling most of the corpus."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows
from touchline.llm.batches import slice_text_batches
from touchline.llm.lookup import (
    BroadcastBloomFilter,
    join_on_doc_key,
    select_keyed_texts,
)
from touchline.llm.words import split_lowercase_words, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x00\x1cé ", max_size=40), max_size=6))
def test_split_words_matches_regex_and_hashes_map_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.strings().to_pylist() == flat_words
    assert words.counts().tolist() == list(map(len, expected))
    assert (
        len(set(flat_words))
        == len(set(words.hashes()))
        == len(set(zip(flat_words, words.hashes())))
    )


def test_split_lowercase_words_ignores_case_and_punctuation_in_any_script():
    texts = pa.array(["«ÉTÉ», l’an 2—漢字!"])
    assert (
        b" ".join(
            split_lowercase_words(texts, digits=True).strings().to_pylist()
        ).decode()
        == "été l an 2 漢 字"
    )
    assert (
        b" ".join(
            split_lowercase_words(texts, digits=False).strings().to_pylist()
        ).decode()
        == "été l an 漢 字"
    )


def test_batch_slices_preserve_rows_and_limit_text_size():
    texts = ["abc", None, "x" * 50, *["abcd"] * 9]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch, batch[:0]], max_bytes=10)
    ]
    assert sum(slices, []) == texts
    assert all(
        len("".join(filter(None, slice_texts[1:]))) <= 10 for slice_texts in slices
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    keys_df = spark.range(5000).selectExpr("xxhash64(id)")
    members = keys_df.toArrow()[0].to_numpy()
    non_members = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    assert BroadcastBloomFilter(keys_df, max_words=4).passes(members).all()
    default_filter = BroadcastBloomFilter(keys_df)
    assert (
        default_filter.passes(members).all()
        and default_filter.passes(non_members).mean() < 0.02
    )


def test_join_on_doc_key_enriches_only_matching_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    lookup_df = (
        select_keyed_texts(docs_df)
        .filter("length(text) % 2 = 0")
        .selectExpr("doc_id", "text_key", "length(text) AS n")
    )
    joined_df = join_on_doc_key(docs_df, lookup_df.distinct())
    expected = [
        (doc_id, text, None if len(text or "") % 2 else len(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(joined_df.select("doc_id", "text", "n"), expected)
    assert_extra_columns_preserved(joined_df, replaced=["n"])

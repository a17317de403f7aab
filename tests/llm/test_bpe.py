"""Test that the vectorized BPE encoder matches tiktoken and that decoding is lossless."""

import random
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import bpe, queries
from touchline.llm.pieces import vocabulary_file

RANKS = bpe.read_ranks(vocabulary_file(queries.BYTE_RANKS))


def tiktoken_ids(texts, ranks=RANKS):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize(
    "vocabulary", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_encoder_matches_tiktoken_across_lengths_and_scripts(vocabulary):
    rng = random.Random(0)
    ranks = bpe.read_ranks(vocabulary_file(vocabulary))
    alphabets = [
        "ab",
        "a",
        "the quick's  \n",
        "=-",
        "0123",
        "漢字かなé🙂 ",
        " \t\n\x1c\x85  x",
    ]
    sizes = [
        *range(20),
        33,
        64,
        65,
        500,
        bpe.MAX_MATRIX_WIDTH,
        bpe.MAX_MATRIX_WIDTH + 1,
        5000,
    ]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    assert bpe.Encoder(ranks)(pa.array(texts)).to_pylist() == tiktoken_ids(texts, ranks)


def test_encoder_matches_tiktoken_for_all_assigned_bmp_characters():
    characters = [
        c
        for c in map(chr, range(0x10000))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    texts = [f"a{c}'s  {c}1" for c in characters]
    assert bpe.Encoder(RANKS)(pa.array(texts)).to_pylist() == tiktoken_ids(texts)


def test_ties_merge_leftmost_and_in_vocabulary_pieces_are_not_split():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    assert bpe.Encoder(ranks)(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [257],
        [120, 121, 122, 122],
    ]


def test_edge_case_rows_round_trip(spark):
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), RANKS),
        RANKS,
    )
    expected_ids = tiktoken_ids([text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, str(tokens), (text or "").encode())
        for (doc_id, text), tokens in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "string(token_ids)", "decoded"), expected
    )
    assert_extra_columns_preserved(result_df, replaced=["token_ids"])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(bpe.decode(bpe.encode(documents(spark, []), RANKS), RANKS)) == []
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    assert_rows(
        bpe.decode(spark.sql("SELECT cast(NULL AS array<int>) AS token_ids"), RANKS),
        [(None, b"")],
    )
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT array(60000) AS token_ids"), RANKS).collect()


def test_round_trip_query_matches_tiktoken_on_sample_data(spark, sample_feeds):
    doc_ids, texts = zip(
        *collect_rows(queries.read_table(spark, sample_feeds).select("doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(doc_ids, texts, tiktoken_ids(texts))
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_feeds), expected)

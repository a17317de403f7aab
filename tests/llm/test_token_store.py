"""Tests that token IDs round-trip losslessly through entropy-coded frames and token stores."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    make_random_text,
)
from tests.support import assert_rows, assert_same_rows, collect_rows
from touchline.llm import bpe, queries, rans
from touchline.llm.pieces import vocabulary_file
from touchline.llm.token_store import HuggingFaceEncoder, read_tokens, write_tokens

WORD_TOKENIZER_PATH = vocabulary_file(queries.WORD_TOKENIZER)
TOKEN_IDS_STRATEGY = st.lists(st.integers(0, 99_999) | st.just(7))
SKEWED_IDS = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 70_000)


def reference_token_ids(texts, tokenizer_path=WORD_TOKENIZER_PATH):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    TOKEN_IDS_STRATEGY,
    st.integers(1, 40),
    st.integers(1, 5),
    st.integers(0, 60),
    st.integers(0, 60),
)
def test_any_frame_range_round_trips(ids, block_size, lanes, start, stop):
    frame = rans.encode(np.array(ids), block_size, lanes)
    assert rans.decode(frame).tolist() == ids
    assert rans.decode(frame, start, stop).tolist() == ids[start:stop]


def test_frame_size_is_near_entropy_bound():
    counts = np.unique(SKEWED_IDS, return_counts=True)[1]
    frame = rans.encode(SKEWED_IDS)
    assert np.array_equal(rans.decode(frame), SKEWED_IDS)
    assert (
        len(frame) - 8 * len(counts)
        < 1.03 * -(counts * np.log2(counts / len(SKEWED_IDS))).sum() / 8
    )


@pytest.mark.parametrize("place", [0, 5, 100, -5000])
def test_detects_corrupt_frame(place):
    # Simulate corruption by flipping one bit.
    frame = bytearray(rans.encode(SKEWED_IDS))
    frame[place] ^= 0x10
    with pytest.raises(rans.CorruptFrameError):
        rans.decode(bytes(frame))


def test_blocks_decode_independently():
    truncated_frame = rans.encode(SKEWED_IDS)[:-4000]
    assert np.array_equal(
        rans.decode(truncated_frame, 50_000, 90_000), SKEWED_IDS[50_000:90_000]
    )
    with pytest.raises(rans.CorruptFrameError):
        rans.decode(truncated_frame)


@pytest.mark.parametrize(
    "file",
    [WORD_TOKENIZER_PATH, vocabulary_file("byte_bpe_50k.json")],
    ids=["drops spaces", "keeps spaces"],
)
def test_encoder_matches_hugging_face_tokenizer(file):
    alphabet = [
        *"aB1 '\t\n\x01\x1c\x85 ́İΣ.é漢",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J\u030c",
        ",",
        "!$",
    ]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(alphabet, size)) for size in rng.integers(0, 30, 800)]
    encoder = HuggingFaceEncoder(file)
    for batch in (texts, [text.replace("\x01", "") for text in texts], [""]):
        assert encoder(pa.array(batch)).to_pylist() == reference_token_ids(batch, file)


def test_store_round_trips_edge_case_rows_in_order(spark, tmp_path, many_partitions):
    rows = [(n, make_random_text(n, 40)) for n in range(200)] + EDGE_CASE_ROWS
    store_path = str(tmp_path / "store")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        write_tokens(
            with_conflicting_columns(documents(spark, rows)),
            store_path,
            HuggingFaceEncoder(WORD_TOKENIZER_PATH),
            end_id=2,
            frame_ids=2000,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (
        spark.read.parquet(f"{store_path}/frames")
        .filter("part > 0 AND offset > 0")
        .count()
    )

    stored_rows = sorted(
        collect_rows(read_tokens(spark, store_path)), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, packed_ids = zip(*stored_rows)
    expected = [
        np.array([*ids, 2], "<u4").tobytes()
        for ids in reference_token_ids([text for _, text in rows])
    ]
    assert_same_rows(
        zip(doc_ids, packed_ids), zip([doc_id for doc_id, _ in rows], expected)
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert_rows(
        read_tokens(spark, store_path, 3000, 9000),
        [row for row in stored_rows if 3000 <= row[1] < 9000],
    )


def test_empty_store_has_no_rows_and_rejects_overwrite(spark, tmp_path):
    store_path = str(tmp_path / "store")
    encoder = bpe.Encoder({bytes([byte]): byte for byte in range(256)})
    write_tokens(documents(spark, []), store_path, encoder, end_id=256)
    assert read_tokens(spark, store_path).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, [(1, "a")]), store_path, encoder, end_id=256)


def test_stored_token_ids_match_reference_on_sample_data(spark, sample_feeds):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                queries.read_table(spark, sample_feeds).select("doc_id", "text")
            )
        )
    )
    token_arrays = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    lengths = list(map(len, token_arrays))
    expected = zip(
        doc_ids, [0, *np.cumsum(lengths)], lengths, map(zlib.crc32, token_arrays)
    )
    assert_rows(queries.stored_token_ids(spark, sample_feeds), expected)

"""Test that decoding the difference of two sketches recovers exactly the added and removed paragraph hashes."""

import pytest
import xxhash
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import fingerprints
from touchline.operators.relational import create_literal_df


def lines(start, stop):
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def digests(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), "big", signed=True)
        for line in paragraphs
    }


def make_versions_df(spark, pairs):
    return create_literal_df(spark, pairs, "old string, new string")


@pytest.mark.parametrize("width", [1, fingerprints.SKETCH_WIDTH])
def test_changes_match_set_differences(spark, width):
    sizes = (0, 1, 9, 70, 400)
    shifts = (0, 1, 5, 40, 300)
    pairs = [
        (lines(0, size), lines(shift, size + 2 * shift))
        for size in sizes
        for shift in shifts
    ]
    pairs += [
        (None, None),
        (None, "a"),
        ("", " \n\n"),
        ("a\r\n\n b\na", "b\na"),
        (lines(0, 20_000), lines(3, 20_000)),
    ]
    pairs += [pairs[7], (lines(0, 5000), "")]
    expected = [
        (
            str(sorted(old - new)),
            str(sorted(new - old)),
            len(old & new) / len(old | new) if old | new else 1.0,
        )
        for old, new in (map(digests, pair) for pair in pairs)
    ]
    changes_df = fingerprints.with_changes(
        with_conflicting_columns(make_versions_df(spark, pairs)), "old", "new", width
    )
    assert_rows(
        changes_df.selectExpr("string(removed)", "string(added)", "likeness"), expected
    )
    assert_extra_columns_preserved(changes_df)


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    pairs = [(lines(0, 3000), lines(5, 3000)), (lines(0, 100), lines(100, 200))]
    assert collect_rows(
        fingerprints.with_changes(make_versions_df(spark, pairs), "old", "new").select(
            "width"
        )
    ) == [(32,), (128,)]


def test_texts_without_line_breaks_can_be_compared_by_sentence(spark):
    versions_df = make_versions_df(
        spark,
        [
            ("One. Is 2.5 two? Three!", "One.\nIs 2.5 two? Four!"),
            ("一。二。", "一。"),
            (None, ""),
        ],
    )
    changes_df = fingerprints.with_changes(
        versions_df, "old", "new", separator=fingerprints.SENTENCE_SEPARATOR
    )
    expected = [
        ([*digests("Three!")], [*digests("Four!")], 0.5),
        ([*digests("二。")], [], 0.5),
        ([], [], 1.0),
    ]
    assert collect_rows(changes_df.select("removed", "added", "likeness")) == expected


def test_small_diff_is_recoverable_from_stored_fingerprints(spark):
    docs = documents(
        spark, [(1, lines(0, 900)), (2, lines(2, 900)), (3, lines(500, 900))]
    )
    fingerprint_by_id = dict(
        collect_rows(
            fingerprints.with_fingerprint(docs).select("doc_id", "fingerprint")
        )
    )
    diff_expr = fingerprints.difference(
        *map(fingerprints.read_fingerprint, ("old", "new"))
    )
    versions_df = make_versions_df(
        spark,
        [
            (fingerprint_by_id[1], fingerprint_by_id[2]),
            (fingerprint_by_id[1], fingerprint_by_id[3]),
        ],
    )
    (small_diff,), (large_diff,) = collect_rows(
        versions_df.select(expr(diff_expr).alias("peeled"))
    )
    assert small_diff == {
        "removed": sorted(digests(lines(0, 2))),
        "added": [],
        "complete": True,
    }
    assert not large_diff["complete"]
    assert max(map(len, fingerprint_by_id.values())) < 4000


def test_edge_case_fingerprints_match_iff_paragraph_sets_match(spark):
    fingerprinted_df = fingerprints.with_fingerprint(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    rows = collect_rows(fingerprinted_df.select("text", "fingerprint"))
    pairs = [(frozenset(digests(text)), fingerprint) for text, fingerprint in rows]
    assert len(pairs) == len(EDGE_CASE_ROWS) and (frozenset(), "") in pairs
    assert len(set(pairs)) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert_extra_columns_preserved(fingerprinted_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            fingerprints.with_changes(
                fingerprints.with_fingerprint(documents(spark, [])), "text", "text"
            )
        )
        == []
    )

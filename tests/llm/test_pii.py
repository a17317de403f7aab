"""Tests for PII detection, scoring and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import pii, queries


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, digits: True),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
]


def plain_spans(text):
    """Return the sorted (start, rule, end) spans matched by the unoptimised reference patterns."""
    return sorted(
        (match.start(), rule, match.end())
        for rule, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


def scan(*texts):
    return pii.scan(pa.array(texts), pii.RECOGNIZERS, pii.MIN_SCORE)


def test_unambiguous_pii_kinds_match_reference_patterns_in_any_context():
    rng = random.Random(0)
    fragments = [*"a_@..-+( )é🙂012", "255", "256", "1.2.", "0001", "x@y.z"]
    fragments += ["4111 1111 ", "1111 1111", "+49 30 ", " version "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    actual = [
        [(span.start, span.rule, span.end) for span in spans if span.rule < 4]
        for spans in scan(*texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {rule for spans in actual for _, rule, _ in spans} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("pay GB82WEST12345698765432", [("iban", "GB82WEST12345698765432")]),
        ("pay GB83WEST12345698765432", []),
        ("pay BE68 5390 0754 7034 250 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("pay BE69 5390 0754 7034 250 EUR", []),
        (
            "AT61 1904 3002 3457 3201 BE68 5390 0754 7035",
            [("iban", "AT61 1904 3002 3457 3201")],
        ),
        (
            "MT84 MALT 0110 0001 2345 MTLC AST0 01S.",
            [("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S")],
        ),
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112", []),
        ("4111 1111 1111 1111 12/29", [("card", "4111 1111 1111 1111")]),
        ("order 4111 1111 1111 1111 12/29", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN: 666-45-6789", []),
        ("part 123-45-6789", []),
        ("routing 123456780", [("routing", "123456780")]),
        ("routing 123456781 or", []),
        ("call (212) 555-0147", [("phone", "(212) 555-0147")]),
        ("call +1 (212) 555-0147", [("phone", "+1 (212) 555-0147")]),
        ("from 2001:db8::8a2e:370 at 12:30:45", [("ipv6", "2001:db8::8a2e:370")]),
        (
            'api_key = "0123456789abcdef0123abcd"',
            [("secret", "0123456789abcdef0123abcd")],
        ),
        ('digest = "0123456789abcdef0123abcd"', []),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in scan(text)[0]
    ] == expected


def test_context_adjusts_confidence_score():
    boosted, baseline, penalised = (
        spans[0].score
        for spans in scan("server 10.0.0.1", "10.0.0.1", "version 10.0.0.1")
    )
    assert boosted > baseline > penalised >= pii.MIN_SCORE


def test_scans_long_repetitive_inputs_in_linear_time():
    prefixes = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "0" * 9000 + "1.2.3.4",
        "+1" + "-" * 300_000,
        "a:" * 200_000,
    ]
    assert [
        len(spans)
        for spans in scan(*(f"{prefix} x a@b.c 1.2.3.4" for prefix in prefixes))
    ] == [2, 2, 2, 3, 2, 2]


def test_redacts_only_pii_and_preserves_edge_case_rows(spark):
    pii_row = (1, "🙂 mail a@10.0.0.1.example, or +1 212 555 0147.")
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, pii_row, pii_row])
    )
    assert_rows(
        pii.redact(docs_df).select("doc_id", "text"),
        EDGE_CASE_ROWS + [(1, "🙂 mail <EMAIL>, or <PHONE>.")] * 2,
    )
    spans_df = (
        pii.find_spans(docs_df)
        .selectExpr("doc_id", "inline(pii)")
        .select("doc_id", "kind", "start", "end")
    )
    assert_rows(
        spans_df, [(1, "email", 7, 25), (1, "ip", 9, 17), (1, "phone", 30, 45)] * 2
    )
    assert_extra_columns_preserved(pii.redact(pii.find_spans(docs_df)))


def test_handles_empty_input(spark):
    assert collect_rows(pii.redact(pii.find_spans(documents(spark, [])))) == []


def test_personal_data_spans_match_reference_on_sample_data(spark, sample_feeds):
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, sample_feeds).select("doc_id", "text")
    ):
        spans = plain_spans(text)
        serialised_spans = ",".join(
            f"{queries.BASE_KINDS[rule]}:{start}:{end}" for start, rule, end in spans
        )
        counts = [sum(span[1] == rule for span in spans) for rule in range(4)]
        expected.append(
            (doc_id, *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    assert_rows(
        queries.personal_data_spans(spark, sample_feeds).drop("spans"), expected
    )

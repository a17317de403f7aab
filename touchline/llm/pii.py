"""Finding and redacting personal data. Both are plain maps without a shuffle.

A regular expression proposes spans, a checksum or range test confirms them, and words nearby move the score
up or down. Emails, IPv4 addresses, card numbers and international phone numbers score high enough to be
reported in any context. Ambiguous shapes, such as nine digits, are reported only beside a telling word.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from touchline.llm.batches import unique_column_name, with_computed_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit dummy invoice isbn order sample serial sku version".split()
)

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_CONTEXT_WORD = regex.compile(r"\p{L}+")


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card_number(text: str) -> bool:
    """Return whether `text` has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether `text` has 15 to 34 non-space characters and passes the mod-97 check."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(text), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return bool(_extract_digits(text))


def is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 2 <= len(_extract_digits(text)) < len(text)


def _grouped_iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs of exactly `length` characters, written in groups of four."""
    groups, remainder = divmod(length - 4, 4)
    last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
    return rf"\b(?:{'|'.join(countries.split())})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{groups}}}{last_group}\b"


@dataclass(frozen=True)
class Recognizer:
    """One shape of personal data.

    Only texts in which the simpler expression `trigger` occurs are searched for `pattern`. A match that
    `confirm` accepts gets `score`, and more near one of the `context` words.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str


_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
_ACCOUNT_WORDS = "account bank compte cuenta iban konto"
_HOST_WORDS = "address client host ip login server"

# (*SKIP) stops a failed match from restarting inside the same run of characters, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact correo courriel email mail",
    ),
    Recognizer(
        "ip",
        r"\d\.\d+\.\d",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        is_ipv4,
        0.75,
        _HOST_WORDS,
    ),
    Recognizer(
        "card",
        r"\d([ -]?\d){13}",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+\d",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        0.75,
        _PHONE_WORDS,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "card",
        r"\d([ -]?\d){16}",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        is_card_number,
        0.55,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?<![\w+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        is_phone_number,
        0.4,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{0,3}[0-9])\b",
        is_iban,
        0.85,
        _ACCOUNT_WORDS,
    ),
    # An IBAN that ends in a letter, or is followed by an amount or year, needs its country's length to delimit it.
    Recognizer(
        "iban",
        r"[A-Z]{2}\d\d ",
        "|".join(starmap(_grouped_iban_pattern, IBAN_COUNTRIES_BY_LENGTH.items())),
        is_iban,
        0.85,
        _ACCOUNT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\d-\d\d-\d",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "routing",
        r"\b\d{9}\b",
        r"\b[0-9]{9}\b",
        is_routing_number,
        0.2,
        "aba bank routing wire",
    ),
    Recognizer(
        "secret",
        r"""[:=] ?["']?[\w+/-]{20}""",
        r"""[:=] ?["']?\K[A-Za-z0-9_+/-]{20,}+""",
        looks_random,
        0.3,
        "apikey credential key passwd password secret token",
    ),
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    rule: int


def find_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column with the (kind, start, end, score, rule) of each span detected in the full text.

    `rule` is the recognizer's index. Spans are sorted by start, then rule, and may overlap; a span contained
    in one of the same kind from an earlier rule is dropped. Null or empty texts have no spans. Rows are
    processed independently, so null ids and duplicate rows are preserved.
    """
    fields = zip(
        Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int32())
    )
    spans_type = pa.list_(pa.struct(list(fields)))
    return with_computed_columns(
        docs,
        lambda texts: [pa.array(scan(texts, recognizers, min_score), spans_type)],
        "pii array<struct<kind string, start bigint, end bigint, score double, rule int>>",
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged under the first span's placeholder. Null texts, texts without PII and all other
    columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        scanned = zip(texts, scan(texts, recognizers, min_score))
        return [
            pa.array(
                [
                    _mask_spans(text.as_py(), spans) if spans else None
                    for text, spans in scanned
                ],
                pa.string(),
            )
        ]

    redacted_col = unique_column_name(docs, "redacted")
    redacted_docs = with_computed_columns(docs, redact_batch, f"{redacted_col} string")
    return redacted_docs.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def scan(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    """Return the PII spans detected in each text."""
    spans_by_text = [[] for _ in range(len(texts))]
    candidate_indices = _find_matching_indices(
        texts, "|".join(recognizer.trigger for recognizer in recognizers)
    )
    texts = texts.take(pa.array(candidate_indices, pa.int64()))
    for rule, recognizer in enumerate(recognizers):
        pattern = regex.compile(recognizer.pattern)
        for idx in _find_matching_indices(texts, recognizer.trigger):
            text, spans = texts[idx].as_py(), spans_by_text[candidate_indices[idx]]
            covered = {
                pos
                for span in spans
                if span.kind == recognizer.kind
                for pos in range(span.start, span.end)
            }
            for match in pattern.finditer(text):
                if recognizer.confirm(match[0]) and not covered.issuperset(
                    range(*match.span())
                ):
                    score = _score(recognizer, text, *match.span())
                    if score >= min_score:
                        spans.append(Span(recognizer.kind, *match.span(), score, rule))
    return [
        sorted(spans, key=lambda span: (span.start, span.rule))
        for spans in spans_by_text
    ]


def _find_matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_CONTEXT_WORD.findall(context.lower()))
    boosted = not words.isdisjoint(recognizer.context.split())
    penalized = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(min(1.0, recognizer.score + SUPPORT * boosted - DOUBT * penalized), 2)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]

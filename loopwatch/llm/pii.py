"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from loopwatch.llm.batches import annotate, sanitized_text
from loopwatch.llm.deobfuscation import NormalizedText

PII_TYPES = ("email", "ip", "card", "phone")

# All patterns run in linear time. The email pattern consumes a local part with no domain to avoid rescanning it.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_REQUIRED_SUBSTRINGS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_NOT_DIGITS = re.compile(r"[^0-9]+")
# Fallback patterns that isolate one identifier when a match spans adjacent numbers.
_EMBEDDED_PATTERNS = {
    "card": re.compile(r"(?<![0-9])[0-9]{14,19}(?![0-9])"),
    "phone": re.compile(r"\+(?:[ ().-]{0,3}[0-9]){10,15}?(?=\.? )"),
}
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, plain: boolean>>"


class PiiSpan(NamedTuple):
    kind: str
    start: int
    end: int
    plain: bool


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``: each identifier's ``kind``, and its ``start`` and ``end`` in code points of the original text.

    Spans are sorted by start, then in `PII_TYPES` order, and may overlap. ``plain`` spans are leftmost pattern matches
    that pass validation: octets up to 255 for IPs, 14 to 19 digits with a Luhn check digit for cards, and 10 to 15
    digits after a plus for phones. Other spans are either adjacent to another number or detected after normalizing
    homoglyphs, spelled-out digits and obfuscated at signs and dots. Null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> dict:
        return {"spans": [find_pii_spans(text) for text in texts.to_pylist()]}

    return annotate(
        docs, sanitized_text(), lambda: detect_batch, f"spans {_SPANS_TYPE}"
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder for its type, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's type. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> dict:
        return {"text": [text and _redact_text(text) for text in texts.to_pylist()]}

    return annotate(docs, make_valid_utf8("text"), lambda: redact_batch, "text string")


def find_pii_spans(text: str) -> list[PiiSpan]:
    """Return the sorted PII spans in a single text."""
    matches = list(_iter_candidate_matches(text))
    plain_spans = {
        (kind, *match.span())
        for kind, match in matches
        if _is_valid_identifier(kind, match[0])
    }
    normalized = NormalizedText(text)
    if normalized.text != text:
        matches = _iter_candidate_matches(normalized.text)
    extracted_spans = {
        (kind, *normalized.source_span(*span))
        for kind, match in matches
        for span in _extract_valid_identifiers(kind, match)
    }
    spans = [
        PiiSpan(*span, plain=span in plain_spans)
        for span in plain_spans | extracted_spans
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _iter_candidate_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pattern in _PATTERNS.items():
        if _REQUIRED_SUBSTRINGS[kind] in text and (has_digit or kind == "email"):
            yield from (
                (kind, match)
                for match in pattern.finditer(text)
                if _REQUIRED_SUBSTRINGS[kind] in match[0]
            )


def _extract_valid_identifiers(kind: str, match: re.Match) -> list[tuple[int, int]]:
    """Return the match's span if it is valid, otherwise the spans of any valid identifiers embedded in it."""
    if _is_valid_identifier(kind, match[0]):
        return [match.span()]
    submatches = (
        _EMBEDDED_PATTERNS[kind].finditer(match.string, *match.span())
        if kind in _EMBEDDED_PATTERNS
        else ()
    )
    return [
        submatch.span()
        for submatch in submatches
        if _is_valid_identifier(kind, submatch[0])
    ]


def _is_valid_identifier(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in candidate.split(".")
        )
    digits = _NOT_DIGITS.sub("", candidate)
    return (
        10 <= len(digits) <= 15
        if kind == "phone"
        else 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _redact_text(text: str) -> str:
    parts, last_end = [], 0
    for span in find_pii_spans(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]

"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loopwatch.llm import pii
from loopwatch.llm.deobfuscation import NormalizedText
from tests.llm.corpora import EDGE_CASE_ROWS, column, create_docs_from_texts

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a é @ . - _ + ( ) 0 1 25 256 007 a.b x@y.z 1.2.3 4111111111111111 +15550100123 ＠ ﬁ [at] (dot)".split(),
    *(" ", " ", "\n", "\u200b", " at ", " dot ", "one ", "two ", "plus ", "İ"),
]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_patterns(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    expected = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    spans = pii.find_pii_spans(text)
    assert [span[:3] for span in spans if span.plain] == sorted(
        expected, key=lambda span: span[1]
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, "#"]), max_size=25).map("".join))
def test_unchanged_characters_map_to_source_offsets(text):
    normalized = NormalizedText(text)
    source_spans = [
        normalized.source_span(*match.span())
        for match in re.finditer("#", normalized.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("#", text)]


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jane.doe [at] example [dot] org"),
        ("email", "jane(AT)mail(DOT)example(dot)org"),
        ("email", "jane dot doe at example dot org"),
        ("email", "jane @ example.org"),
        ("email", "jаnе＠ехаmple．org"),
        ("email", "ja\u200bne@oﬃce.exa\u00admple"),
        ("email", "juan arroba example punto org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("phone", "plus one five five five zero one zero zero one two three"),
        ("phone", "+49 (drei null) fünf fünf fünf 0100"),
        ("phone", "+١ ٥٥٥ ٠١٠–٠١٢٣"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguised):
    text = f"😀 İﬁ\u200b write {disguised}, soon"
    actual = [
        (span.kind, text[span.start : span.end])
        for span in pii.find_pii_spans(text)
        if not span.plain
    ]
    assert actual == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon. We met at home. Then one or two came.",
        "Version 1.2.3, chapter one two three, the dot com years, 999.1.1.1",
        "Привет, как дела? Ορίστε. 4111 1111 1111 1112",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert pii.find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "a@", "+1", "a at ", "one ", "1.", "(", "а"]
)
def test_adversarial_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    pii.find_pii_spans("@ + " + unit * 100_000)
    assert time.process_time() - start_time < 10


def test_redacts_overlapping_and_adjacent_pii(spark):
    texts = [
        "Mail a@192.0.2.1.example or b at c dot org.",
        "+1 (555) 010-0123 192.0.2.100",
        "5 4111111111111111 77777",
    ]
    redacted = column(pii.redact_pii(create_docs_from_texts(spark, texts)), "text")
    assert redacted == ["Mail <EMAIL> or <EMAIL>.", "<PHONE> <IP>", "5 <CARD> 77777"]


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, no_docs):
    assert [row.spans for row in pii.detect_pii(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert Counter(row[:2] for row in pii.redact_pii(odd_docs).collect()) == Counter(
        EDGE_CASE_ROWS
    )
    assert pii.detect_pii(no_docs).collect() == []

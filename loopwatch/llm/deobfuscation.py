"""Normalize obfuscated identifiers while tracking character offsets in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and dots, keyed by the ASCII character they resemble.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "w": "ԝ",
    "x": "х",
    "y": "у",
    "-": "‐‑‒–—−",
    ".": "。｡",
}
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto)"

_HOMOGLYPH_TO_ASCII = {
    glyph: char for char, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_NAME_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7f\xc0-ɏ]")
_DIGIT_NAME = "|".join(_NAME_TO_DIGIT)
_NUMBER_PART = re.compile(rf"\b(?:(?a:{_DIGIT_NAME})|[0-9]+)\b")
_NUMBER_SEPARATOR = re.compile(rf"[ -]| ?[.()] ?| {_DOT} | ?[\[({{]{_DOT}[\])}}] ?")
_SPOKEN_PLUS = re.compile(r"\bplus $")
_BRACKETED = re.compile(rf"[\[({{<] ?(?:(?P<at>{_AT}|@)|{_DOT}|\.) ?[\])}}>] ?")
_SPOKEN_DOT = re.compile(rf" (?<=[a-z0-9] ){_DOT} (?=[a-z0-9])")
_SPOKEN_AT = re.compile(
    rf" (?<=[a-z0-9] )(?:@ (?=[a-z0-9-]{{1,63}}\.[a-z])"
    rf"|(?:{_AT}|@) (?=[a-z0-9.-]{{1,253}}(?: {_DOT} | ?[\[({{<] ?(?:{_DOT}|\.) ?[\])}}>] ?)[a-z]))"
)


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


# Yields the edits for a text from left to right. Text outside the edits is copied unchanged.
Transducer = Callable[[str], Iterator[Edit]]


def fold_glyphs(text: str) -> Iterator[Edit]:
    """Fold homoglyphs, full-width and styled characters and decimal digits to ASCII, and drop invisible characters."""
    for match in () if text.isascii() else _NON_LATIN_CHAR.finditer(text):
        glyph = match[0]
        if unicodedata.category(glyph) == "Cf":
            yield Edit(*match.span(), "")
        elif glyph.isdecimal():
            yield Edit(*match.span(), str(unicodedata.decimal(glyph)))
        elif (
            folded := _HOMOGLYPH_TO_ASCII.get(glyph)
            or unicodedata.normalize("NFKC", glyph)
        ).isascii():
            yield Edit(*match.span(), folded)


def write_digits(text: str) -> Iterator[Edit]:
    """Replace spelled-out digits with numerals in runs of at least four digits or numbers.

    Adjacent spelled-out digits are joined, and a leading "plus" becomes "+". Prose like "one or two" is unchanged.
    """
    text = _lower_preserving_length(text)
    for run in _find_number_runs(text):
        start = run[0].start()
        if plus_match := _SPOKEN_PLUS.search(text, max(0, start - len("plus ")), start):
            yield Edit(*plus_match.span(), "+")
        for previous, match in zip([None, *run], run):
            if match[0] in _NAME_TO_DIGIT:
                if (
                    previous
                    and previous[0] in _NAME_TO_DIGIT
                    and text[previous.end() : match.start()] in (" ", "-")
                ):
                    yield Edit(previous.end(), match.start(), "")
                yield Edit(*match.span(), _NAME_TO_DIGIT[match[0]])


def write_at(text: str) -> Iterator[Edit]:
    """Replace " at " with "@". Since it is a common word, it only matches before a domain with an obfuscated dot."""
    return (
        Edit(*match.span(), "@")
        for match in _SPOKEN_AT.finditer(_lower_preserving_length(text))
    )


def write_dot(text: str) -> Iterator[Edit]:
    """Replace " dot " between two words with a period."""
    return (
        Edit(*match.span(), ".")
        for match in _SPOKEN_DOT.finditer(_lower_preserving_length(text))
    )


def open_brackets(text: str) -> Iterator[Edit]:
    """Replace "[at]", "(dot)", "[.]" and similar forms with their symbols, removing the surrounding spaces."""
    end = 0
    for match in _BRACKETED.finditer(_lower_preserving_length(text)):
        has_leading_space = match.start() > end and text[match.start() - 1] == " "
        yield Edit(
            match.start() - has_leading_space,
            end := match.end(),
            "@" if match["at"] else ".",
        )


CASCADE = (fold_glyphs, write_digits, write_at, write_dot, open_brackets)


class NormalizedText:
    """The ``text`` produced by applying transducers in sequence, with an offset mapping back to the source."""

    def __init__(self, source: str, cascade: Sequence[Transducer] = CASCADE):
        self.text = source
        self._alignments: list[_Alignment] = []
        for transducer in cascade:
            if edits := list(transducer(self.text)):
                self._alignments.append(_Alignment(self.text, edits))
                self.text = self._alignments[-1].output

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``."""
        for alignment in reversed(self._alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end


class _Alignment:
    """The output of one transducer and the output offset of each edit."""

    def __init__(self, text: str, edits: list[Edit]):
        self._edits, self._starts = edits, []
        parts, cursor, length_delta = [], 0, 0
        for start, end, replacement in edits:
            self._starts.append(start + length_delta)
            parts += [text[cursor:start], replacement]
            cursor = end
            length_delta = length_delta + len(replacement) - (end - start)
        self.output = "".join(parts) + text[cursor:]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at `position`."""
        index = bisect_right(self._starts, position) - 1
        if index < 0:
            return position, position + 1
        start, end, replacement = self._edits[index]
        offset_after_edit = position - self._starts[index] - len(replacement)
        return (
            (start, end)
            if offset_after_edit < 0
            else (end + offset_after_edit, end + offset_after_edit + 1)
        )


def _lower_preserving_length(text: str) -> str:
    """Lowercase `text` without changing its length. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "I").lower()


def _find_number_runs(text: str, min_length: int = 4) -> Iterator[list[re.Match]]:
    run: list[re.Match] = []
    for match in _NUMBER_PART.finditer(text):
        if run and not _NUMBER_SEPARATOR.fullmatch(text, run[-1].end(), match.start()):
            if len(run) >= min_length:
                yield run
            run = []
        run.append(match)
    if len(run) >= min_length:
        yield run

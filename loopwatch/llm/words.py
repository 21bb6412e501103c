"""Tokenization of text batches into dictionary-encoded words."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from loopwatch.llm.batches import (
    lengths_to_offsets,
    binary_array_from_buffers,
    to_utf8_buffers,
)

_BLANK, _LETTER, _MARK = 0, 1, 2
_BYTES = [bytes([byte]) for byte in range(256)]
_WHITESPACE = b"".join(byte for byte in _BYTES if byte.isspace())
_LOWER_CASE = b"".join(_BYTES).lower()
_WORD_BYTE_CLASSES = bytes(_BLANK if byte.isspace() else _LETTER for byte in _BYTES)
_PUNCTUATION_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte.isspace()
        else _LETTER if byte.isalnum() or not byte.isascii() else _MARK
    )
    for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch, where text ``i`` consists of ``vocabulary[codes[borders[i]:borders[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, marks_apart: bool = False
    ) -> "Words":
        """Tokenize `texts` on ASCII whitespace.

        `lower` lowercases A to Z; `marks_apart` makes each run of ASCII punctuation a separate token.
        """
        data, text_offsets = to_utf8_buffers(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(
                _PUNCTUATION_BYTE_CLASSES if marks_apart else _WORD_BYTE_CLASSES
            ),
            np.uint8,
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        is_word = byte_classes[run_offsets[:-1]] != _BLANK
        word_bytes = data.tobytes().translate(
            _LOWER_CASE if lower else None, _WHITESPACE
        )
        words = binary_array_from_buffers(
            np.frombuffer(word_bytes, np.uint8),
            lengths_to_offsets(np.diff(run_offsets)[is_word]),
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(run_offsets[:-1][is_word], text_offsets),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.borders) - 1, dtype=np.int32), np.diff(self.borders)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The XXH64 hash of each vocabulary word. A word's hash is stable across batches."""
        return np.fromiter(
            map(xxhash.xxh64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer per word, within each text."""
        return np.diff(lengths_to_offsets(values)[self.borders])


def run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. A change in any key starts a new run."""
    is_run_start = np.ones(len(sorted_keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [key[1:] != key[:-1] for key in sorted_keys]
    )
    return np.flatnonzero(is_run_start)

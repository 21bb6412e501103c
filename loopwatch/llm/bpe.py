"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to bytes."""

import base64
import json
import os
import re
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from loopwatch.llm.batches import (
    Annotator,
    annotate,
    lengths_to_offsets,
    binary_array_from_buffers,
    offsets,
    take_segments,
    to_utf8_buffers,
    sanitized_text,
)

# Pre-tokenization pattern used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNKS_PER_CALL = 2_000
_TOKENS_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point after U+00FF."""
    code_points = count(256)
    return "".join(
        char if char.isprintable() and char != " " else chr(next(code_points))
        for char in map(chr, range(256))
    )


_BYTE_TO_CHAR = dict(enumerate(_build_byte_alphabet()))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in _BYTE_TO_CHAR.items()}


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer definition that pre-tokenizes with `SPLIT_PATTERN`.

    It is serialized with the job, so executors don't need the vocabulary file.
    """

    definition: str

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a Hugging Face tokenizers file. As in that library, special tokens in the text are encoded as such."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        transforms = [
            pre_tokenizer.get("add_prefix_space"),
            config["normalizer"],
            config["truncation"],
            config["padding"],
        ]
        if (
            not is_byte_level
            or any(transforms)
            or any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that keeps its input unchanged"
            )
        return cls(definition)

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken file, which has a base64 token and its rank on each line.

        tiktoken first merges the adjacent pair whose concatenation has the lowest rank. The merge list is therefore
        every split of a token into two other tokens, ordered by the merged token's rank.
        """
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHAR): int(rank)
            for token, rank in lines
        }
        pairs = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in pairs if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])
        return cls(tokenizer.to_str())


class Codec:
    """Per-task encoder and decoder for a vocabulary. Optionally caches tokenized chunks, trading memory for speed."""

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = 0):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        base_vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        bytes_by_id = {
            token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in base_vocab.items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._special = [
            re.compile(re.escape(bytes_by_id[token_id])) for token_id in added_tokens
        ]
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.fromiter(map(len, tokens), np.int32)
        self._borders = lengths_to_offsets(self._lengths)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = np.empty(0, np.int32)
        self._known_borders = np.zeros(1, np.int64)
        self._remembered_bytes = cache_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text.

        Texts are split at positions no token can span, and each distinct chunk is tokenized only once. The first
        `cache_bytes` of distinct chunks, which tend to include the most frequent ones, are cached for later calls.
        """
        data, text_offsets = to_utf8_buffers(texts)
        chunk_offsets = _find_safe_split_points(data, text_offsets, self._special)
        n_cached = len(self._known)
        chunks = pa.concat_arrays(
            [self._known, binary_array_from_buffers(data, chunk_offsets)]
        ).dictionary_encode()
        new_ids, new_offsets = self._encode_each(chunks.dictionary.slice(n_cached))
        ids = np.concatenate([self._known_ids, new_ids])
        id_offsets = np.concatenate(
            [self._known_borders, new_offsets[1:] + len(self._known_ids)]
        )
        n_to_cache = (
            np.searchsorted(offsets(chunks.dictionary), self._remembered_bytes, "right")
            - 1
        )
        self._known, self._known_borders = (
            chunks.dictionary.slice(0, n_to_cache),
            id_offsets[: n_to_cache + 1],
        )
        self._known_ids = ids[: id_offsets[n_to_cache]]
        ids, id_offsets = take_segments(
            ids, id_offsets, chunks.indices.to_numpy()[n_cached:]
        )
        return ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def character_spans(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token from `encode` within its text.

        A character split across several tokens is included in the span of each.
        """
        data, text_offsets = to_utf8_buffers(texts)
        cum_chars = np.concatenate(
            [np.zeros(1, np.int32), np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)]
        )
        token_offsets = lengths_to_offsets(self._lengths[ids])
        text_starts = np.repeat(cum_chars[text_offsets[:-1]], np.diff(id_offsets))
        return (
            cum_chars[token_offsets[:-1] + 1] - 1 - text_starts,
            cum_chars[token_offsets[1:]] - text_starts,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        id_offsets = offsets(ids)
        if len(
            unknown_ids := flat_ids[(flat_ids < 0) | (flat_ids >= len(self._lengths))]
        ):
            raise ValueError(f"the vocabulary has no id {unknown_ids[0]}")
        data, token_offsets = take_segments(self._bytes, self._borders, flat_ids)
        return binary_array_from_buffers(
            data, token_offsets[id_offsets - id_offsets[0]]
        )

    def _encode_each(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = chunks.cast(pa.large_string())
        batches = (
            texts.slice(start, _CHUNKS_PER_CALL).to_pylist()
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        encode_batch = self._tokenizer.encode_batch_fast
        encoded = (
            encode_batch([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(
            lengths_to_offsets(self._lengths[ids]), to_utf8_buffers(chunks)[1]
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the text, adding token ``ids`` and their code point offsets, ``starts`` and ``ends``.

    No special tokens are added, so a null or empty text has no ids. A character split across several tokens is
    included in the span of each.
    """
    return annotate(
        docs,
        sanitized_text(),
        lambda: partial(_encode_token_columns, Codec(vocabulary)),
        _TOKENS_SCHEMA,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column, adding ``decoded_bytes`` and ``decoded``.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids
    start or end mid-character, as in a truncated sequence, the bytes stay exact and the text has U+FFFD at that
    position. A null list is treated as empty; an out-of-vocabulary id raises an error.
    """

    def make_annotator() -> Annotator:
        codec = Codec(vocabulary)
        return lambda ids: {"decoded_bytes": codec.decode(ids)}

    ids = coalesce(col("ids"), array().cast("array<int>"))
    return _with_decoded_text(
        annotate(
            encoded_df, ids, make_annotator, "decoded_bytes binary", slice_size=500_000
        )
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode` then `decode`, to verify that a vocabulary round-trips a corpus losslessly.

    Both steps share one Python worker and one tokenizer per task, which avoids sending the ids back to Python.
    """

    def round_trip(codec: Codec, texts: pa.Array) -> dict:
        token_columns = _encode_token_columns(codec, texts)
        return token_columns | {"decoded_bytes": codec.decode(token_columns["ids"])}

    schema = f"{_TOKENS_SCHEMA}, decoded_bytes binary"
    return _with_decoded_text(
        annotate(
            docs,
            sanitized_text(),
            lambda: partial(round_trip, Codec(vocabulary)),
            schema,
        )
    )


def _encode_token_columns(codec: Codec, texts: pa.Array) -> dict[str, pa.Array]:
    ids, id_offsets = codec.encode(texts)
    columns = zip(
        ("ids", "starts", "ends"), (ids, *codec.character_spans(texts, ids, id_offsets))
    )
    return {
        name: pa.ListArray.from_arrays(id_offsets.astype(np.int32), values)
        for name, values in columns
    }


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _find_safe_split_points(
    data: np.ndarray, text_offsets: np.ndarray, special_patterns: list[re.Pattern]
) -> np.ndarray:
    """Return byte offsets outside special tokens where a `SPLIT_PATTERN` match is guaranteed to end.

    A match ends where ASCII whitespace follows non-whitespace, and where an ASCII letter is followed by an ASCII
    non-letter. Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    """
    is_space = (data == 32) | (data - 9 < 5)
    is_letter = (data | 32) - 97 < 26
    maybe_space = data <= 32
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= data[:-2] - 0xE1 < 3
    can_split = np.ones(len(data) + 1, bool)
    can_split[1:-1] = ~maybe_space[:-1] & is_space[1:] | is_letter[:-1] & ~is_letter[
        1:
    ] & (data[1:] < 128)
    for match in chain.from_iterable(
        pattern.finditer(data) for pattern in special_patterns
    ):
        can_split[match.start() + 1 : match.end()] = False
    can_split[text_offsets] = True
    return np.flatnonzero(can_split)

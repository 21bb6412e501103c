"""Compression-based language identification: pick the language whose dictionary compresses a text best."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from loopwatch.llm.batches import (
    Annotator,
    annotate,
    binary_array_from_buffers,
    to_utf8_buffers,
    sanitized_text,
)
from loopwatch.runtime import materialize

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 6
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Zstandard stores short input uncompressed unless compression saves enough. This padding forces compression.
_PADDING = b" " * 64
# A dictionary only helps until the text's own history dominates, so compression restarts after this many bytes.
_BLOCK_BYTES = 4 << 10
# Log-likelihood penalty for a language per byte of compressed size, in nats.
_NATS_PER_BYTE = 0.7


def fit_dictionaries(
    docs: DataFrame,
    sample_docs: int = 2_000,
    dictionary_bytes: int = 64 << 10,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from its top words by document frequency, most frequent last.

    Samples at most `sample_docs` distinct full texts per language by hash, so duplicates carry no extra weight.
    Rows with no language or no letters are ignored. Languages are ordered by descending document count.
    Raises ``ValueError`` if there are more than `max_languages`.
    """
    docs = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    docs = docs.filter(col("text").rlike(r"\p{L}")).withColumn(
        "text_hash", xxhash64("text")
    )
    buckets = docs.groupBy("lang", pmod("text_hash", lit(sample_docs)).alias("slot"))
    sample_keys = materialize(
        buckets.agg(F.min("text_hash").alias("text_hash"), count("*").alias("n_docs"))
    )
    language_counts = (
        sample_keys.groupBy("lang")
        .agg(F.sum("n_docs").alias("n_docs"))
        .orderBy(desc("n_docs"), "lang")
    )
    languages = [row.lang for row in language_counts.limit(max_languages + 1).collect()]
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    sample = docs.join(
        broadcast(sample_keys), ["lang", "text_hash"], "left_semi"
    ).distinct()
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]{1,100}"), 0)
    )
    doc_frequencies = (
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        Window.partitionBy("lang").orderBy(desc("count"), "word")
    )
    top_words = doc_frequencies.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= dictionary_bytes
    )
    # The end of a dictionary is closest to the text, so back-references to it are the cheapest to encode.
    content = array_join(
        sort_array(collect_list(struct("filled", "word")), asc=False)["word"], " "
    )
    content_by_lang = dict(top_words.groupBy("lang").agg(content).collect())
    return {lang: f" {content_by_lang.get(lang, '')} ".encode() for lang in languages}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add the ``closest`` language, its ``confidence`` from 0 to 1, its ``margin``, and the predicted ``language``.

    The full text is lowercased, stripped of ASCII digits and punctuation, and compressed with each dictionary.
    Compressed sizes are summed over consecutive blocks, so all parts of a long text have equal weight.
    ``margin`` is the relative reduction from the second-smallest size to the smallest; ties go to the earlier
    dictionary. Below `min_margin` the prediction is rejected and ``language`` is ``und``. If the text is null or
    has no letters, or there are no dictionaries, ``closest`` is also ``und`` and both scores are 0.
    """
    labels = np.array([*dictionaries, UNDETERMINED], object)

    def build_annotator() -> Annotator:
        compressors = [_build_compressor(dictionaries[lang]) for lang in labels[:-1]]

        def identify_batch(texts: pa.Array) -> dict:
            closest = np.full(len(texts), -1)
            confidence = np.zeros(len(texts))
            margin = np.zeros(len(texts))
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if compressors and has_letters.any():
                normalized = map(
                    _normalize_text,
                    binary_array_from_buffers(
                        *to_utf8_buffers(pc.utf8_lower(texts.filter(has_letters)))
                    ).to_pylist(),
                )
                sizes = np.array(
                    [
                        [*_compressed_sizes(text, compressors), np.inf]
                        for text in normalized
                    ]
                )
                smallest, second_smallest = np.sort(sizes, axis=1)[:, :2].T
                closest[has_letters], margin[has_letters] = (
                    sizes.argmin(axis=1),
                    1 - smallest / second_smallest,
                )
                confidence[has_letters] = 1 / np.exp(
                    _NATS_PER_BYTE * (smallest[:, None] - sizes)
                ).sum(axis=1)
            language = labels[np.where(margin >= min_margin, closest, -1)]
            return {
                "closest": labels[closest],
                "confidence": confidence,
                "margin": margin,
                "language": language,
            }

        return identify_batch

    return annotate(
        docs,
        sanitized_text(),
        build_annotator,
        "closest string, confidence double, margin double, language string",
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _compressed_sizes(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[int]:
    blocks = [
        text[offset : offset + _BLOCK_BYTES] + _PADDING
        for offset in range(0, len(text), _BLOCK_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, blocks))) for compressor in compressors
    ]


def _normalize_text(text: bytes) -> bytes:
    return b" ".join([b"", *text.translate(_ASCII_LETTERS_ONLY).split(), b""])

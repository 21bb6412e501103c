"""Quality filtering based on heuristic rules and a likelihood ratio between trusted text and the raw corpus.

The likelihood ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023),
using hashed unigrams and bigrams. Here it is length-normalized and thresholded instead of being used for
sampling, so every document gets a deterministic keep or drop decision.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loopwatch.functions.hashing import mix64
from loopwatch.llm.batches import (
    annotate,
    binary_array_from_buffers,
    slice_text_batches,
    to_utf8_buffers,
    sanitized_text,
)
from loopwatch.llm.words import Words

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = 10_000,
    smoothing: float = 5.0,
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in `trusted` to its probability in `raw`.

    Both multinomials are mixed with a uniform distribution at the same weight, equivalent to `smoothing` trusted
    n-grams per bucket. Low-count buckets therefore score near 0, and all buckets do if either input has no words.
    """
    trusted_counts = _bucket_counts(trusted, num_buckets)
    raw_counts = _bucket_counts(raw, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing)
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.25,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics, a ``base_failed`` flag for the word count and repetition rules, and a ``kept`` flag.

    ``n_words`` and ``word_chars`` count words delimited by ASCII whitespace and their code points. ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text. ``log_ratio`` is the mean of
    `log_ratios` over the text's n-grams. A document is kept if it passes both rules and its ratio is at least
    `min_log_ratio`. All metrics are 0 for null or empty text, so it fails the word count rule.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = Words.of(texts)
        utf8_texts = binary_array_from_buffers(*to_utf8_buffers(texts)).to_pylist()
        word_lengths = pc.utf8_length(
            words.vocabulary.cast(pa.large_string())
        ).to_numpy()
        text_indices, buckets = _ngram_buckets(texts, len(log_ratios))
        ngram_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        return {
            "n_words": np.diff(words.borders),
            "word_chars": words.sum_by_text(word_lengths[words.codes]),
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in utf8_texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in utf8_texts],
            "n_repeat_words": words.sum_by_text(_in_repeated_window(words)),
            "log_ratio": np.bincount(text_indices, log_ratios[buckets], len(texts))
            / ngram_counts,
        }

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    n_words = col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": fails_rules,
        "kept": ~fails_rules & (col("log_ratio") >= min_log_ratio),
    }
    return annotate(
        docs, sanitized_text(), lambda: compute_metrics, schema
    ).withColumns(flags)


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Pre-aggregation limits each task's output and the collected result to `num_buckets` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                _ngram_buckets(batch["text"], num_buckets)[1], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    total_counts = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        total_counts["bucket"].to_numpy(), total_counts["n"].to_numpy(), num_buckets
    )


def _ngram_buckets(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each case-sensitive unigram and bigram. Punctuation runs count as words."""
    words = Words.of(texts, marks_apart=True)
    unigrams = words.hashes[words.codes]
    same_text = words.owners[:-1] == words.owners[1:]
    bigrams = mix64(unigrams[:-1] * 3 + unigrams[1:])[same_text]
    hashes = np.concatenate([unigrams, bigrams])
    return np.concatenate([words.owners, words.owners[1:][same_text]]), (
        hashes % num_buckets
    ).view(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in windows that repeat within their text. Windows are compared by 64-bit hash."""
    num_windows = max(len(words.codes) - _REPEAT_WORDS + 1, 0)
    hashes = mix64(words.owners[:num_windows].astype(np.uint64) + 1)
    for offset in range(_REPEAT_WORDS):
        hashes = mix64(
            hashes + words.codes[offset : offset + num_windows].astype(np.uint64)
        )
    starts = np.flatnonzero(
        words.owners[:num_windows] == words.owners[_REPEAT_WORDS - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    duplicates = np.flatnonzero(hashes[starts[1:]] == hashes[starts[:-1]])
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WORDS):
        is_repeated[starts[duplicates] + offset] = is_repeated[
            starts[duplicates + 1] + offset
        ] = True
    return is_repeated

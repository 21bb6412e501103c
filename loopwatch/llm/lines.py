"""Deduplicate passages across a corpus using sliding windows of lines. Native Spark SQL only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove lines covered by a duplicate of any earlier window of `window_lines` consecutive lines.

    Rewrites ``text`` and adds ``n_lines`` (before removal), ``n_removed`` and ``removed``, the merged line ranges
    ``(start, end)``, which are zero-based and end-exclusive.

    The first occurrence in the document with the smallest id is kept; null ids sort last, and the text hash breaks
    ties. Rows with the same id and text are treated as one document, but each still produces an output row.
    Lines are split on ``\\n`` and trimmed for comparison. Windows skip blank lines, which are dropped only inside a
    removed window. Texts shorter than one window are unchanged, and null text stays null.
    """
    df = docs.select(struct("*").alias("row"), _document_key(xxhash64("text")))
    df = df.join(_first_occurrences(docs, window_lines), "document", "left")
    text = col("row.text")
    cleaned = _let(
        _split_lines(text),
        lambda lines: _remove_duplicate_windows(lines, col("firsts"), window_lines),
    )
    # Use a generator so the struct is evaluated once rather than on every field access.
    df = df.select("row", explode(array(cleaned)).alias("cleaned"))
    row = col("row").withField("text", when(text.isNotNull(), col("cleaned.text")))
    for field_name in ("n_lines", "n_removed", "removed"):
        row = row.withField(field_name, col("cleaned")[field_name])
    return df.select(row.alias("row")).select("row.*")


def _first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return, for each document, the indices of its windows that are first occurrences in the corpus.

    With partial aggregation, each partition shuffles only its earliest occurrence of a window. The others are never
    joined or collected, so even a passage in a third of all documents causes no skew.
    """

    def hash_window(lines: Column, start: Column) -> Column:
        # Use 128 bits, since 64-bit window hashes would collide in a large corpus.
        window = [lines[start + offset] for offset in range(window_lines)]
        return struct(
            xxhash64(*window).alias("high"), xxhash64(lit(1), *window).alias("low")
        )

    non_blank_lines = array_remove(transform(_split_lines(col("text")), _trim_line), "")
    windows = _let(
        non_blank_lines,
        lambda lines: transform(
            _starts(lines, window_lines), lambda start: hash_window(lines, start)
        ),
    )
    occurrences = docs.select(_document_key(xxhash64("text")), "text")
    occurrences = occurrences.select(
        "document", posexplode(windows).alias("number", "window")
    )
    first_occurrences = occurrences.groupBy("window.high", "window.low").agg(
        F.min(struct("document", "number")).alias("first")
    )
    # Grouping by the key's fields forces another shuffle of this small result for the join. Adaptive query execution
    # needs that shuffle to split skewed partitions when many rows share the same id and text.
    grouped = first_occurrences.select("first.document.*", "first.number").groupBy(
        "doc_id", "text_hash"
    )
    indices_by_doc = grouped.agg(collect_list("number").alias("firsts"))
    return indices_by_doc.select(_document_key(col("text_hash")), "firsts")


def _remove_duplicate_windows(
    lines: Column, first_indices: Column, window_lines: int
) -> Column:
    def get_duplicate_spans(non_blank_indices: Column) -> Column:
        duplicate_starts = array_except(
            _starts(non_blank_indices, window_lines),
            coalesce(first_indices, array().cast("array<int>")),
        )
        return transform(
            duplicate_starts,
            lambda start: _span(
                non_blank_indices[start],
                non_blank_indices[start + window_lines - 1] + 1,
            ),
        )

    def build_result(removed_spans: Column) -> Column:
        removed_indices = flatten(
            transform(
                removed_spans, lambda span: sequence(span["start"], span["end"] - 1)
            )
        )
        retained_lines = transform(
            array_except(_starts(lines, 1), removed_indices), lambda i: lines[i]
        )
        return struct(
            array_join(retained_lines, "\n").alias("text"),
            size(lines).alias("n_lines"),
            size(removed_indices).alias("n_removed"),
            removed_spans.alias("removed"),
        )

    non_blank_indices = F.filter(
        _starts(lines, 1), lambda i: _trim_line(lines[i]) != ""
    )
    return _let(
        _let(_let(non_blank_indices, get_duplicate_spans), _merge_spans), build_result
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    last_index = size(spans) - 1
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
    )
    end_spans = F.filter(
        spans,
        lambda span, i: (i == last_index) | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        start_spans, end_spans, lambda first, last: _span(first["start"], last["end"])
    )


def _document_key(text_hash: Column) -> Column:
    return struct(
        isnull("doc_id").alias("nameless"), "doc_id", text_hash.alias("text_hash")
    ).alias("document")


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array().cast("array<string>"))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _starts(items: Column, window_size: int) -> Column:
    """Return the start index of every sliding window of `window_size` items."""
    positions = sequence(lit(0), size(items) - window_size)
    return when(size(items) >= window_size, positions).otherwise(
        array().cast("array<int>")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in a lambda, it would be re-evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]

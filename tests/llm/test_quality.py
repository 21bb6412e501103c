"""Test quality metrics against a reference implementation, and quality filtering on synthetically corrupted text."""

from collections import Counter

import numpy as np
import pytest

from loopwatch.llm.quality import fit_log_ratios, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    column,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_quality_metrics_match_reference(spark, no_docs):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(["a ", "a ", "a\n", "é#\n", " \n", "A\t"], size))
        for size in range(70)
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    )
    metric_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    rows = (
        evaluate_quality(docs_df, fit_log_ratios(no_docs, docs_df))
        .select("text", *metric_cols)
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 70 and all(
        row[1:] == reference_quality_metrics(row.text) for row in rows
    )
    assert evaluate_quality(no_docs, fit_log_ratios(no_docs, no_docs)).collect() == []


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    ratios = fit_log_ratios(
        create_docs_from_texts(spark, ["a b"]),
        create_docs_from_texts(spark, ["a b", "a!!"]),
        smoothing=1,
    )
    # The trusted corpus has "a", "b" and "a b" once each. The raw corpus is twice as large: "a" twice, the rest once.
    expected = [
        (np.log(2 / 2) + 2 * np.log(2 / 1.5)) / 3,
        (np.log(2 / 2) + 2 * np.log(1 / 1.5)) / 3,
        0,
    ]
    quality_df = evaluate_quality(
        create_docs_from_texts(spark, ["a b", "a!!", "unseen"]), ratios
    )
    assert column(quality_df, "log_ratio") == pytest.approx(expected)


def test_rejects_corrupted_text_and_keeps_untrusted_prose_of_any_length(spark):
    clean = [generate_text(seed, 200) for seed in range(300)] + [
        generate_text(300, 12),
        generate_text(301, 20_000),
    ]
    corrupted = [
        generate_text(seed, 200).replace(" ", ["$$$ ", " | ", "!! "][seed % 3])
        for seed in range(400, 445)
    ]
    docs_df = create_docs_from_texts(spark, clean + corrupted)
    quality_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df.filter("doc_id < 120"), docs_df)
    )
    assert column(quality_df, "kept") == [True] * len(clean) + [False] * len(corrupted)

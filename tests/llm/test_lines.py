"""Tests for sliding-window line deduplication, checked against a reference implementation."""

from collections import Counter

import numpy as np
import pytest

from loopwatch.llm.lines import remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_ROWS, column, create_docs_from_texts


def reference_deduplicate(texts, width):
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank) - width + 1):
            window = tuple(lines[i].strip() for i in non_blank[start : start + width])
            if window in seen:
                removed.update(
                    range(non_blank[start], non_blank[start + width - 1] + 1)
                )
            seen.add(window)
        results.append(
            (
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                sorted(removed),
            )
        )
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\nb\nc\nd\ne\ny\na\nb",
        "a\r\n\n b\nc\n\nz",
        "q\nq\nq\nq\nq",
        "ab\nc\nd",
    ]
    rows = sorted(remove_repeated_lines(create_docs_from_texts(spark, texts)).collect())
    assert [(row.text, row.n_lines, row.n_removed, row.removed) for row in rows] == [
        ("a\nb\nc\nd\ne", 5, 0, []),
        ("x\ny\na\nb", 8, 4, [(1, 5)]),
        ("\nz", 6, 4, [(0, 4)]),
        ("q", 5, 4, [(1, 5)]),
        ("ab\nc\nd", 3, 0, []),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_implementation(spark, width):
    rng = np.random.default_rng(0)
    lines = ["", " ", "a ", *"abcdefgé"]
    texts = ["\n".join(rng.choice(lines, size)) for size in rng.integers(0, 25, 80)]
    rows = sorted(
        remove_repeated_lines(create_docs_from_texts(spark, texts), width).collect()
    )
    actual = [
        (row.text, [i for span in row.removed for i in range(*span)]) for row in rows
    ]
    assert actual == reference_deduplicate(texts, width)


def test_deduplicates_long_document_in_linear_time(spark):
    text = "\n".join(str(i % 50_000) for i in range(150_000))
    assert column(
        remove_repeated_lines(create_docs_from_texts(spark, [text])), "removed"
    ) == [[(50_000, 150_000)]]


def test_edge_case_rows_are_unchanged_except_later_duplicate(odd_docs, no_docs):
    result = remove_repeated_lines(odd_docs)
    assert result.columns == odd_docs.columns
    expected = Counter(
        (doc_id, "" if doc_id == 7 else text, 6 * (doc_id == 7), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(
            map(tuple, result.select("doc_id", "text", "n_removed", "row").collect())
        )
        == expected
    )
    assert remove_repeated_lines(no_docs).count() == 0


def test_heavily_duplicated_row_uses_skew_join(spark, no_broadcasts, configure, capsys):
    for option in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        configure(f"spark.sql.adaptive.{option}", 1000)
    docs = spark.range(0, 20_000, 1, 8).selectExpr(
        "least(id, 20) AS doc_id", r"'a\nb\nc' AS text"
    )
    result = remove_repeated_lines(docs)
    assert Counter(row.n_removed for row in result.collect()) == {0: 1, 3: 19_999}
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_plan_uses_partial_aggregation_without_python_udfs_or_windows(odd_docs, capsys):
    remove_repeated_lines(odd_docs).explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "Window ")
    )

"""Test SimHash fingerprints, similarity edges and near-duplicate groups against reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, count, spark_partition_id

from loopwatch.llm import simhash
from loopwatch.llm.components import connected_components, salted_left_join
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    """Return the edge-case rows plus a sequence of texts, each differing from the previous one by one word."""
    words = generate_text(1, 900).split(" ")
    edited_rows = []
    for step in range(40):
        words[step * 20] = f"edit{step}"
        edited_rows.append((200 - step, " ".join(words)))
    return [*EDGE_CASE_ROWS, *edited_rows]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 3)
    )
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(group):
        return min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in group and row[0] is not None
            ),
            default=None,
        )

    return [
        (doc_id, fp, get_min_doc_id(groups[fp]), groups[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, expected):
    actual = simhash.near_duplicate_groups(
        with_conflicting_columns(create_docs_df(spark, rows))
    ).collect()
    unsigned = [
        (doc_id, fingerprint & UINT64_MASK, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert Counter(unsigned) == Counter(row[:3] for row in expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, rows, expected
):
    deduped = simhash.drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        {group: group_id for *_, group_id, group in expected}.values()
    )
    assert all(
        row[:2] in rows and row[2:] == ("mine",) * len(CONFLICTING_COLUMNS)
        for row in deduped
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_match_pairs_within_hamming_radius(spark, radius):
    """Use isolated pairs so no edge is implied transitively, covering every mix of set and cleared bits."""
    rng = np.random.default_rng(radius)
    fingerprints = {0, 7, UINT64_MASK, UINT64_MASK >> 3}
    for distance in [*range(1, radius + 3)] * 40:
        base = int(rng.integers(UINT64_MASK, dtype=np.uint64))
        fingerprints |= {
            base,
            base
            ^ sum(1 << int(bit) for bit in rng.choice(64, distance, replace=False)),
        }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = simhash.fingerprint_links(
        fingerprints_df, radius, bucket_variants=20_000
    ).collect()
    assert set(map(frozenset, edges)) == set(
        map(frozenset, find_pairs_within_radius(signed.tolist(), radius))
    )


def test_dense_fingerprint_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    fingerprints = list(
        {
            int(sum(2 ** rng.choice(22, n_bits, replace=False)))
            for n_bits in rng.integers(9, size=500)
        }
    )
    edges = simhash.fingerprint_links(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(60).tolist()
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *rng.integers(100, 300, (120, 2)).tolist(),
    ]
    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts, configure):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = salted_left_join(
        skewed_df,
        spark.range(5000).selectExpr("id AS key", "-id AS value"),
        "key",
        col("id"),
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("value"))
        .collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 2000
        and sum(row[2] for row in partition_counts) == 4500 + 2500
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0

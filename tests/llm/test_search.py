"""Test the pruned top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from loopwatch.llm import search


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        {
            name: lit("mine")
            for name in ("vector", "row", "column", "copies", "score", "rank")
        }
    )


def reference_search(rows, every, k):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    results = set()
    for query_id, query in (row for row in vectors if row[0] % every == 0):
        candidates = (row for row in vectors if row[0] != query_id)
        scored = sorted(
            (-sum(x * y for x, y in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
        )
        results |= {
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        }
    return sorted(results)


def run(spark, rows, every, **options):
    vectors_df = search.quantize(create_embeddings_df(spark, rows))
    return sorted(
        search.top_inner_products(
            vectors_df.filter(col("vec_id") % every == 0), vectors_df, **options
        ).collect()
    )


@pytest.mark.parametrize("blocks", [{}, {"query_block": 25, "candidate_block": 200}])
def test_search_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(8, 37)).repeat(40, axis=0) + rng.normal(
        0, 0.05, (320, 37)
    )
    tied = rng.integers(-1, 2, (200, 37)) / 256
    scaled = rng.normal(size=(100, 37)) * rng.exponential(1, (100, 1))
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack([clustered, tied, scaled, clustered[[0] * 80]])
            ).tolist()
        )
    )
    assert run(spark, rows, 10, **blocks) == reference_search(rows, 10, 5)


@pytest.mark.parametrize("k", [2, 20])
def test_skips_invalid_vectors_and_ranks_each_duplicate(spark, k):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
    ]
    rows += [
        (None, [9.0]),
        (5, []),
        (6, [0.0, 0.0]),
        *[(7, [2.0])] * 3,
        (8, [-1.0, 1.0, 1.0]),
        (-9, [4e6, 4e6]),
    ]
    assert run(
        spark, rows, 1, k=k, query_block=2, candidate_block=2
    ) == reference_search(rows, 1, k)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run(spark, rows, 2) == []


def test_upper_bounds_tighten_and_never_fall_below_exact_score():
    vectors = np.random.default_rng(1).integers(-99, 99, (50, 70))
    bounds = [level @ level.T for level in search.segment_statistics(vectors)] + [
        vectors @ vectors.T
    ]
    assert len(bounds) == 4 and all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_prunes_most_pairs_of_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(2).integers(-9, 10, (3000, 64)).cumsum(axis=1)
    rows = pa.table(
        {"vec_id": range(3000), "vector": random_walks.tolist(), "copies": [1] * 3000}
    )
    pair_counts = []
    original_scorer = search._exact_scores
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_scorer(*args),
    )
    assert (
        len(search._search_tile(rows.slice(0, 50), rows, 5)) == 250
        and sum(pair_counts) < 0.05 * 50 * 3000
    )

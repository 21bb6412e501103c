"""Exact maximum inner product search with pruning based on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum, over segments, of the
segment length times the squared differences of the means and of the standard deviations (Hwang, Han and Ahn, "A Fast
Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). Since ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``,
this lower bound on the distance gives an upper bound on the score. Finer segments give tighter bounds but cost more.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from loopwatch.llm.batches import get_python_parallelism

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2048
_MAX_BATCH_ELEMENTS = 1_000_000
# Bounds are computed in floating point. This tolerance, relative to |q||x|, is well above their rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, with each component x of ``embedding`` quantized to the integer floor(`scale` * x).

    Rows with a null id or embedding are dropped, as are embeddings with a null, NaN or infinite component.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top `k` candidates by inner product.

    Both inputs need an integer ``vec_id`` and an integer ``vector``, as produced by `quantize`. Ties go to the smaller
    id, and candidates with the same id as the query are excluded. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately, duplicate queries count once, and distinct queries with the same id share one
    ranking. The search fails if the vectors are large enough that a score could overflow 64 bits.

    Queries and candidates are hash-partitioned into blocks of about the given sizes, and each task searches pairs of
    blocks. Nothing is broadcast. Larger blocks reduce shuffle volume but use more memory.
    """
    num_query_blocks = max(1, math.ceil(queries.count() / query_block))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))
    num_partitions = get_python_parallelism(queries.sparkSession)
    queries = queries.select("vec_id", "vector").distinct()
    # At most k copies of a row can make the top k, so collapse duplicates here and expand them after the search.
    candidates = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("copies")
    )

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, tile_row: Column, tile_column: Column):
        df = df.select("*", tile_row.alias("row"), tile_column.alias("column"))
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        return (
            df.toDF(*df.columns)
            .repartition(num_partitions, "row", "column")
            .groupBy("row", "column")
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table.sort_by("vec_id"), k)

    tiles = group_by_tile(
        queries, assign_block(num_query_blocks), explode_blocks(num_candidate_blocks)
    ).cogroup(
        group_by_tile(
            candidates,
            explode_blocks(num_query_blocks),
            assign_block(num_candidate_blocks),
        )
    )
    matches = tiles.applyInArrow(
        search, "query_id long, vec_id long, score long, copies int"
    )
    matches = matches.select(
        "query_id", explode(array_repeat("vec_id", "copies")).alias("vec_id"), "score"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations at successively finer levels, down to two to four components.

    Both are scaled by the square root of the segment length. This preserves each vector's norm and makes the inner
    product of the statistics an upper bound on the score.
    """
    levels, dim = [], vectors.shape[1]
    max_depth = max(dim.bit_length() - 2, 0)
    for num_segments in 2 ** np.arange(max_depth % 2, max_depth + 1, 2):
        starts = np.arange(num_segments) * dim // num_segments
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / lengths
        sum_sq_deviations = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq_deviations)]))
    return levels


class _VectorBlock:
    """A block of zero-padded vectors with the segment statistics and norms used for pruning."""

    def __init__(self, rows: pa.Table, dim: int):
        vectors = rows["vector"].combine_chunks()
        self.ids = rows["vec_id"].to_numpy().astype(np.int64)
        self.vectors = np.zeros((len(rows), dim), np.int64)
        self.vectors[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        self.levels = segment_statistics(self.vectors)
        self.norms = np.linalg.norm(self.levels[0], axis=1)


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    lengths = [
        table["vector"].combine_chunks().value_lengths().to_numpy()
        for table in (query_table, candidate_table)
    ]
    dim = int(np.concatenate(lengths).max(initial=1))
    queries = _VectorBlock(query_table, dim)
    candidates = _VectorBlock(candidate_table, dim)
    if queries.norms.max(initial=0) * candidates.norms.max(initial=0) >= 2.0**62:
        raise OverflowError(
            "the inner products of these vectors do not fit into 64 bits"
        )
    query_batches = np.array_split(
        np.arange(len(query_table)), len(query_table) // _QUERY_BATCH_SIZE + 1
    )
    query, candidate, score = np.hstack(
        [_top_k_candidates(queries, batch, candidates, k) for batch in query_batches]
    )
    columns = [
        queries.ids[query],
        candidates.ids[candidate],
        score,
        candidate_table["copies"].take(candidate),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "copies"])


def _top_k_candidates(
    queries: _VectorBlock, query_batch: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the top `k` matches per query in `query_batch` as three rows: query indices, candidate indices, scores.

    Candidates are sorted by ascending id, so a later one must strictly exceed the current k-th best score.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    tolerance = _BOUND_TOLERANCE * queries.norms * candidates.norms.max(initial=0)
    for chunk in _growing_chunks(len(candidates.ids), k):
        query, candidate = _prune_candidates(
            queries, query_batch, candidates, chunk, thresholds - tolerance
        )
        score = _exact_scores(queries.vectors, query, candidates.vectors, candidate)
        is_eligible = (score >= (thresholds - tolerance)[query]) & (
            queries.ids[query] != candidates.ids[candidate]
        )
        top_k = np.hstack([top_k, np.stack([query, candidate, score])[:, is_eligible]])
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k] + 1
        top_k = top_k[:, rank <= k]
    return top_k


def _prune_candidates(
    queries: _VectorBlock,
    query_batch: np.ndarray,
    candidates: _VectorBlock,
    chunk: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound meets the threshold at every level, pruning from coarse to fine."""
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        meets_threshold = (
            query_stats[query_batch] @ candidate_stats[chunk].T
            >= thresholds[query_batch, None]
        )
        query_mask = meets_threshold.any(axis=1)
        candidate_mask = meets_threshold.any(axis=0)
        query_batch = query_batch[query_mask]
        chunk = chunk[candidate_mask]
    row, column = np.nonzero(meets_threshold[query_mask][:, candidate_mask])
    return query_batch[row], chunk[column]


def _exact_scores(
    queries: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    num_batches = len(query) * queries.shape[1] // _MAX_BATCH_ELEMENTS + 1
    batches = zip(
        np.array_split(query, num_batches), np.array_split(candidate, num_batches)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[left], candidates[right])
            for left, right in batches
        ]
    )


def _growing_chunks(total: int, k: int) -> Iterator[np.ndarray]:
    """Yield index chunks of increasing size, starting small because pruning needs some known scores."""
    start = 0
    while start < total:
        stop = min(total, start + min(_CANDIDATE_BATCH_SIZE, max(start, 4 * k)))
        yield np.arange(start, stop)
        start = stop

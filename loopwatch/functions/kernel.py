"""Gaussian (RBF) kernel between feature rows, computed with matrix multiplication."""

from collections.abc import Iterator

import numpy as np

# Number of (row, vector) pairs per tile, sized to fit in the CPU cache.
_TILE_CELLS = 1 << 17
# Minimum rows per tile for a full matrix, which exceeds the cache anyway and is faster to fill with larger tiles.
_MATRIX_ROWS = 192
# Error bound of a squared distance computed by matrix multiplication, relative to the two squared norms.
_PRODUCT_ERROR = 1e-15
# Maximum error allowed in the kernel exponent, and the exponent beyond which the kernel is negligible.
_EXPONENT_ERROR = 1e-10
_NEGLIGIBLE_EXPONENT = 60.0


def kernel_matrix(
    rows: np.ndarray, gamma: float, buffer: np.ndarray | None = None
) -> np.ndarray:
    """Compute pairwise exp(-gamma * squared distance) for `rows`, reusing the start of the flat `buffer` if given."""
    n_cells = len(rows) ** 2
    matrix = (np.empty(n_cells) if buffer is None else buffer[:n_cells]).reshape(
        len(rows), len(rows)
    )
    for tile, kernel in _kernel_tiles(rows, rows, gamma, matrix):
        np.fill_diagonal(kernel[:, tile], 1.0)
    return matrix


def kernel_sums(
    rows: np.ndarray, vectors: np.ndarray, weights: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the weighted sum of kernel values between each row and `vectors`."""
    sums = np.zeros(len(rows))
    if len(vectors):
        for tile, kernel in _kernel_tiles(rows, vectors, gamma):
            sums[tile] = kernel @ weights
    return sums


def nearest_vectors(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the index of the nearest vector for each row, breaking ties by lowest index."""
    nearest = np.zeros(len(rows), int)
    for tile, neg_sq_dist, error in _neg_squared_distance_tiles(rows, vectors, 1.0):
        row_max = neg_sq_dist.max(axis=1)
        row_idx, vector_idx = np.nonzero(
            ~(neg_sq_dist < (row_max * (1 + 1e-12) - 100 * error)[:, None])
        )
        neg_sq_dist.fill(-np.inf)
        neg_sq_dist[row_idx, vector_idx] = -_squared_norms(
            rows[tile][row_idx] - vectors[vector_idx]
        )
        nearest[tile] = neg_sq_dist.argmax(axis=1)
    return nearest


def _kernel_tiles(rows, vectors, gamma, out=None) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield kernel values tile by tile.

    Rows far from the vectors' centre lose precision in the matrix product, so their distances to nearby vectors
    are recomputed directly.
    """
    for tile, exponent, error in _neg_squared_distance_tiles(rows, vectors, gamma, out):
        for row_idx in np.flatnonzero(~(error <= _EXPONENT_ERROR)):
            is_near = ~(
                exponent[row_idx] < -_NEGLIGIBLE_EXPONENT - 100 * error[row_idx]
            )
            exponent[row_idx, is_near] = -gamma * _squared_norms(
                vectors[is_near] - rows[tile][row_idx]
            )
        yield tile, np.exp(
            np.fmax(exponent, -_NEGLIGIBLE_EXPONENT, out=exponent), out=exponent
        )


def _neg_squared_distance_tiles(
    rows, vectors, scale, out=None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield tiles of -scale * squared distance, with each row's error bound for nearby vectors.

    If `out` is given, each tile is written in place to the corresponding rows of that matrix.
    """
    centre = np.median(vectors[:: 1 + len(vectors) // 64], axis=0)
    vectors = vectors - centre
    right = np.column_stack(
        [2 * scale * vectors, -scale * _squared_norms(vectors), np.ones(len(vectors))]
    ).T
    rows_per_tile = max(
        _TILE_CELLS // len(vectors), 32 if out is None else _MATRIX_ROWS
    )
    for start in range(0, len(rows), rows_per_tile):
        tile = slice(start, start + rows_per_tile)
        left = rows[tile] - centre
        sq_norms = scale * _squared_norms(left)
        left = np.column_stack([left, np.ones(len(left)), -sq_norms])
        yield tile, np.matmul(
            left, right, out=None if out is None else out[tile]
        ), 2 * _PRODUCT_ERROR * sq_norms


def _squared_norms(rows):
    return np.einsum("ij,ij->i", rows, rows)

"""Unoptimized reference implementations of the model computations, and invariant checks for fitted models."""

import math

import numpy as np
import pytest


def reference_rbf_kernel(rows, vectors, gamma):
    return np.array(
        [
            np.exp(-gamma * ((np.asarray(vectors) - row) ** 2).sum(axis=1))
            for row in rows
        ]
    )


def assert_optimal(rows, alpha, rho, nu=0.5, gamma_factor=1.0):
    """Assert the one-class SVM dual constraints and KKT conditions, then return each row's score."""
    scores = (
        rho - reference_rbf_kernel(rows, rows, gamma_factor / rows.shape[1]) @ alpha
    )
    assert alpha.min() >= 0 and alpha.max() <= 1
    assert alpha.sum() == pytest.approx(nu * len(rows))
    assert scores[alpha < 1].max() <= 0.001 and scores[alpha > 0].min() >= -0.001
    return scores


def reference_outlier_scores(rows, seed=7, n_trees=100):
    """Compute isolation forest scores, building each tree recursively one node at a time."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(rows))
    path_lengths = np.zeros(len(rows))

    def average_path_length(size):
        return (
            size - 1
            if size <= 2
            else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
        )

    def split_node(sample, row_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            split_node(
                sample[op(sample[:, feature], split)],
                row_indices[op(rows[row_indices, feature], split)],
                depth + 1,
            )

    for _ in range(n_trees):
        split_node(
            rng.choice(rows, sample_size, replace=False), np.arange(len(rows)), 0
        )
    return (
        2 ** (-path_lengths / n_trees / average_path_length(sample_size))
        if sample_size > 1
        else np.full(1, 0.5)
    )


def collect_by_key(df, key="loop_name"):
    """Collect each key's rows in timestamp order as one array per column. Null feature values become NaN."""
    groups = {}
    for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["ts"]):
        groups.setdefault(row[key], []).append(row)

    def extract_column(rows, name):
        return np.array(
            [row[name] for row in rows], float if name == "features" else None
        )

    return {
        group: {name: extract_column(rows, name) for name in rows[0]}
        for group, rows in groups.items()
    }


def select_non_null_features(columns):
    return columns["features"][:, ~np.isnan(columns["features"][0])]


def assert_model_fits(model, timestamps, features, inlier_mask):
    """Validate a model report row against its training data. `inlier_mask` selects the rows left after outlier removal."""
    alpha_by_ts = dict(zip(model["support_ts"], model["alphas"]))
    assert (
        model["support_ts"] == sorted(alpha_by_ts)
        and set(alpha_by_ts) <= set(timestamps[inlier_mask])
        and min(model["alphas"]) > 0
    )
    assert (model["n_rows"], model["n_features"]) == features.shape and model[
        "gamma"
    ] == 1 / features.shape[1]
    assert model["n_fit"] == inlier_mask.sum() >= 95 * (len(features) - 1) // 100 + 1
    scores = assert_optimal(
        features[inlier_mask],
        np.array([alpha_by_ts.get(ts, 0) for ts in timestamps[inlier_mask]]),
        model["rho"],
    )
    assert model["threshold"] == pytest.approx(np.quantile(scores, 0.95), abs=1e-8)

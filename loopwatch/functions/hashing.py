"""Deterministic pseudo-random hashes that depend only on row values, regardless of partitioning."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_timestamps(timestamps: np.ndarray, *seed: int) -> np.ndarray:
    """Hash timestamps to unsigned 64-bit integers keyed by `seed`. Hashes are collision-free for a given seed."""
    key = np.random.SeedSequence(seed).generate_state(1, np.uint64)
    return mix64(mix64(timestamps.astype(np.uint64)) + key)

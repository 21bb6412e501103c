"""Trailing-window statistics for one block of a time series.

Spark recomputes a sliding frame for every row, which is O(rows * frame size). These routines are
O(rows * log(frame size)). Each result is computed only from the values in its window, with no running
total, so it is independent of block boundaries and an outlier causes no rounding error after it leaves
the window. Timestamps are in microseconds, sorted ascending; NaN marks a missing value.
"""

from collections.abc import Sequence

import numpy as np

from loopwatch.config import HOUR, TIE_MARGIN


def compute_rolling_statistics(
    timestamps: np.ndarray,
    signals: Sequence[np.ndarray],
    row_idx: np.ndarray,
    measures: Sequence[tuple[str, int]],
) -> np.ndarray:
    """Compute statistics over (t - hours, t] for rows `row_idx`, with one column per signal and (statistic, hours)."""
    sizes = sorted({hours for _, hours in measures})
    required_stats = {statistic for statistic, _ in measures}
    first_idx = np.concatenate(
        [_window_start_indices(timestamps, row_idx, hours) for hours in sizes]
    )
    last_idx = np.tile(row_idx, len(sizes))
    columns = np.empty((len(signals), len(measures), len(row_idx)))
    for signal, signal_columns in zip(signals, columns):
        stats = _window_statistics(
            *_non_null_windows(signal, first_idx, last_idx), required_stats
        )
        for (statistic, hours), column in zip(measures, signal_columns):
            window_slice = slice(
                sizes.index(hours) * len(row_idx),
                (sizes.index(hours) + 1) * len(row_idx),
            )
            if statistic == "crossings":
                cum_crossings = np.bincount(
                    find_upward_crossings(timestamps, signal, hours) + 1,
                    minlength=len(timestamps) + 1,
                ).cumsum()
                column[:] = (
                    cum_crossings[row_idx + 1] - cum_crossings[first_idx[window_slice]]
                )
            else:
                column[:] = stats[statistic][window_slice]
    return columns.reshape(len(signals) * len(measures), len(row_idx)).T


def find_upward_crossings(
    timestamps: np.ndarray, signal: np.ndarray, hours: int
) -> np.ndarray:
    """Return the indices of rows whose value is above their trailing mean while the previous value is below it."""
    row_idx = np.flatnonzero(signal[1:] > signal[:-1]) + 1
    mean, _ = _mean_and_std(
        *_non_null_windows(
            signal, _window_start_indices(timestamps, row_idx, hours), row_idx
        )
    )
    return row_idx[
        (signal[row_idx] - mean > TIE_MARGIN)
        & (mean - signal[row_idx - 1] > TIE_MARGIN)
    ]


def _window_start_indices(timestamps, row_idx, hours):
    return timestamps.searchsorted(timestamps[row_idx] - hours * HOUR, "right")


def _non_null_windows(signal, first_idx, last_idx):
    """Return the non-NaN values, plus the start index and count within them of each window [first_idx, last_idx]."""
    is_valid = ~np.isnan(signal)
    cum_valid = np.concatenate([[0], is_valid.cumsum()])
    start = cum_valid[first_idx]
    return signal[is_valid], start, cum_valid[1:][last_idx] - start


def _window_statistics(values, start, count, required_stats):
    """Compute per-window statistics, short-circuiting constant windows because set points stay flat for hours."""
    mins, maxs = _min_and_max(values, start, count)
    stats = {"count": count, "min": mins, "max": maxs, "range": maxs - mins}
    stats.update(
        mean=mins.copy(), median=mins.copy(), std=np.where(count > 1, 0.0, np.nan)
    )
    varying_idx = np.flatnonzero(mins < maxs)
    start = start[varying_idx]
    count = count[varying_idx]
    if len(varying_idx) and required_stats & {"mean", "std"}:
        stats["mean"][varying_idx], stats["std"][varying_idx] = _mean_and_std(
            values, start, count
        )
    if len(varying_idx) and "median" in required_stats:
        stats["median"][varying_idx] = _median(values, start, count)
    return stats


def _mean_and_std(values, start, count):
    """Compute each window's mean and sample std by merging power-of-two segments (Chan, Golub and LeVeque, 1979)."""
    mean = np.zeros(len(count))
    m2 = np.zeros(len(count))
    segment_mean = values
    segment_m2 = np.zeros(len(values))
    for level in range(int(count.max(initial=0)).bit_length()):
        size = 1 << level
        window_idx = np.flatnonzero(count & size != 0)
        n_merged = count[window_idx] & (size - 1)
        prev_mean = mean[window_idx]
        segment_idx = start[window_idx] + n_merged
        delta = segment_mean[segment_idx] - prev_mean
        mean_update = delta * (size / (n_merged + size))
        mean[window_idx] = prev_mean + mean_update
        m2[window_idx] += segment_m2[segment_idx] + n_merged * mean_update * delta
        delta = segment_mean[size:] - segment_mean[:-size]
        segment_m2 = segment_m2[size:] + segment_m2[:-size] + delta * delta * (size / 2)
        segment_mean = segment_mean[:-size] + delta / 2
    return mean, np.sqrt(m2 / np.maximum(count - 1, 1))


def _min_and_max(values, start, count):
    """Compute each window's min and max from two overlapping power-of-two segments, as in a sparse table."""
    mins = np.full(len(count), np.nan)
    maxs = np.full(len(count), np.nan)
    segment_min = segment_max = values
    for level in range(int(count.max(initial=0)).bit_length()):
        size = 1 << level
        window_idx = np.flatnonzero(count >> level == 1)
        left_idx = start[window_idx]
        right_idx = left_idx + count[window_idx] - size
        mins[window_idx] = np.minimum(segment_min[left_idx], segment_min[right_idx])
        maxs[window_idx] = np.maximum(segment_max[left_idx], segment_max[right_idx])
        segment_min = np.minimum(segment_min[size:], segment_min[:-size])
        segment_max = np.maximum(segment_max[size:], segment_max[:-size])
    return mins, maxs


def _median(values, start, count):
    even_idx = np.flatnonzero(count & 1 == 0)
    k = np.concatenate([(count - 1) >> 1, count[even_idx] >> 1])
    middle_values = order_statistics(
        values, np.append(start, start[even_idx]), np.append(count, count[even_idx]), k
    )
    median = middle_values[: len(count)]
    upper_median = middle_values[len(count) :]
    median[even_idx] = median[even_idx] / 2 + upper_median / 2
    return median


def order_statistics(
    values: np.ndarray, start: np.ndarray, count: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the `k`-th smallest value (0-based) of each slice ``values[start : start + count]``.

    All slices are queried in one pass over a wavelet matrix (Claude and Navarro, 2012), one rank bit per level.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    ranks, start, stop, k = (
        array.astype(np.int32) for array in (ranks, start, start + count, k)
    )
    cum_zeros = np.zeros(len(ranks) + 1, np.int32)
    for bit in reversed(range(max(len(unique_values) - 1, 0).bit_length())):
        is_zero = ranks & (1 << bit) == 0
        np.cumsum(is_zero, out=cum_zeros[1:])
        zero_start = cum_zeros.take(start)
        zero_stop = cum_zeros.take(stop)
        n_zeros = zero_stop - zero_start
        target_bit = (k >= n_zeros).astype(np.int32)
        k -= target_bit * n_zeros
        start = zero_start + target_bit * (cum_zeros[-1] + start - 2 * zero_start)
        stop = zero_stop + target_bit * (cum_zeros[-1] + stop - 2 * zero_stop)
        ranks = np.concatenate([ranks.compress(is_zero), ranks.compress(~is_zero)])
    return unique_values[ranks[start]]

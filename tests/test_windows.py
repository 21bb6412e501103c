"""Tests for trailing-window statistics against a reference implementation and known values."""

import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loopwatch.config import DEFAULTS, HOUR, MINUTE
from loopwatch.functions.windows import compute_rolling_statistics

NAN = np.nan


def reference_statistic(times, values, row_index, statistic, hours):
    window_indices = [
        i for i in range(row_index + 1) if times[i] > times[row_index] - hours * HOUR
    ]
    if statistic == "crossings":
        means = {
            i: reference_statistic(times, values, i, "mean", hours)
            for i in window_indices
            if i
        }
        return sum(
            values[i] - mean > 1e-9 and mean - values[i - 1] > 1e-9
            for i, mean in means.items()
        )
    window = [values[i] for i in window_indices if not np.isnan(values[i])]
    if len(window) < (2 if statistic == "std" else 1):
        return NAN
    if statistic == "range":
        return max(window) - min(window)
    return {
        "mean": statistics.mean,
        "std": statistics.stdev,
        "median": statistics.median,
        "max": max,
        "min": min,
    }[statistic](window)


def compute_measures(times, values, measures):
    return compute_rolling_statistics(
        np.array(times), [np.array(values, float)], np.arange(len(times)), measures
    )


gaps = st.sampled_from([1, MINUTE, 30 * MINUTE, HOUR - 1, HOUR, 5 * HOUR, 13 * HOUR])
values = st.one_of(
    st.just(NAN),
    st.integers(0, 2).map(float),
    st.integers(-9999, 9999).map(lambda hundredths: hundredths / 100),
)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.tuples(gaps, values), min_size=1, max_size=40))
def test_all_measures_match_reference_implementation(samples):
    times = np.cumsum([gap for gap, _ in samples]).tolist()
    signal = [value for _, value in samples]
    expected = [
        [
            reference_statistic(times, signal, i, *measure)
            for measure in DEFAULTS.measures
        ]
        for i in range(len(times))
    ]
    np.testing.assert_allclose(
        compute_measures(times, signal, DEFAULTS.measures),
        expected,
        rtol=1e-12,
        atol=1e-12,
    )


def test_measures_match_known_values():
    minutes = [0, 30, 60, 90, 120, 180, 360, 420, 450]
    signal = [1, 3, 2, NAN, 8, NAN, 0, 10, 10]
    expected = {
        ("mean", 1): [1, 2, 2.5, 2, 8, NAN, 0, 10, 10],
        ("std", 1): [NAN, 2**0.5, 0.5**0.5, NAN, NAN, NAN, NAN, NAN, 0],
        ("median", 1): [1, 2, 2.5, 2, 8, NAN, 0, 10, 10],
        ("mean", 6): [1, 2, 2, 2, 3.5, 3.5, 3.25, 6, 7],
        ("crossings", 6): [0, 1, 1, 1, 1, 1, 1, 1, 1],
    }
    actual = compute_measures(
        [minute * MINUTE for minute in minutes], signal, list(expected)
    )
    np.testing.assert_allclose(actual.T, list(expected.values()))


def test_value_equal_to_mean_is_not_a_crossing():
    assert (
        compute_measures([0, 1, 2, 3], [0.1, NAN, 0.2, 0.3], [("crossings", 6)]).max()
        == 0
    )


def test_spike_does_not_affect_statistics_after_leaving_window():
    times = np.arange(200) * MINUTE
    signal = np.random.default_rng(0).normal(5, 1e-3, 200)
    baseline = compute_measures(times, signal, [("mean", 1), ("std", 1)])
    signal[10] = 1e18
    np.testing.assert_array_equal(
        compute_measures(times, signal, [("mean", 1), ("std", 1)])[70:], baseline[70:]
    )


def test_std_is_numerically_stable_with_large_offset():
    signal = 1e9 + np.array([0.25, 0.5, 0.75, 0.5])
    assert compute_measures([0, 1, 2, 3], signal, [("std", 1)])[-1, 0] == pytest.approx(
        statistics.stdev(signal - 1e9)
    )

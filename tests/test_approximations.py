"""Test that the approximate reports stay within their error bounds."""

import math

import numpy as np
import pytest
from loopwatch.plans.fragments_sql import SCORE_TAGS
from loopwatch.plans.readings_sql import (
    AVERAGE_DUPLICATE_READINGS,
    JOIN_READINGS_PARAMS,
)
from loopwatch.plans.score_reports import approx_score_thresholds
from loopwatch.plans.signal_reports import approx_signal_profile
from tests.comparison import run_sql


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def within_one_percent_of_rank(estimate, values, quantile):
    low = math.floor((quantile - 0.01) * len(values))
    high = math.ceil((quantile + 0.01) * len(values))
    return (
        np.sort(values)[max(low - 1, 0)]
        <= estimate
        <= np.sort(values)[min(high, len(values) - 1)]
    )


def test_approx_score_thresholds_within_error_bounds(spark, folder):
    sql = f"""SELECT tag_id, list(value) FROM inspections_calc JOIN ({SCORE_TAGS}) ON id_param_fk = tag_id
              WHERE isfinite(value) GROUP BY ALL"""
    scores = dict(row.values() for row in run_sql(sql, folder).to_pylist())
    tags = approx_score_thresholds(spark, folder).collect()
    assert {tag.tag_id: tag.n_scores for tag in tags} == {
        tag_id: len(values) for tag_id, values in scores.items()
    }
    assert all(
        within_one_percent_of_rank(tag.threshold, scores[tag.tag_id], 0.95)
        for tag in tags
    )


def test_approx_signal_profile_within_error_bounds(spark, folder):
    sql = f"""SELECT variable, list(value), count(DISTINCT ts) FROM ({JOIN_READINGS_PARAMS})
              WHERE value IS NOT NULL GROUP BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    profiles = {
        row.variable: row for row in approx_signal_profile(spark, folder).collect()
    }
    assert len(profiles) == len(expected)
    for variable, values, n_times in expected:
        profile = profiles[variable]
        assert (profile.n_values, profile.min_value, profile.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert abs(profile.n_times - n_times) <= max(2, 0.05 * n_times)
        for estimate, quantile in (
            (profile.p05, 0.05),
            (profile.p50, 0.5),
            (profile.p95, 0.95),
        ):
            assert within_one_percent_of_rank(estimate, values, quantile)

"""Tests for jobs whose results can be expressed in SQL."""

from inspect import signature

import pytest
from loopwatch.plans import (
    readings,
    score_reports,
    service,
)


@pytest.mark.parametrize(
    "job",
    [
        service.start_up_and_score,
        score_reports.rank_current_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0

"""Test the generic operators against reference implementations, and settings validation."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from loopwatch import Settings
from loopwatch.operators.lookup import BROADCAST_LIMIT_KEY, Lookup
from tests import plants
from tests.comparison import assert_same_rows

RNG = np.random.default_rng(0)
TIMES = [
    plants.LATEST_READING_TS + timedelta(hours=int(hours))
    for hours in RNG.choice([1, 1, 1, 2, 6, 31], 400).cumsum()
]
STATES = ((RNG.random(400) < np.linspace(0.02, 0.9, 400)).cumsum() % 3).tolist()


@pytest.fixture
def states(spark):
    return spark.createDataFrame(
        pa.table({"key": ["a"] * 400, "ts": TIMES, "state": STATES, "n": range(400)})
    )


def collect_sorted(df, sort_col):
    return df.toArrow().sort_by(sort_col).to_pylist()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, configure, how):
    configure(BROADCAST_LIMIT_KEY, 10)
    skewed_df = spark.range(0, 900, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 10, 4)) AS key"
    )
    lookup_df = spark.range(8).selectExpr("id % 6 AS key", "string(id) AS name")
    assert_same_rows(
        Lookup.of(lookup_df).join(skewed_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "wrong",
    [{"window_hours": ()}, {"window_hours": (1, 1)}, {"nu": 1}, {"latest_rows": 0}],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)

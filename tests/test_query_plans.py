"""Tests for physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import explode, lit

from loopwatch import Settings
from loopwatch.operators.catalog import score_tags
from loopwatch.plans import catalog, readings, score_reports, signal_reports
from loopwatch.sources.plant import Plant
from tests import plants
from tests.comparison import get_query_plan


@pytest.mark.parametrize(
    "job",
    [
        catalog.loop_signal_map,
        readings.pivot_loop_signals,
        score_reports.anomaly_episodes,
        signal_reports.operating_periods,
    ],
)
def test_plans_have_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, odd_folder, no_broadcasts, plans, job
):
    final_plan = get_query_plan(job(spark, odd_folder))
    assert not any(
        re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
        for plan in [*plans, final_plan]
    )


def test_pivot_scans_loop_signals_once_with_filter_pushdown(spark, odd_folder, plans):
    readings.pivot_loop_signals(spark, odd_folder)
    (scan_plan,) = [plan for plan in plans if "inspections" in plan]
    assert re.search(r"PushedFilters: .*In\(id_param_fk, \[1,2]", scan_plan)


@pytest.mark.parametrize("signal", [plants.SHARED_ID, 11])
def test_million_duplicate_readings_are_deduplicated_to_one_row(
    spark, tmp_path, signal
):
    plant = Plant(spark, plants.write(tmp_path, **plants.make_steady_tables(10)))
    duplicates_df = spark.range(1_000_000).select(
        lit(signal).cast("long"), lit(1.0), *[lit(plants.LATEST_READING_TS)] * 2
    )
    series = readings.load_full_history(
        plant.with_tables(inspections=plant.readings.union(duplicates_df)), Settings()
    ).series()
    assert series.rows.count() == series.packs.select(explode("times")).count() == 10
    assert not series.needs_cutting

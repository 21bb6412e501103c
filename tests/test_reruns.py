"""Tests for jobs that write to the store: persisted data, returned results and idempotency."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loopwatch.plans import catalog, readings, score_table, service
from loopwatch.plans.backfill_sql import BACKFILL_SCORES
from loopwatch.plans.scoring_sql import SCORE_INCREMENTAL
from loopwatch.sources.plant import Plant, Store
from tests import plants
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def store(spark, odd_folder, tmp_path):
    return Store.of(spark, odd_folder, tmp_path / "store")


def run(job, store):
    return job(store.spark, store.plant, store.folder)


def notices(store):
    return {(row.subject, row.reason) for row in store.notices.read().collect()}


def with_stored_models_and_tags(store, folder, **tables):
    """Write the edge-case plant dataset to a folder, using the store's current models and tags."""
    for name, table in (("saved_models", store.models), ("params_calc", store.tags)):
        tables[name] = [
            tuple(row.values()) for row in table.read().toArrow().to_pylist()
        ]
    return plants.write(folder, **{**plants.make_edge_case_tables(), **tables})


@pytest.mark.parametrize(
    "job",
    [score_table.append_new_scores, score_table.prepend_old_scores],
)
def test_append_jobs_preserve_existing_rows_and_are_idempotent(store, job):
    added_df = run(job, store)
    assert added_df.count() > 0 and run(job, store).count() == 0
    assert_same_rows(store.scores.read(), store.plant.scores.union(added_df))


def test_tag_registration_is_idempotent(store):
    expected = (
        run(catalog.register_score_tags, store)
        .withColumn("is_new", lit(False))
        .toArrow()
    )
    assert_same_rows(run(catalog.register_score_tags, store), expected)


def test_tag_ids_start_at_one_in_an_empty_catalog(spark, store):
    tags_df = catalog.register_score_tags(
        spark, Plant(spark, training_requests=store.plant.training_requests)
    )
    assert sorted((tag.id, tag.description) for tag in tags_df.collect())[:2] == [
        (1, "1B\\AS"),
        (2, "A1\\AS"),
    ]


def test_merging_landed_readings_is_idempotent(store):
    inserted_df = run(readings.merge_landed_readings, store).filter(
        "action = 'inserted'"
    )
    assert (
        run(readings.merge_landed_readings, store).filter("action = 'inserted'").count()
        == 0
        < inserted_df.count()
    )
    expected_df = store.plant.readings.drop("received_at").union(
        inserted_df.select("id_param_fk", "value", "ts")
    )
    assert_same_rows(store.readings.read().drop("received_at"), expected_df)


def test_prepend_excludes_future_scores_for_new_tag(spark, tmp_path):
    yesterday, tomorrow = (
        datetime.now(timezone.utc) + timedelta(days) for days in (-1, 1)
    )
    folder = plants.write(
        tmp_path, incoming_scores=[(1, yesterday, 1.0), (1, tomorrow, 2.0)]
    )
    assert [
        row.value for row in score_table.prepend_old_scores(spark, folder).collect()
    ] == [1.0]


def test_save_models_upserts_by_loop_name(spark, store):
    updated_df = store.plant.models.filter("loop_name = 'A1'").withColumn(
        "rho", lit(9.0)
    )
    run(catalog.save_models, store)
    saved_df = catalog.save_models(
        spark, store.plant.with_tables(saved_models=updated_df), store.folder
    )
    assert_same_rows(
        saved_df, store.plant.models.filter("loop_name <> 'A1'").union(updated_df)
    )


def test_rearchiving_overwrites_only_the_affected_day(spark, store):
    counts_before = {
        day.reading_date: day.n_rows
        for day in run(readings.archive_readings_by_day, store).collect()
    }
    single_reading_plant = store.plant.with_tables(
        inspections=store.plant.readings.filter("id_param_fk = 999")
    )
    counts_after = readings.archive_readings_by_day(
        spark, single_reading_plant, store.folder
    ).collect()
    assert {day.reading_date: day.n_rows for day in counts_after} == {
        **counts_before,
        plants.LATEST_READING_TS.date(): 1,
    }


def test_restart_after_crash_completes_registration(store, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(service, "register", lambda *_: 1 / 0)
        run(service.start_up_and_score, store)
    model_files = store.models.read().inputFiles()

    scores_df = run(service.start_up_and_score, store)
    assert {"1B", "ONE ROW"} < {
        row.loop_name for row in scores_df.collect() if not row.newly_trained
    }
    expected = run_sql(SCORE_INCREMENTAL, with_stored_models_and_tags(store, tmp_path))
    assert_same_rows(scores_df.select("id_param_fk", "dt", "value"), expected)

    assert run(service.start_up_and_score, store).count() == 0
    assert sorted(store.models.read().inputFiles()) == sorted(model_files)
    assert store.tags.read().count() == store.plant.tags.count() + 2
    assert {("loop_name NO DATA", "no data"), ("request_id 8", "reversed")} < notices(
        store
    )


def test_start_up_trains_only_loops_without_a_model(store):
    rows = run(service.start_up_and_score, store).collect()
    assert {row.loop_name for row in rows if row.newly_trained} == {
        "1B",
        "ONE ROW",
        "𝔻é",
    }
    assert all(
        row.value <= row.rho and (row.newly_trained or row.rho == 3.0) for row in rows
    )


def test_retraining_rebuilds_scores_with_the_new_models(store, tmp_path):
    rows = run(service.retrain_and_backfill, store).collect()
    requests = [
        (tag_id, tag_id, loop_name)
        for tag_id, loop_name in {(row.id_param_fk, row.loop_name) for row in rows}
    ]
    assert len(requests) == 5
    expected = run_sql(
        BACKFILL_SCORES,
        with_stored_models_and_tags(store, tmp_path, backfill_requests=requests),
    )
    assert_same_rows(store.scores.read(), expected)
    assert all(
        np.isfinite(row.value) and row.anomaly == (row.value > row.threshold)
        for row in rows
    )

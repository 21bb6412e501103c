"""Tests for Parquet tables, whose writes must be atomic regardless of where a job fails."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from loopwatch import Settings
from loopwatch.sources.folders import Folder
from loopwatch.sources.plant import Plant, Store
from loopwatch.sources.tables import PER_LOAD_LAYOUT, TableLayout, Table, keyed_layout
from tests import plants

SCHEMA = "key bigint, value bigint"
MODULO_LAYOUT = TableLayout(
    "remainder", "int", lambda: col("key").cast("int") % 4, ["key"]
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def rows(spark, keys, value):
    return spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"{value}L AS value"
    )


def content(table):
    return sorted(map(tuple, table.read().collect()))


def read_rows_from_disk(table):
    return sorted(
        map(
            tuple,
            table.spark.read.parquet(table.folder.path)
            .select("key", "value")
            .collect(),
        )
    )


def reopen_table(table):
    """Open a new Table instance at the same path, as a later run would."""
    return Table(table.spark, table.folder.path, SCHEMA, table.layout).open()


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        tmp_path / "table",
        SCHEMA,
        MODULO_LAYOUT,
        lambda: rows(spark, range(12), 0),
    )


def test_replace_rewrites_only_files_with_matching_keys(spark, table):
    original_files = set(table.open().read().inputFiles())
    table.replace(
        rows(spark, range(3, 4), 0).select("key"), rows(spark, range(3, 4), 1)
    )
    assert read_rows_from_disk(table) == [(key, int(key == 3)) for key in range(12)]
    assert len(original_files - set(table.read().inputFiles())) == 1


def test_partitions_can_be_emptied(spark, table):
    table.replace(rows(spark, range(1, 12), 0).select("key"))
    assert read_rows_from_disk(table) == [(0, 0)]


def test_failed_computation_leaves_table_unchanged(spark, table):
    failing_df = rows(spark, range(12), 1).selectExpr(
        "key", "if(key = 7, raise_error('no value'), value) AS value"
    )
    with pytest.raises(Exception, match="no value"):
        table.replace(rows(spark, range(12), 0).select("key"), failing_df)
    assert content(table.open()) == [(key, 0) for key in range(12)]


def run_with_simulated_crash(job, renames):
    """Run a job, crashing it if it attempts more than `renames` renames. Return whether it crashed."""
    original_move_to = Folder.move_to
    remaining_renames = iter(range(renames))

    def move_or_crash(source, target):
        if next(remaining_renames, None) is None:
            raise SimulatedCrash
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", move_or_crash)
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def test_interrupted_append_is_fully_visible_and_completed_on_reopen(spark, table):
    assert run_with_simulated_crash(
        partial(table.open().append, rows(spark, range(12, 24), 1)), renames=2
    )
    expected = [(key, key // 12) for key in range(24)]
    assert 12 < len(read_rows_from_disk(table)) < 24 and content(table) == expected
    assert read_rows_from_disk(reopen_table(table)) == expected == content(table)


def test_replace_is_atomic_at_every_crash_point(spark, tmp_path):
    for renames in count():
        table = Table(
            spark,
            tmp_path / str(renames),
            SCHEMA,
            MODULO_LAYOUT,
            lambda: rows(spark, range(12), 0),
        )
        table = reopen_table(table.open())
        job = partial(
            table.replace,
            rows(spark, range(2, 40), 0).select("key"),
            rows(spark, range(2, 4), 1),
        )
        crashed = run_with_simulated_crash(job, renames)
        expected = (
            [(0, 0), (1, 0), (2, 1), (3, 1)]
            if renames
            else [(key, 0) for key in range(12)]
        )
        assert content(table) == expected == read_rows_from_disk(reopen_table(table))
        if not crashed:
            break
    assert renames > 4


def test_replaced_rows_from_earlier_runs_are_backed_up(spark, table, tmp_path):
    table = reopen_table(table.open())
    for value in (1, 2):
        table.replace_partitions(rows(spark, range(12), value))
    backup_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/table.work/replaced"
    )
    assert sorted(map(tuple, backup_df.collect())) == [(key, 0) for key in range(12)]


def test_replace_matches_keys_of_narrower_type(spark, table):
    table.replace(spark.range(1, 12).selectExpr("int(id) AS key"))
    assert read_rows_from_disk(table) == [(0, 0)]


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA, PER_LOAD_LAYOUT)
    assert content(table) == []
    for load_id in ("0", "0", "1"):
        table.append(rows(spark, range(1), int(load_id)), load_id)
    assert content(table) == [(0, 0), (0, 1)]


def test_mismatched_partition_layout_is_rejected(spark, table):
    table.open()
    with pytest.raises(ValueError, match="remainder=0"):
        Table(spark, table.folder.path, SCHEMA, keyed_layout("key", 8)).append(
            rows(spark, range(1), 0)
        )


def test_small_files_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("loopwatch.sources.tables._SMALL_FILES", 3)
    for value in range(1, 8):
        reopen_table(table.open()).append(rows(spark, range(1), value))
    assert len((table.folder / "remainder=0").names()) <= 3
    assert read_rows_from_disk(table) == [(0, value) for value in range(8)] + [
        (key, 0) for key in range(1, 12)
    ]


def test_replacing_one_tag_rewrites_small_fraction_of_table(spark, tmp_path):
    timestamp_expr = "timestamp_seconds(1736121600 + id div 1000 * 1800) AS dt"
    scores_df = spark.range(1_000_000).selectExpr(
        "id % 1000 AS id_param_fk", timestamp_expr, "sin(id) AS value"
    )
    table = Store(
        Plant(spark, inspections_calc=scores_df), tmp_path, Settings(file_rows=20_000)
    ).scores.open()
    file_sizes = {
        file: file.stat().st_size for file in tmp_path.glob("*.parquet/*/*.parquet")
    }
    table.replace(
        scores_df.filter("id_param_fk = 500").select("id_param_fk").distinct()
    )
    assert (
        0
        < sum(size for file, size in file_sizes.items() if not file.exists())
        < 0.08 * sum(file_sizes.values())
    )
    assert table.read().count() == 999_000


def test_models_are_written_without_dictionary_encoding(spark, tmp_path):
    folder = plants.write(
        tmp_path, saved_models=[plants.make_model(f"A{index}") for index in range(9)]
    )
    store = Store.of(spark, folder, tmp_path / "store")
    models_df = store.plant.models
    for table in (store.models, store.model_table("compact_models")):
        table.replace(models_df.select("loop_name"), models_df)
        assert sorted(table.read().collect()) == sorted(models_df.collect())
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in tmp_path.glob("store/*_models.parquet/*/*.parquet")
    ]
    assert len(row_groups) >= 2
    assert not any(
        group.column(index).has_dictionary_page
        for group in row_groups
        for index in range(group.num_columns)
    )

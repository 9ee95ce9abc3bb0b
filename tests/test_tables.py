"""Tests for persistent tables and scratch data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelrank.errors import TableDefinitionError
from reelrank.sources import filesystem, tables
from reelrank.sources.dataset import Dataset
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import (
    new_scratch_folder,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from reelrank.sources.tables import Store
from tests.helpers import collect_sorted_rows

SCHEMA = "row_key bigint, title string"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store [1]"))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


def test_new_table_is_empty_with_declared_schema(store):
    df = store.table("movies", SCHEMA, ["row_key"]).read()
    assert (df.dtypes, df.count()) == ([("row_key", "bigint"), ("title", "string")], 0)


def test_upsert_updates_inserts_and_deletes_by_key(store, frame):
    table = store.table("movies", SCHEMA, ["row_key"])
    table.replace(frame((1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        frame((2, "B"), (4, "d"), (3, "gone")), delete_where=F.col("title") == "gone"
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "B"), (4, "d")]
    table.upsert(frame((3, None), (4, "gone")), delete_where=F.col("title") == "gone")
    assert collect_sorted_rows(store.read("movies")) == [(1, "a"), (2, "B"), (3, None)]


def test_upsert_into_empty_table_skips_deleted_rows(store, frame):
    table = store.table("movies", SCHEMA, ["row_key"])
    table.upsert(frame((1, "a"), (2, "gone")), delete_where=F.col("title") == "gone")
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_labelled_write_is_idempotent(store, frame):
    for title in ("first", "again"):
        store.table("log", SCHEMA).append(frame((1, title)), "batch-0")
    store.table("log", SCHEMA).append(frame((2, "next")), "batch-1")
    assert collect_sorted_rows(store.read("log")) == [(1, "first"), (2, "next")]
    assert collect_sorted_rows(store.table("log", SCHEMA).read(as_of="batch-0")) == [
        (1, "first")
    ]


def test_failed_write_is_not_visible_and_can_be_retried(store, frame, fail_write):
    store.publish("lists", frame((1, "old")))
    fail_write("lists")
    with pytest.raises(OSError, match="stopped"):
        store.publish("lists", frame((1, "new")), "second")
    assert collect_sorted_rows(store.read("lists")) == [(1, "old")]
    assert collect_sorted_rows(store.publish("lists", frame((1, "new")), "second")) == [
        (1, "new")
    ]


def test_reader_keeps_snapshot_when_table_is_replaced(store, frame):
    snapshot_df = store.publish("lists", frame((1, "old")))
    store.publish("lists", snapshot_df.withColumn("title", F.lit("new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]


def test_compaction_preserves_rows_and_labels_and_supersedes_old_folders(
    store, frame, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_PER_COMPACTION", 2)
    table = store.table("movies", SCHEMA, ["row_key"])
    assert table.superseded() == []
    for batch in (0, 1, 2, 0):
        table.upsert(frame((0, f"v{batch}"), (batch + 1, "new")), f"batch-{batch}")

    assert collect_sorted_rows(table.read()) == [
        (0, "v2"),
        (1, "new"),
        (2, "new"),
        (3, "new"),
    ]
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert (len(active_folders), len(table.superseded())) == (1, 3)
    assert active_folders.isdisjoint(Path(folder).name for folder in table.superseded())


def test_table_rejects_conflicting_definitions_and_invalid_writes(store, frame):
    keyed_table = store.table("keyed", SCHEMA, ["row_key"])
    unkeyed_table = store.table("plain", SCHEMA)
    for invalid_call in (
        lambda: store.table("keyed", SCHEMA, ["title"]),
        lambda: store.table("plain", "row_key int, title string"),
        lambda: keyed_table.append(frame()),
        lambda: unkeyed_table.upsert(frame()),
    ):
        with pytest.raises(TableDefinitionError):
            invalid_call()
    with pytest.raises(ValueError, match="label"):
        unkeyed_table.append(frame(), "../up")


def test_dataset_reads_table_from_first_matching_location(spark, store, awkward_dir):
    schema = "note string, title string, movie_id int, row_key int"
    store.publish("movies", create_literal_df(spark, [("x", "Only", 5, 1)], schema))
    dataset = Dataset(spark, [store.folder, awkward_dir])
    assert collect_sorted_rows(dataset.movies) == [(1, 5, "Only")]
    assert not dataset.ratings.isEmpty()
    with pytest.raises(FileNotFoundError, match="ratings"):
        Dataset(spark, store.folder).table("ratings")


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_dir = new_scratch_folder(spark)
    with scratch_scope(spark):
        inner_dir = new_scratch_folder(spark)
        outer_df = materialize(materialize(spark.range(3), inner_dir), outer_dir)
    assert inner_dir.startswith(get_shared_folder(spark))
    assert not filesystem.exists(spark, inner_dir)
    assert outer_df.count() == 3


def test_release_deletes_only_auto_generated_folders(spark, tmp_path):
    auto_path_df = materialize(spark.range(3))
    explicit_path_df = materialize(spark.range(3), str(tmp_path / "given"))
    scratch_file = auto_path_df.inputFiles()[0]
    release(auto_path_df)
    assert not filesystem.exists(spark, scratch_file)
    with pytest.raises(KeyError):
        release(explicit_path_df)
    assert explicit_path_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

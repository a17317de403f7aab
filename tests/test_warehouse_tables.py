"""Tests for atomic writes to warehouse tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows
from touchline.operators.relational import create_literal_df
from touchline.sources import warehouse as storage
from touchline.sources.scratch import shared_folder


def rows(spark, *values):
    return create_literal_df(spark, values, "v string, k int")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("marts", "t")
    table.replace(rows(spark, ("old", 1)))
    snapshot_df = table.read()
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, 'new', raise_error('stopped')) AS v", "1 AS k"
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.merge(failing_df, ["k"]),
    ):
        with pytest.raises(Exception, match="stopped"):
            write()
        assert_rows(table.read(), [("old", 1)])

    table.replace(table.read().selectExpr("upper(v) AS v", "k"))
    assert_rows(table.read(), [("OLD", 1)])
    assert_rows(snapshot_df, [("old", 1)])


def test_merge_replaces_all_rows_per_key_and_survives_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MERGES_BEFORE_REWRITE", 3)
    table = warehouse.table("marts", "t")
    table.merge(rows(spark, ("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", None)), ["k"])
    table.merge(rows(spark, ("f", 1), ("g", 4), ("g", 4)), ["k"])
    table.merge(
        rows(spark, ("h", 1)), ["k"], also_remove=rows(spark, ("", 1), ("", 2), ("", 3))
    )
    table.merge(rows(spark, ("i", 3)), ["k"])
    expected = [("h", 1), ("i", 3), ("g", 4), ("g", 4), ("e", None)]
    assert_rows(table.read(), expected)
    assert table.unused_paths() == []

    table.merge(rows(spark), ["k"])
    assert_rows(table.read(), expected)
    assert [Path(path).name for path in table.unused_paths()] == [
        f"_version={n}" for n in (1, 2, 3, 4)
    ]


def test_merge_rejects_mismatched_columns(spark, warehouse):
    table = warehouse.table("marts", "t")
    table.replace(rows(spark))
    with pytest.raises(ValueError, match="columns"):
        table.merge(rows(spark, ("a", 1)).selectExpr("k"), ["k"])


def test_clean_drops_all_tables_without_deleting_files(spark, warehouse):
    warehouse.store("staging", "a", rows(spark, ("x", 1), ("y", 2)))
    warehouse.store("marts", "b", rows(spark))
    assert_rows(warehouse.row_counts(), [("marts", "b", 0), ("staging", "a", 2)])

    warehouse.clean()
    assert_rows(warehouse.row_counts(), [])
    with pytest.raises(storage.MissingTableError):
        warehouse.read("staging", "a")
    assert [Path(path).is_dir() for path in warehouse.unused_paths()] == [True, True]


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(shared_folder(session)).is_dir()
    assert shared_folder(session) == checkpoint_dirs[1]


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))

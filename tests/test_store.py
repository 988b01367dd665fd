"""Tests for commit visibility and cleanup of output and scratch directories."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error

from canopygrid import Store, release_scratch, scratch
from canopygrid.layouts import ClusteredTable, PartitionedTable
from canopygrid.scratch import CHECKPOINT_SETTING, materialise, new_scratch_path
from tests.compare import collect_sorted_rows


def test_writes_are_invisible_until_commit(spark, tmp_path):
    Store(spark, tmp_path).publish(a=spark.range(1))
    writer = Store(spark, tmp_path)
    writer.put_all(a=spark.range(2), b=spark.range(3))

    reader = Store(spark, tmp_path)
    assert (reader.names, reader.read("a").count()) == (["a"], 1)
    with pytest.raises(FileNotFoundError):
        reader.read("b")
    writer.commit()
    assert [Store(spark, tmp_path).read(name).count() for name in "ab"] == [2, 3]


def test_publish_is_atomic_across_tables(spark, tmp_path):
    failing_df = spark.range(1).select(raise_error("no good").cast("int").alias("id"))
    with pytest.raises(Exception, match="no good"):
        Store(spark, tmp_path).publish(a=spark.range(1), b=failing_df)
    assert Store(spark, tmp_path).names == []


def test_conflicting_commit_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert Store(spark, tmp_path).notes == {"writer": "first"}


def test_changed_inputs_invalidate_only_resumed_table(spark, tmp_path):
    output_dir = tmp_path / "run [1] {*}"
    Store(spark, output_dir).resuming(["old"]).publish(
        a=spark.range(1), b=spark.range(2)
    )
    assert Store(spark, output_dir).resuming(["old"], "a").names == ["a", "b"]
    resumed_store = Store(spark, output_dir).resuming(["new"], "a")
    assert (resumed_store.names, resumed_store.read("b").count()) == (["b"], 2)


def test_read_id_scans_single_partition(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(
        rows=ClusteredTable(
            spark.range(400).selectExpr("id % 40 AS key", "id"), ["key"]
        )
    )
    result_df = store.read_id("rows", 7)
    assert collect_sorted_rows(result_df) == [(7, i) for i in range(7, 400, 40)]
    assert (
        len({Path(file).parent for file in result_df.inputFiles()})
        == 1
        < len(store.folders("rows"))
    )


def test_drop_ids_rewrites_only_affected_partition(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(rows=ClusteredTable(spark.range(40), ["id"]))
    dirs_before = set(store.folders("rows"))
    store.drop_ids("rows", spark.range(39, 40))
    assert len(dirs_before - set(store.folders("rows"))) == 1
    assert collect_sorted_rows(store.read("rows")) == [(i,) for i in range(39)]


def test_detached_partition_can_be_published_as_new_table(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.put("even", PartitionedTable(spark.range(4), col("id") % 2))
    store.publish(odd=store.take_out("even", [1]))
    assert collect_sorted_rows(Store(spark, tmp_path).read("even")) == [(0,), (2,)]
    assert collect_sorted_rows(Store(spark, tmp_path).read("odd")) == [(1,), (3,)]
    assert [partition_dir.name for partition_dir in tmp_path.glob("even/*/part=*")] == [
        "part=0"
    ]


def test_cleanup_removes_only_stale_files_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    Store(spark, tmp_path).publish(a=spark.range(1).coalesce(1))
    existing_paths = set(tmp_path.rglob("*"))
    store = Store(spark, tmp_path)
    for _ in range(4):
        store.publish(a=ClusteredTable(spark.range(1), ["id"]))
    assert all(path.exists() for path in existing_paths)
    assert len(set(tmp_path.glob("a/*")) - existing_paths) == 2


def test_scratch_tables_remain_in_checkpoint_dir_until_released(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    (checkpoint_dir / "someone else's").mkdir()
    materialised_df = materialise(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialised_df.inputFiles()
    ]
    assert all(file.is_relative_to(checkpoint_dir) and file.exists() for file in files)
    release_scratch(spark)
    assert not any(file.exists() for file in files)
    assert (checkpoint_dir / "someone else's").exists()


def test_local_mode_without_checkpoint_dir_falls_back_to_warehouse(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.sql.warehouse.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark)

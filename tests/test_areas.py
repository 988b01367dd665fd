"""Tests for area-partitioned tables: I/O scales with the update, and stale files are removed."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from canopygrid import Store
from canopygrid.areas import PARTITION_ROWS_SETTING, AreaPartitionedTable
from canopygrid.scratch import CHECKPOINT_SETTING
from canopygrid.streaming.points import stream_cell_grid
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import make_lidar_points, write_table

CELL_KEY_COLUMNS = ("tile_id", "cx", "cy")


@pytest.fixture
def small_parts(spark):
    session = spark.newSession()
    session.conf.set(PARTITION_ROWS_SETTING, "1000")
    return session


def cells(spark, start: int, end: int) -> DataFrame:
    """Generate cells for a single elongated tile, with 64 cells per area."""
    return (
        spark.range(start, end)
        .selectExpr("1L", "id DIV 8 * 32", "id % 8 * 32")
        .toDF(*CELL_KEY_COLUMNS)
    )


def count_parquet_rows(folders: set[str]) -> int:
    return sum(
        pq.read_table(folder.removeprefix("file:")).num_rows for folder in folders
    )


def test_small_upsert_io_is_independent_of_table_size(small_parts, tmp_path):
    updates = cells(small_parts, 3000, 3012).selectExpr("tile_id", "cx", "cy + 1 AS cy")
    io_counts = []
    for size in (10_000, 100_000):
        store = Store(small_parts, tmp_path / str(size))
        AreaPartitionedTable(store, "cells", CELL_KEY_COLUMNS).upsert(
            cells(small_parts, 0, size), DataFrame.distinct
        )
        store.commit()

        store = Store(small_parts, tmp_path / str(size))
        table = AreaPartitionedTable(store, "cells", CELL_KEY_COLUMNS)
        folders_before = set(store.folders("cells"))
        n_read = table.read_near(updates).count()
        table.upsert(updates, DataFrame.distinct)
        io_counts.append(
            (n_read, count_parquet_rows(set(store.folders("cells")) - folders_before))
        )
        assert_same_rows(
            store.read("cells"), cells(small_parts, 0, size).union(updates)
        )
    assert io_counts[0] == io_counts[1]
    assert io_counts[0][0] + 12 == io_counts[0][1] < 5000


def test_append_splits_partitions_and_keeps_rows_readable(small_parts):
    store = Store(small_parts)
    table = AreaPartitionedTable(store, "cells", CELL_KEY_COLUMNS)
    for batch_id in range(12):
        table.append(
            cells(small_parts, 0, 6000).filter(f"pmod(hash(cx, cy), 12) = {batch_id}")
        )
    assert_same_rows(store.read("cells"), cells(small_parts, 0, 6000))
    assert len(store.parts("cells")) > 2
    assert (
        max(
            len(store.folders("cells", {partition}))
            for partition in store.parts("cells")
        )
        <= 8
    )
    for start in range(0, 6000, 1500):
        expected = cells(small_parts, start, start + 64)
        assert expected.subtract(table.read_near(expected)).isEmpty()


def test_rejects_table_not_partitioned_by_area(spark):
    store = Store(spark)
    store.put("cells", cells(spark, 0, 1))
    with pytest.raises(ValueError, match="not stored by area"):
        AreaPartitionedTable(store, "cells", CELL_KEY_COLUMNS)


def test_streaming_cleans_up_scratch_tables_and_stale_files(spark, tmp_path):
    for batch_id in range(20):
        write_table(
            tmp_path / "in" / f"{batch_id}.parquet",
            "lidar_points",
            make_lidar_points(1, {(0, 0): 1.0}),
        )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.glob("*/*"))
    source = {"lidar_points": tmp_path / "in"}
    grid = stream_cell_grid(spark, source, tmp_path / "out", files_per_batch=1)
    assert collect_sorted_rows(grid, "n_points") == [(40,)]
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert len(list((tmp_path / "out" / "cells").iterdir())) == 2

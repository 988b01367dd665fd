"""Tests for gap filling: block boundaries, multiple rounds per commit, and checkpoint recovery."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest

from canopygrid import Store
from canopygrid.operators import fill
from canopygrid.operators.cells import TILE_KEYS, TILE_CELL_KEYS, cell_grid
from canopygrid.operators.fill import GRID_TABLE, fill_from_adjacent
from canopygrid.operators.growth import propagate_ground
from canopygrid.plans import (
    gap_filling,
    gap_filling_sql,
    height_rasters,
    height_rasters_sql,
)
from canopygrid.sources.tables import read_table
from tests.brute_force import OFFSETS_8_CONNECTED, beside
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import make_lidar_points, write_tables


@pytest.fixture
def heights() -> dict:
    """Return random heights around a null gap three cells deep, plus one isolated null cell."""
    rng = random.Random(6)
    cells = [
        cell for cell in itertools.product(range(-5, 6), repeat=2) if rng.random() < 0.9
    ]
    known_heights = {
        cell: rng.randrange(40) / 4 for cell in cells if max(map(abs, cell)) > 2
    }
    return dict.fromkeys([*cells, (30, 30)]) | known_heights


@pytest.fixture
def source(heights, tmp_path):
    return write_tables(tmp_path / "tables", lidar_points=make_lidar_points(1, heights))


def compute_expected_fill(heights: dict) -> list[tuple]:
    filled = {
        cell: (height, 0) for cell, height in heights.items() if height is not None
    }
    for round_number in range(1, len(heights)):
        neighbour_heights = {
            cell: [
                filled[neighbour][0]
                for neighbour in beside(cell, OFFSETS_8_CONNECTED)
                if neighbour in filled
            ]
            for cell in heights.keys() - filled.keys()
        }
        filled |= {
            cell: (statistics.median(values), round_number)
            for cell, values in neighbour_heights.items()
            if values
        }
    return [(1, *cell, *filled.get(cell, (None, None))) for cell in sorted(heights)]


@pytest.mark.parametrize("rounds_per_commit", [1, 2, 7])
def test_fill_is_independent_of_block_size_and_commit_interval(
    spark, heights, source, rounds_per_commit
):
    cells = cell_grid(read_table(spark, source, "lidar_points")).select(
        *TILE_CELL_KEYS, "height"
    )
    store = Store(spark)
    expected = compute_expected_fill(heights)
    filled = fill_from_adjacent(
        cells, TILE_KEYS, store, rounds_per_commit=rounds_per_commit, block_size=4
    )
    assert collect_sorted_rows(filled) == expected
    for round_number, n_null in enumerate(store.notes["null_heights"]):
        assert n_null == sum(
            row[-1] is None or row[-1] > round_number for row in expected
        )


@pytest.mark.parametrize("resumed_with", [1, 5])
def test_deep_gap_fill_processes_only_cells_near_frontier(
    spark, tmp_path, monkeypatch, stopping, resumed_with
):
    monkeypatch.setattr(fill, "COMMITS_PER_PARTING", 3)
    gap_cells = itertools.product(range(-5, 7), range(2))
    heights = dict.fromkeys([*gap_cells, (90, 90)]) | {(-5, 0): 1.0, (-5, 1): 4.0}
    rows = [(1, *cell, height) for cell, height in heights.items()]
    cells = spark.createDataFrame(rows, "tile_id long, cx long, cy long, height double")
    with stopping(7):
        fill_from_adjacent(cells, TILE_KEYS, Store(spark, tmp_path))

    store = Store(spark, tmp_path)
    expected = compute_expected_fill(heights)
    assert store.notes["n_distant"] == sum(cx >= 3 for cx, _ in heights)
    filled = fill_from_adjacent(cells, TILE_KEYS, store, rounds_per_commit=resumed_with)
    assert collect_sorted_rows(filled) == expected
    for round_number, n_null in enumerate(store.notes["null_heights"]):
        assert n_null == sum(
            row[-1] is None or row[-1] > round_number for row in expected
        )


def test_ground_model_is_independent_of_block_size(spark, source):
    cells = cell_grid(read_table(spark, source, "lidar_points"))
    expected = run_sql(gap_filling_sql.GROUND_MODEL, source)
    assert_same_rows(propagate_ground(cells, 5, block_size=4), expected)


@pytest.mark.parametrize(
    ("job", "sql", "subfolder"),
    [
        (gap_filling.neighbour_fill, gap_filling_sql.ADJACENT_FILL, ""),
        (gap_filling.scan_order_fill, gap_filling_sql.SCAN_ORDER_FILL, ""),
        (
            height_rasters.point_cloud_to_filled_raster,
            height_rasters_sql.FILLED_RASTER,
            "checkpoint",
        ),
    ],
    ids=["adjacent", "scan order", "raster"],
)
def test_interrupted_fill_resumes_from_last_commit(
    spark, heights, source, tmp_path, stopping, caplog, job, sql, subfolder
):
    output = tmp_path / "out"
    with stopping(3):
        job(spark, source, output)
    checkpoint = Store(spark, output / subfolder)
    n_null = checkpoint.read(GRID_TABLE).filter("height IS NULL").count()
    assert checkpoint.notes["null_heights"] == [
        list(heights.values()).count(None),
        n_null,
    ]

    with caplog.at_level("INFO", "canopygrid.operators.fill"):
        resumed = job(spark, source, output)
    assert caplog.messages[0].startswith("fill round 2:")
    assert_same_rows(resumed, run_sql(sql, source))

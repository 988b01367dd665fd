"""Tests for gaps and stands spanning many blocks and block groups, checked against flood fill."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from canopygrid import Store
from canopygrid.operators import outlines
from canopygrid.operators.components import component_roots, local_component_roots
from canopygrid.operators.crowns import find_crowns
from canopygrid.operators.outlines import find_stands
from canopygrid.operators.regions import find_gaps
from canopygrid.plans.common_sql import MOSAIC
from canopygrid.plans.mosaics import vegetation_polygons
from tests.brute_force import (
    OFFSETS_4_CONNECTED,
    OFFSETS_8_CONNECTED,
    Cell,
    beside,
    is_inside,
    find_connected_components,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

GRID_CELLS = list(itertools.product(range(-14, 14), repeat=2))
TALL_PIXELS_SCHEMA = "site_id bigint, grid_col bigint, grid_row bigint, code int"


def get_covered_pixels(wkt: str) -> set[Cell]:
    """Validate a WKT polygon and return the (east, north) indices of its half-metre pixels."""
    ring_texts = re.findall(r"\(([^()]+)\)", wkt)
    rings = [
        [tuple(2 * float(v) for v in p.split()) for p in text.split(",")]
        for text in ring_texts
    ]
    assert wkt.startswith("POLYGON((")
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in rings
    )
    xs, ys = (range(int(min(axis)), int(max(axis))) for axis in zip(*rings[0]))
    return {(x, y) for x in xs for y in ys if is_inside(x + 0.5, y + 0.5, rings)}


def compute_expected_stands(site_id: int, height_codes: dict[Cell, int]) -> list[tuple]:
    return [
        (
            site_id,
            *(index / 2 + 0.25 for index in min(stand)),
            len(stand),
            max(height_codes[pixel] for pixel in stand),
            sum(
                neighbour not in stand
                for pixel in stand
                for neighbour in beside(pixel, OFFSETS_4_CONNECTED)
            )
            / 2,
            stand,
        )
        for stand in sorted(
            find_connected_components(height_codes, OFFSETS_4_CONNECTED), key=min
        )
    ]


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_local_component_root_is_min_node_id(edges):
    expected = list(range(12))
    for a, b in edges * len(edges):
        expected[a] = expected[b] = min(expected[a], expected[b])
    assert (
        local_component_roots(12, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_chain_resolves_to_min_node_id_per_group(spark):
    chain = random.Random(1).sample(range(12), 12)
    edges = [(1, max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (2, 9, 5)
    ]
    roots_df = component_roots(
        spark.createDataFrame(edges, "site int, node int, root int"), "site"
    )
    assert collect_sorted_rows(roots_df) == [(1, node, 0) for node in range(1, 12)] + [
        (2, 9, 5)
    ]


def test_gaps_are_merged_across_blocks(spark):
    rng = random.Random(2)
    heights = {
        cell: rng.choice((None, 1.0)) for cell in GRID_CELLS if rng.random() < 0.8
    }
    rows = [(1, *cell, height) for cell, height in heights.items()]
    cells_df = spark.createDataFrame(
        rows, "tile_id bigint, cx bigint, cy bigint, height double"
    )

    expected = []
    for gap in find_connected_components(
        [cell for cell in heights if heights[cell] is None], OFFSETS_8_CONNECTED
    ):
        neighbours = {
            neighbour for cell in gap for neighbour in beside(cell, OFFSETS_8_CONNECTED)
        }
        extents = [max(axis) - min(axis) + 1 for axis in zip(*gap)]
        expected.append(
            (1, *min(gap), len(gap), *extents, len(neighbours & heights.keys() - gap))
        )
    assert collect_sorted_rows(find_gaps(cells_df, block_size=4)) == sorted(expected)


@pytest.fixture
def forest() -> dict[Cell, int]:
    rng = random.Random(4)
    return {
        pixel: rng.randrange(73, 256) for pixel in GRID_CELLS if rng.random() < 0.65
    }


def test_stand_polygons_match_connected_components(spark, forest):
    tall_pixels_df = spark.createDataFrame(
        [(1, x, -1 - y, c) for (x, y), c in forest.items()], TALL_PIXELS_SCHEMA
    )
    actual = collect_sorted_rows(find_stands(tall_pixels_df, block_size=5))
    assert [
        (*row[:-1], get_covered_pixels(row[-1])) for row in actual
    ] == compute_expected_stands(1, forest)


def test_split_stands_stay_within_blocks_and_preserve_pixels(spark, forest):
    tall_pixels_df = spark.createDataFrame(
        [(1, x, -1 - y, c) for (x, y), c in forest.items()], TALL_PIXELS_SCHEMA
    )
    fragments = [
        get_covered_pixels(r.wkt)
        for r in find_stands(tall_pixels_df, whole=False, block_size=5).collect()
    ]
    assert sorted(itertools.chain(*fragments)) == sorted(forest)
    assert all(
        len({(x // 5, y // 5) for x, y in fragment}) == 1 for fragment in fragments
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_vegetation_polygons_match_tall_mosaic_pixels(spark, tables, request, tmp_path):
    source = request.getfixturevalue(tables)
    codes_by_site: dict[int, dict[Cell, int]] = {}
    for row in run_sql(
        f"WITH {MOSAIC} FROM mosaic WHERE code >= 73", source
    ).to_pylist():
        pixel = (int(row["x"] // 0.5), int(row["y"] // 0.5))
        codes_by_site.setdefault(row["site_id"], {})[pixel] = row["code"]

    actual = collect_sorted_rows(vegetation_polygons(spark, source, tmp_path))
    expected = [
        stand
        for site_id in sorted(codes_by_site)
        for stand in compute_expected_stands(site_id, codes_by_site[site_id])
    ]
    assert [(*row[:-1], get_covered_pixels(row[-1])) for row in actual] == expected
    assert Store(spark, tmp_path).notes["srid"] == 28992


def test_large_stand_aggregates_only_corner_vertices(spark, monkeypatch):
    chain_sizes = []
    original_with_regions = outlines.with_regions

    def spy_with_regions(fragments_df, *args):
        chain_sizes.append(
            fragments_df.selectExpr("sum(size(flatten(chains)))").first()[0]
        )
        return original_with_regions(fragments_df, *args)

    monkeypatch.setattr(outlines, "with_regions", spy_with_regions)
    tall_pixels_df = spark.range(600 * 600).selectExpr(
        "1L", "id % 600", "-1 - id DIV 600", "80"
    )
    (stand,) = find_stands(
        tall_pixels_df.toDF("site_id", "grid_col", "grid_row", "code")
    ).collect()
    assert stand.wkt == "POLYGON((0.0 0.0,300.0 0.0,300.0 300.0,0.0 300.0,0.0 0.0))"
    assert chain_sizes == [20]


def test_crowns_are_independent_of_block_boundaries(spark):
    rng = random.Random(3)
    pixels = [
        (1, x, y, rng.choice([80, 80, 90, 200]))
        for x, y in GRID_CELLS
        if rng.random() < 0.4
    ]
    ridge_pixels = [(2, x, 0, 80) for x in range(100)]
    tall_pixels_df = spark.createDataFrame(pixels + ridge_pixels, TALL_PIXELS_SCHEMA)
    crowns_df = find_crowns(tall_pixels_df, 1.5, block_size=4)
    assert_same_rows(crowns_df, find_crowns(tall_pixels_df, 1.5))
    assert collect_sorted_rows(
        crowns_df.filter("site_id = 2"), "x", "y", "crown_area"
    ) == [(0.25, -0.25, 25)]

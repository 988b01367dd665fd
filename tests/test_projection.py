"""Tests for reprojecting boundaries from longitude/latitude to the projected CRS."""

from __future__ import annotations

import math

import pytest
from canopygrid.plans.cropping import crop_with_degree_shapes
from tests.brute_force import is_inside
from tests.compare import collect_sorted_rows
from tests.tables import (
    make_feature_collection,
    header,
    polygon,
    rectangle,
    write_tables,
)

# Church towers in Amersfoort, Amsterdam and Groningen, with their published grid coordinates.
REFERENCE_POINTS = {
    (5.38720621, 52.15517440): (155000.000, 463000.000),
    (4.88352559, 52.37453253): (120700.723, 487525.501),
    (6.56820053, 53.21938317): (233883.131, 582065.167),
}
COORDS_IN_DEGREES = [*REFERENCE_POINTS, next(iter(REFERENCE_POINTS))]
COORDS_IN_METRES = [REFERENCE_POINTS[lon_lat] for lon_lat in COORDS_IN_DEGREES]


@pytest.fixture
def shapes() -> list[tuple]:
    return [
        (
            1,
            1,
            "degrees.geojson",
            make_feature_collection(polygon(COORDS_IN_DEGREES), crs=None),
        ),
        (
            2,
            1,
            "grid.geojson",
            make_feature_collection(None, polygon(rectangle(0.1, 0.2, 3, 4))),
        ),
        (
            3,
            1,
            "utm.geojson",
            make_feature_collection(polygon(COORDS_IN_METRES), crs="EPSG:32631"),
        ),
        (4, 1, "empty.geojson", None),
    ]


def test_crop_with_geographic_shape_matches_projected_shape(spark, shapes, tmp_path):
    west, north, size = 154_990, 463_012, 40
    pixel_coords = [(row, column) for row in range(size) for column in range(size)]
    source = write_tables(
        tmp_path,
        crop_shapes=shapes,
        height_rasters=[header(1, 1, west, north, size, size)],
        height_pixels=[
            (1, row, column, 1 + row + column) for row, column in pixel_coords
        ],
    )
    actual = set(collect_sorted_rows(crop_with_degree_shapes(spark, source)))

    required_pixels, allowed_pixels = set(), set()
    for row, column in pixel_coords:
        x, y = west + column / 2 + 0.25, north - row / 2 - 0.25
        inside_flags = [
            is_inside(x, y + offset, [COORDS_IN_METRES]) for offset in (-0.5, 0.5)
        ]
        for pixels, predicate in ((required_pixels, all), (allowed_pixels, any)):
            if predicate(inside_flags):
                pixels.add((1, x, y, 1 + row + column))
    assert len(required_pixels) > 400
    assert required_pixels <= actual <= allowed_pixels

"""Unit tests for column expressions, using literal inputs."""

from __future__ import annotations

import fnmatch
import itertools
import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct, unix_seconds

from canopygrid.functions import affine, arrays, bands, heights, numeric, paths


@pytest.fixture
def apply(spark):
    """Evaluate a column on rows of the given schema, keeping their order."""

    def evaluate(column, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(column).collect()
        ]

    return evaluate


def test_snap_to_cell_rounds_half_to_even(apply):
    actual = apply(
        heights.snap_to_cell("x"), "x double", [0.5, 1.5, 2.5, -0.4, -0.5, -1.5, 2.51]
    )
    assert actual == [0, 2, 2, 0, 0, -2, 3]


def test_non_finite_values_become_null(apply):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert apply(numeric.finite_or_null("z"), "z double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_height_is_zero_without_vegetation_and_null_without_ground(apply):
    elevations = [(None, 3.0), (None, None), (9.0, None), (9.0, 3.0), (1.0, 3.0)]
    actual = apply(
        heights.vegetation_height("top", "ground"),
        "top double, ground double",
        elevations,
    )
    assert actual == [0, 0, None, 6, -2]


def test_encode_height_ignores_sign_and_saturates(apply):
    metres = [0.0, 1.0, -1.0, 0.0001, 12.25, 25.3, 1e300, None]
    actual = apply(heights.encode_height("m"), "m double", metres)
    assert actual == [1, 51, 51, 2, 178, 255, 255, None]


def test_height_codes_round_trip(apply):
    reencoded = heights.encode_height(heights.decode_height("code"))
    assert apply(reencoded, "code int", range(256)) == [None, *range(1, 256)]


@pytest.mark.parametrize("share", [0, 0.25, 0.5, 0.9, 1])
def test_percentile_interpolates_like_numpy(apply, share):
    rows = [
        [7.0],
        [1.0, 2.0],
        [1.0, 2.0, 4.0],
        [-3.0, 0.0, 0.0, 0.5, 8.0, 8.0, 9.0, 30.0],
    ]
    actual = apply(arrays.percentile("a", share), "a array<double>", [*rows, []])
    assert actual == pytest.approx([*(np.quantile(row, share) for row in rows), None])


def test_fixed_length_median_sorts_missing_values_last(apply):
    rows = [[float(value) for value in range(1, size + 1)] for size in (8, 5, 4, 0)]
    assert apply(arrays.median("a", slots=8), "a array<double>", rows) == [
        4.5,
        4.5,
        None,
        None,
    ]


def test_array_functions_reject_invalid_arguments(spark):
    with pytest.raises(TypeError):
        arrays.sorted_values(["height", 3.0])
    with pytest.raises(ValueError):
        arrays.percentile("heights", 1.5)


def test_densify_fills_gaps_with_zeros(apply):
    schema = "e array<struct<place: int, value: int>>"
    actual = apply(
        arrays.densify("e", lit(3), repeat=2), schema, [[], [(1, 5)], [(0, 4), (2, 6)]]
    )
    assert actual == [[0, 0, 0, 0, 0, 0], [0, 0, 5, 5, 0, 0], [4, 4, 0, 0, 6, 6]]


@pytest.mark.parametrize("sample_type", [np.uint8, np.uint16])
def test_wrapped_ndvi_matches_numpy_unsigned_arithmetic(apply, sample_type):
    limits = np.iinfo(sample_type)
    pairs = list(itertools.product([0, 1, 50, 100, 156, 200, limits.max], repeat=2))
    red, infrared = np.array(pairs, sample_type).T
    scaled = (infrared - red) / (infrared + red + bands.NDVI_EPSILON) * 255
    actual = apply(bands.ndvi_wrapped_byte(lit(limits.bits)), "b3 int, b4 int", pairs)
    assert actual == (scaled.astype(np.int64) % 256).tolist()


def test_clamped_ndvi_does_not_wrap(apply):
    pairs = [(50, 100), (100, 50), (0, 0), (5, None)]
    assert apply(bands.ndvi_clamped_byte(bands.ndvi()), "b3 int, b4 int", pairs) == [
        84,
        0,
        0,
        None,
    ]


def test_stretch_clamps_and_returns_null_for_zero_range(apply):
    rows = [
        (0, 10, 520),
        (11, 10, 520),
        (13, 10, 520),
        (999, 10, 520),
        (7, 7, 7),
        (None, 0, 9),
    ]
    actual = apply(bands.stretch("v", "lo", "hi"), "v int, lo int, hi int", rows)
    assert actual == [0, 0, 2, 255, None, None]


@pytest.mark.parametrize(
    "pattern", ["*[!HN1].LAZ", "201[8|9]*cropped.tif", "*.tif", "a?c*", "*"]
)
def test_glob_matching_agrees_with_fnmatch(apply, pattern):
    names = [
        "t2.LAZ",
        "t1.LAZ",
        ".LAZ",
        "t2.laz",
        "t2.LAZ\n",
        "201|cropped.tif",
        "a.c (é).tif",
    ]
    actual = apply(
        paths.name_matches(pattern), "file_path string", [f"/x.tif/{n}" for n in names]
    )
    assert actual == [fnmatch.fnmatchcase(name, pattern) for name in names]


def test_acquisition_time_requires_valid_timestamp_prefix(apply):
    names = [
        "/s/20200229_235959_a.tif",
        "20190229_000000.tif",
        "20190101_000060",
        "x20190101_0000",
    ]
    leap_day = datetime(2020, 2, 29, 23, 59, 59, tzinfo=timezone.utc).timestamp()
    actual = apply(unix_seconds(paths.acquisition_time()), "file_path string", names)
    assert actual == [leap_day, None, None, None]


def test_pixel_centre_round_trips_through_rotated_transform(apply):
    affine_fields = ", ".join(f"{coefficient}: double" for coefficient in "abcdef")
    schema = f"pix_row int, pix_col int, affine struct<{affine_fields}>"
    pixels = list(itertools.product([0, 1, 4000], repeat=2))
    rows = [(*pixel, (0.6, 0.3, 91000.1, 0.35, -0.7, 440000.9)) for pixel in pixels]
    round_tripped = affine.containing_pixel(*affine.pixel_centre().values())
    assert [
        tuple(row) for row in apply(struct(*round_tripped.values()), schema, rows)
    ] == pixels

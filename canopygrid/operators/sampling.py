"""Sample satellite pixels at point locations.

Points have a ``site_id``, ``x`` and ``y``. They are first matched to the scenes that cover them,
and each scene's affine transform then gives the single pixel to join with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    unix_seconds,
)
from pyspark.sql.types import StructType

from canopygrid.functions import affine
from canopygrid.functions.bands import is_valid_pixel
from canopygrid.functions.numeric import floor_div
from canopygrid.functions.paths import acquisition_time
from canopygrid.joins import join_dimension
from canopygrid.lots import (
    SHARD_COLUMN,
    shard_count,
    map_shards,
    combine_by_key,
    sort_table,
    runs,
)
from canopygrid.operators.boxes import BOX, points_in_boxes
from canopygrid.operators.scenes import SCENE_PIXEL_KEY, deduplicate_pixels
from canopygrid.schemas import BANDS
from canopygrid.scratch import materialise
from canopygrid.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

# Points and pixels are co-partitioned by square map patches of this many metres per side.
_PATCH_METRES = 32.0
_PATCH_KEY = ("site_id", "patch_x", "patch_y")
# Patches are assigned to shards round-robin along y, and with this stride along x.
_PATCH_X_MULTIPLIER = 7919
# Pad each pixel's bounding box by this fraction so that rounding can't drop points on its edge.
_PIXEL_MARGIN = 1e-6

# The scene sort key allows this many scenes per acquisition time and sorts undated scenes last.
_SCENES_PER_SECOND = 2**25
_UNDATED_SORT_KEY = 2**62

_COPIES_PER_BATCH = 10_000
_AXES = ("row", "col")


def sample_scenes(points: DataFrame, scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """Join each point to the valid pixel that contains it in each of its site's scenes."""
    boxes = scenes.withColumns(affine.footprint()).select(
        "scene_id", "site_id", "affine", *BOX
    )
    covered_points = points_in_boxes(points, boxes, ["site_id"], per_side=4)
    keyed_points = covered_points.withColumns(affine.containing_pixel("x", "y")).drop(
        "affine"
    )
    return keyed_points.join(_get_observed_pixels(pixels), list(SCENE_PIXEL_KEY))


def with_latest_pixel(
    points: DataFrame, scenes: DataFrame, pixels: DataFrame
) -> DataFrame:
    """Add the ``scene_id`` and bands of the latest valid pixel at each point, or nulls if none.

    Scenes without an acquisition time count as oldest, and ties go to the lowest id. Points and
    pixels are co-partitioned by map patch and matched within each task. A point is thus shuffled
    once however many scenes cover it, and duplicates are shuffled as a single row with a count.
    """
    valid_pixels = (
        pixels.filter(is_valid_pixel())
        .select(*SCENE_PIXEL_KEY, *BANDS)
        .dropna(subset=SCENE_PIXEL_KEY)
    )
    # Adding zero normalises -0.0 to 0.0, as Spark's own grouping does.
    doubles = {
        name: col(name) + 0.0 for name, dtype in points.dtypes if dtype == "double"
    }
    patch_columns = {f"patch_{axis}": floor_div(axis, _PATCH_METRES) for axis in "xy"}
    keyed_points = points.withColumns(
        doubles | patch_columns | {"copies": lit(1).cast("bigint")}
    )
    patches = materialise(keyed_points.groupBy(*_PATCH_KEY).count())
    candidate_scenes = materialise(
        _join_candidate_scenes(patches.drop("count"), scenes, valid_pixels)
    )

    n_points = patches.agg(F.sum("count")).first()[0] or 0
    n_shards = shard_count(points.sparkSession, n_points + pixels.count())
    patch_offset = (
        f"pmod(patch_x, {n_shards}) * {_PATCH_X_MULTIPLIER} + pmod(patch_y, {n_shards})"
    )
    shard = expr(f"pmod(hash(site_id) + {patch_offset}, {n_shards}) AS {SHARD_COLUMN}")
    candidate_pixels = _assign_pixels_to_patches(
        valid_pixels, candidate_scenes, n_shards
    ).select(*valid_pixels.columns, shard)
    tables = [
        (
            keyed_points.select("*", shard),
            combine_by_key(keyed_points.drop("copies").columns, "sum"),
        ),
        (
            candidate_scenes.select(
                *_PATCH_KEY, "precedence", "scene_id", "affine.*", shard
            ),
            None,
        ),
        (candidate_pixels, combine_by_key(SCENE_PIXEL_KEY)),
    ]
    schema = StructType(
        [
            *keyed_points.drop(*patch_columns).schema,
            *valid_pixels.select("scene_id", *BANDS).schema,
        ]
    )
    return _replicate_rows(
        materialise(map_shards(tables, n_shards, _colour_bucket, schema))
    )


def _get_observed_pixels(pixels: DataFrame) -> DataFrame:
    # Use a sort-merge join: compressed pixel file sizes are too misleading to decide on a broadcast.
    return deduplicate_pixels(pixels.filter(is_valid_pixel())).hint("merge")


def _join_candidate_scenes(
    patches: DataFrame, scenes: DataFrame, valid_pixels: DataFrame
) -> DataFrame:
    """Join each patch to the scenes of its site whose valid pixels may overlap it."""
    extents = valid_pixels.groupBy("scene_id").agg(
        *(
            expr(f"{agg}(pix_{axis}) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in _AXES
        )
    )
    spans = ((col(f"min_{axis}") - 1.0, col(f"max_{axis}") + 2.0) for axis in _AXES)
    margins = (sign * _PATCH_METRES / 2 for sign in (-1, -1, 1, 1))
    padded_bounds = {
        side: bound + margin
        for (side, bound), margin in zip(affine.bounds(*spans).items(), margins)
    }
    ranked = scenes.select(
        "scene_id", "site_id", "affine", _scene_sort_key().alias("precedence")
    )
    boxes = (
        ranked.join(extents, "scene_id")
        .withColumns(padded_bounds)
        .select(*ranked.columns, *BOX)
    )
    centres = patches.withColumns(
        {a: (col(f"patch_{a}") + 0.5) * _PATCH_METRES for a in "xy"}
    )
    return points_in_boxes(centres, materialise(boxes), ["site_id"], per_side=2).drop(
        "x", "y"
    )


def _assign_pixels_to_patches(
    pixels: DataFrame, views: DataFrame, n_shards: int
) -> DataFrame:
    """Assign each pixel to the patches it overlaps, within its scene's patch extent in ``views``."""
    patch_extents = views.groupBy("scene_id", "site_id", "affine").agg(
        *(
            expr(f"{agg}(patch_{axis}) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in "xy"
        )
    )
    pixels = join_dimension(pixels, patch_extents, "scene_id").withColumns(
        affine.pixel_centre()
    )
    for axis, (col_coeff, row_coeff) in (("x", "ab"), ("y", "de")):
        half_extent = expr(f"abs(affine.{col_coeff}) + abs(affine.{row_coeff})") * (
            0.5 + _PIXEL_MARGIN
        )
        first = greatest(
            floor_div(col(axis) - half_extent, _PATCH_METRES), f"min_{axis}"
        )
        last = least(floor_div(col(axis) + half_extent, _PATCH_METRES), f"max_{axis}")
        # Shard assignments repeat every n_shards patches along an axis, so cap the range there.
        patch_range = f"IF(first <= last, sequence(first, least(last, first + {n_shards - 1})), NULL)"
        with_bounds = pixels.withColumns({"first": first, "last": last})
        pixels = with_bounds.withColumn(f"patch_{axis}", explode(expr(patch_range)))
    return pixels


def _colour_bucket(
    points: pa.Table, views: pa.Table, pixels: pa.Table
) -> Iterator[pa.Table]:
    """Join each point in a shard to its first matching pixel, trying its patch's scenes latest first."""
    points = sort_table(points, _PATCH_KEY)
    pixels = sort_table(pixels, SCENE_PIXEL_KEY)
    patch_slices = runs(points, _PATCH_KEY)
    scene_slices = runs(pixels, ["scene_id"])
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    pixel_keys = _encode_pixel_key(
        pixels["pix_row"].to_numpy(), pixels["pix_col"].to_numpy()
    )
    match_idx = np.full(len(points), -1)
    for candidate in sort_table(views, ["precedence"]).to_pylist():
        patch = patch_slices[tuple(candidate[k] for k in _PATCH_KEY)]
        scene = scene_slices.get((candidate["scene_id"],))
        unmatched = patch.start + np.flatnonzero(match_idx[patch] < 0)
        a, b, c, d, e, f = (candidate[coeff] for coeff in "abcdef")
        determinant = a * e - b * d
        if scene is None or not len(unmatched) or not determinant:
            continue
        dx, dy = x[unmatched] - c, y[unmatched] - f
        row, column = np.floor(
            [(a * dy - d * dx) / determinant, (e * dx - b * dy) / determinant]
        )
        fits_int32 = (np.minimum(row, column) >= -(2**31)) & (
            np.maximum(row, column) < 2**31
        )
        lookup_keys = _encode_pixel_key(row[fits_int32], column[fits_int32])
        pixel_idx = np.minimum(
            scene.start + np.searchsorted(pixel_keys[scene], lookup_keys),
            scene.stop - 1,
        )
        match_idx[unmatched[fits_int32]] = np.where(
            pixel_keys[pixel_idx] == lookup_keys, pixel_idx, -1
        )
    samples = pixels.select(["scene_id", *BANDS]).take(
        pa.array(match_idx, mask=match_idx < 0)
    )
    yield pa.table(
        points.columns + samples.columns, points.column_names + samples.column_names
    )


def _encode_pixel_key(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Encode a pixel's row and column as one int64 key that sorts by row, then column."""
    return (row.astype(np.int64) << 32) + column.astype(np.int64) + 2**31


def _scene_sort_key() -> Column:
    """Return a numeric key ordering a site's scenes latest first, so picking one needs no sort."""
    tiebreaker = row_number().over(
        Window.partitionBy("site_id", acquisition_time()).orderBy("scene_id")
    )
    time_key = -unix_seconds(acquisition_time()) * _SCENES_PER_SECOND
    return coalesce(time_key, lit(_UNDATED_SORT_KEY)) + tiebreaker


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, batching large counts across tasks to avoid skew."""
    batches = df.filter(f"copies > {_COPIES_PER_BATCH}").selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BATCH})) AS dealt"
    )
    repartitioned = spread(batches, "dealt").selectExpr(
        "* EXCEPT (copies, dealt)",
        f"least(copies - dealt, {_COPIES_PER_BATCH}) AS copies",
    )
    all_batches = df.filter(f"copies <= {_COPIES_PER_BATCH}").unionByName(repartitioned)
    return all_batches.withColumn("copies", expr("explode(sequence(1, copies))")).drop(
        "copies"
    )

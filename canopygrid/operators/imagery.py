"""Mosaicking, compositing and change detection for scenes on different grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, min_by, struct

from canopygrid.functions import affine
from canopygrid.functions.bands import is_valid_pixel, ndvi
from canopygrid.functions.numeric import floor_div
from canopygrid.joins import join_dimension
from canopygrid.operators.scenes import SCENE_PIXEL_KEY
from canopygrid.schemas import BANDS

MAP_SQUARE_KEYS = ("square_x", "square_y")


def map_square(size: float) -> dict[str, Column]:
    """Return ``square_x`` and ``square_y``, which bin (``x``, ``y``) into ``size``-metre squares."""
    return {"square_x": floor_div("x", size), "square_y": floor_div("y", size)}


def merged_headers(scenes: DataFrame) -> DataFrame:
    """Build one image header per site, covering the extent of its unrotated scenes.

    The image uses the resolution of the scene with the lowest id.
    """
    extents = (
        scenes.withColumns(affine.footprint())
        .groupBy("site_id", "srid", "band_count", "sample_bits")
        .agg(
            expr("min_by(affine.a, scene_id) AS x_step"),
            expr("min_by(affine.e, scene_id) AS y_step"),
            expr("min(west) AS west"),
            expr("max(north) AS north"),
            expr("max(east) - min(west) AS across"),
            expr("min(south) - max(north) AS down"),
        )
    )
    origin_and_resolution = map(col, ("west", "north", "x_step", "y_step"))
    return extents.select(
        "site_id",
        expr("CAST(ceil(across / x_step) AS INT) AS width_px"),
        expr("CAST(ceil(down / y_step) AS INT) AS height_px"),
        "srid",
        affine.north_up_affine(*origin_and_resolution).alias("affine"),
        "band_count",
        "sample_bits",
    )


def merge_scenes(scenes: DataFrame, pixels: DataFrame, headers: DataFrame) -> DataFrame:
    """Resample unrotated scenes onto their site's grid in ``headers``, preferring the lowest id.

    Each valid pixel is mapped to the target pixels whose centre it contains. This needs one
    shuffle and does no work for empty areas of the target.
    """
    grids = join_dimension(
        scenes.select("scene_id", "site_id", "affine"),
        headers.select("site_id", col("affine").alias("target")),
        "site_id",
    )
    candidates = join_dimension(pixels.filter(is_valid_pixel()), grids, "scene_id")
    for index, step, origin in (("pix_row", "e", "f"), ("pix_col", "a", "c")):
        start, end = (
            f"floor((affine.{origin} + affine.{step} * {edge} - target.{origin}) / target.{step})"
            for edge in (index, f"({index} + 1)")
        )
        centre = f"target.{origin} + target.{step} * (touched + 0.5D)"
        candidates = (
            candidates.withColumn("touched", expr(f"explode(sequence({start}, {end}))"))
            .filter(f"floor(({centre} - affine.{origin}) / affine.{step}) = {index}")
            .withColumn(index, expr("CAST(touched AS INT)"))
        )
    return candidates.groupBy("site_id", "pix_row", "pix_col").agg(
        F.min("scene_id").alias("scene_id"),
        *(min_by(band, "scene_id").alias(band) for band in BANDS),
    )


def max_ndvi_per_square(observations: DataFrame, size: float) -> DataFrame:
    """Return each square's observation with the highest ``ndvi`` and the square's scene count."""
    # Structs compare field by field, so the minimum has the highest NDVI, with ties broken by id.
    candidate = struct((-col("ndvi")).alias("rank"), *SCENE_PIXEL_KEY, *BANDS, "ndvi")
    per_scene = (
        observations.withColumns(map_square(size))
        .groupBy("site_id", *MAP_SQUARE_KEYS, "scene_id")
        .agg(F.min(candidate).alias("best"))
    )
    squares = per_scene.groupBy("site_id", *MAP_SQUARE_KEYS).agg(
        F.min("best").alias("best"), count("*").alias("n_scenes")
    )
    best_columns = [f"best.{name}" for name in ("scene_id", *BANDS, "ndvi")]
    return squares.select("site_id", *MAP_SQUARE_KEYS, *best_columns, "n_scenes")


def ndvi_changes(observations: DataFrame, size: float) -> DataFrame:
    """Compute NDVI per scene and square, and the change since the site's previous scene there.

    ``observations`` must include ``shot_at``. Pixels are aggregated first, so each window
    partition has one row per scene.
    """
    squares = (
        observations.withColumns(map_square(size))
        .groupBy("scene_id", *MAP_SQUARE_KEYS, "site_id", "shot_at")
        .agg(ndvi(F.sum("b3"), F.sum("b4")).alias("ndvi"))
    )
    window = Window.partitionBy("site_id", *MAP_SQUARE_KEYS).orderBy(
        "shot_at", "scene_id"
    )
    return squares.withColumns(
        {
            "prev_scene_id": lag("scene_id").over(window),
            "ndvi_delta": col("ndvi") - lag("ndvi").over(window),
        }
    )

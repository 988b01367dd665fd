"""Operators that filter satellite scenes and their pixels and add derived bands."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from canopygrid.functions import affine
from canopygrid.functions.bands import is_valid_pixel, ndvi
from canopygrid.functions.numeric import finite_or_null
from canopygrid.functions.paths import file_name, output_path, acquisition_time
from canopygrid.joins import join_dimension
from canopygrid.lots import BLOCK_SIDE, deduplicate_and_cluster_pixels, lot_rows
from canopygrid.operators.frames import PIXEL_SIZE
from canopygrid.operators.mosaic import (
    SITE_KEY,
    ShufflePlan,
    deduplicate_with_height_code,
)
from canopygrid.schemas import BANDS, GRID_SRID

SCENE_KEY = ("scene_id",)
SCENE_PIXEL_KEY = ("scene_id", "pix_row", "pix_col")
SIX_BANDS = (*BANDS, "ndvi", "height_code")

# Maps each rejection reason to the SQL predicate that a header must satisfy.
ValidationRules = Mapping[str, str]
FOUR_BAND_RULES: ValidationRules = {"not_four_bands": "band_count = 4"}
GRID_SRID_RULES: ValidationRules = {"wrong_srid": f"srid <=> {GRID_SRID}"}
BIT_DEPTH_RULES: ValidationRules = {"not_16_bit": "sample_bits = 16"}
ENRICHMENT_RULES: ValidationRules = {**FOUR_BAND_RULES, **GRID_SRID_RULES}
# Samples from different scenes are only comparable at the same bit depth.
ANALYSIS_RULES: ValidationRules = {**ENRICHMENT_RULES, **BIT_DEPTH_RULES}

# When shuffled for the mosaic join, a scene pixel has this many times a mosaic pixel's columns.
_MAX_MOSAIC_TO_SCENE_RATIO = 3
_MIN_BLOCKS_PER_BUCKET = 8


def rejection_reason(rules: ValidationRules) -> Column:
    """Return the reason for the first rule that a header fails, or null if it passes them all."""
    cases = " ".join(
        f"WHEN NOT ({predicate}) THEN '{reason}'" for reason, predicate in rules.items()
    )
    return expr(f"CASE {cases} END")


def accepted(headers: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the headers that pass all validation rules."""
    return headers.filter(" AND ".join(rules.values()))


def refused(
    headers: DataFrame, rules: ValidationRules, key: str = "scene_id"
) -> DataFrame:
    """Return the key, ``file_path`` and ``reason`` of each header that fails validation."""
    reasons = headers.select(key, "file_path", rejection_reason(rules).alias("reason"))
    return reasons.filter("reason IS NOT NULL")


def deduplicate_pixels(pixels: DataFrame) -> DataFrame:
    """Return one row per scene pixel. Rows with the same key are assumed to be exact duplicates."""
    # Use max rather than dropDuplicates, which shuffles an extra flag with each value.
    aggregations = [
        F.max(name).alias(name)
        for name in pixels.columns
        if name not in SCENE_PIXEL_KEY
    ]
    return pixels.groupBy(*SCENE_PIXEL_KEY).agg(*aggregations)


def get_scene_pixels(
    scenes: DataFrame, pixels: DataFrame, *header_cols: Column | str
) -> DataFrame:
    """Return the scenes' deduplicated pixels in sorted buckets, with the given header columns."""
    joined = join_dimension(pixels, scenes.select("scene_id", *header_cols), "scene_id")
    return deduplicate_and_cluster_pixels(joined, SCENE_KEY, pixels.count())


def georeference_pixels(
    scenes: DataFrame, pixels: DataFrame, *header_cols: Column | str
) -> DataFrame:
    """Deduplicate the scenes' pixels and add header columns, ``site_id`` and centre ``x``, ``y``."""
    return with_pixel_centres(
        deduplicate_pixels(pixels), scenes, "scene_id", *header_cols
    )


def with_pixel_centres(
    pixels: DataFrame,
    headers: DataFrame,
    key: str | Sequence[str],
    *header_cols: Column | str,
) -> DataFrame:
    """Add ``site_id``, the centre ``x`` and ``y`` and header columns to any raster's pixels."""
    join_keys = [key] if isinstance(key, str) else list(key)
    metadata = headers.select(
        *dict.fromkeys([*join_keys, "site_id"]), "affine", *header_cols
    )
    joined = join_dimension(pixels, metadata, join_keys)
    return joined.withColumns(affine.pixel_centre()).drop("affine")


def get_valid_observations(
    scenes: DataFrame, pixels: DataFrame, *header_cols: Column | str
) -> DataFrame:
    """Return georeferenced non-black pixels of scenes valid for analysis, with unscaled ``ndvi``."""
    observations = georeference_pixels(
        accepted(scenes, ANALYSIS_RULES), pixels.filter(is_valid_pixel()), *header_cols
    )
    return observations.withColumn("ndvi", ndvi())


def shot_at() -> Column:
    """Return a scene's acquisition time, aliased as ``shot_at``."""
    return acquisition_time().alias("shot_at")


def unpivot_bands(pixels: DataFrame, key: str) -> DataFrame:
    """Unpivot to one row per non-null sample: ``key``, ``band`` (1-based) and ``value``."""
    stack_args = ", ".join(
        f"{band_number}, {band}" for band_number, band in enumerate(BANDS, 1)
    )
    samples = pixels.selectExpr(
        key, f"stack({len(BANDS)}, {stack_args}) AS (band, value)"
    )
    return samples.filter("value IS NOT NULL")


def plan_shuffle(
    scenes: DataFrame, rasters: DataFrame, n_pixels: int
) -> ShufflePlan | None:
    """Plan a single-shuffle join of ``n_pixels`` scene pixels with the mosaic of ``rasters``.

    The plan costs an extra shuffle of the mosaic, so return None if the mosaic is the larger side
    by data volume. Also return None if a scene has multiple headers, which could assign one pixel
    to two blocks.
    """
    raster_size = col("width_px").cast("double") * col("height_px")
    n_height_pixels = int(rasters.agg(F.sum(raster_size)).first()[0] or 0)
    if n_height_pixels > _MAX_MOSAIC_TO_SCENE_RATIO * n_pixels:
        return None
    if not scenes.groupBy(*SCENE_KEY).count().filter("count > 1").isEmpty():
        return None
    # A block must remain a small fraction of a bucket even if all of a site's scenes overlap it.
    density = try_divide(lit(PIXEL_SIZE**2), F.abs(affine.determinant()))
    site_densities = scenes.groupBy(*SITE_KEY).agg(
        F.sum(finite_or_null(density)).alias("depth")
    )
    max_density = max(1, site_densities.agg(F.max("depth")).first()[0] or 0)
    block_size = int(
        math.sqrt(lot_rows(scenes.sparkSession) / _MIN_BLOCKS_PER_BUCKET / max_density)
    )
    # The join copies the pixels, so they may fill at most half of a bucket.
    return ShufflePlan(
        SCENE_KEY,
        n_pixels + max(n_pixels, n_height_pixels),
        max(1, min(block_size, BLOCK_SIDE)),
    )


def build_six_band_pixels(
    scenes: DataFrame,
    pixels: DataFrame,
    mosaic: DataFrame,
    ndvi_expr: Column,
    shuffle_plan: ShufflePlan | None = None,
) -> DataFrame:
    """Return deduplicated pixels of enrichable scenes, with ``ndvi`` and a height code added.

    If a ``shuffle_plan`` from ``plan_shuffle`` is given, the result is in sorted buckets.
    """
    georeferenced = with_pixel_centres(
        pixels, accepted(scenes, ENRICHMENT_RULES), SCENE_KEY, "sample_bits"
    )
    with_ndvi = georeferenced.withColumn("ndvi", ndvi_expr).drop("sample_bits")
    return deduplicate_with_height_code(with_ndvi, mosaic, shuffle_plan).select(
        *SCENE_PIXEL_KEY, *SIX_BANDS
    )


def build_six_band_headers(scenes: DataFrame) -> DataFrame:
    """Return six-band headers for the enrichable scenes, with the output name in ``out_name``."""
    return accepted(scenes, ENRICHMENT_RULES).withColumns(
        {
            "band_count": lit(len(SIX_BANDS)),
            "out_name": output_path("enriched_scene", file_name()),
        }
    )

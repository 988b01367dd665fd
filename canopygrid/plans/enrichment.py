"""Jobs that add vegetation index (NDVI) and height bands to satellite scenes.

``red`` and ``infrared`` name the NDVI input bands. Negative values wrap around in the byte
encoding, matching existing stored rasters. With ``wrap=False`` they are clamped to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from canopygrid.functions.bands import (
    NEAR_INFRARED,
    RED,
    ndvi,
    ndvi_byte,
    ndvi_clamped_byte,
)
from canopygrid.functions.paths import (
    CROPPED_SCENE_GLOB,
    file_name,
    name_matches,
    output_path,
)
from canopygrid.joins import join_dimension
from canopygrid.lots import deduplicate_and_cluster_pixels
from canopygrid.operators.cells import TILE_KEYS, cell_grid_for_files
from canopygrid.operators.frames import grid_centre
from canopygrid.operators.mosaic import (
    SITE_PIXEL_KEY,
    ShufflePlan,
    first_wins,
    repartition_with_height_code,
)
from canopygrid.operators.rasterise import rasterise_cells, fill_null_heights_with_zero
from canopygrid.operators.scenes import (
    ENRICHMENT_RULES,
    FOUR_BAND_RULES,
    GRID_SRID_RULES,
    SCENE_KEY,
    SCENE_PIXEL_KEY,
    SIX_BANDS,
    accepted,
    georeference_pixels,
    get_scene_pixels,
    plan_shuffle,
    rejection_reason,
    refused,
    build_six_band_headers,
    build_six_band_pixels,
    with_pixel_centres,
)
from canopygrid.operators.zones import SHAPE, inside_zones
from canopygrid.plans.boundaries import read_polygons
from canopygrid.plans.mosaics import read_mosaic
from canopygrid.scratch import materialise
from canopygrid.sinks.rasters import PIXEL_KEY, Rasters, publish_rasters, read_rasters
from canopygrid.sources import products
from canopygrid.sources.tables import (
    Source,
    get_fingerprints,
    resolve_table,
    find_output_table,
    read_table,
    read_tables,
)
from canopygrid.store import Output, Store

SCENE_TABLES = ("scenes", "scene_pixels")


def _publish_six_bands(
    store: Store,
    scenes: DataFrame,
    pixels: DataFrame,
    mosaic: DataFrame,
    ndvi_expr: Column,
    shuffle_plan: ShufflePlan | None = None,
) -> DataFrame:
    stacked = build_six_band_pixels(scenes, pixels, mosaic, ndvi_expr, shuffle_plan)
    if not shuffle_plan:
        stacked = deduplicate_and_cluster_pixels(stacked, SCENE_KEY, pixels.count())
    rasters = Rasters(SCENE_KEY, SIX_BANDS, build_six_band_headers(scenes), stacked)
    return publish_rasters(
        store, rasters, gathered=True, refused=refused(scenes, ENRICHMENT_RULES)
    )


def enrich_scenes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    red: str = RED,
    infrared: str = NEAR_INFRARED,
    wrap: bool = True,
) -> DataFrame:
    """Add an NDVI band and the site's resampled heights to every four-band scene.

    Writes the six-band ``pixels`` and ``headers``, and ``refused`` for scenes with an unsupported
    band count or coordinate system.
    """
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    mosaic = read_mosaic(spark, source, sites=accepted(scenes, ENRICHMENT_RULES))
    ndvi_expr = ndvi_byte(red, infrared, wrap)
    height_rasters = read_table(spark, source, "height_rasters")
    shuffle_plan = plan_shuffle(
        accepted(scenes, ENRICHMENT_RULES), height_rasters, pixels.count()
    )
    return _publish_six_bands(
        Store(spark, output), scenes, pixels, mosaic, ndvi_expr, shuffle_plan
    )


def enrich_scene_folder(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pattern: str = CROPPED_SCENE_GLOB,
) -> DataFrame:
    """Enrich scenes matching ``pattern`` as in ``enrich_scenes``, and return a per-scene summary."""
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    selected = scenes.filter(name_matches(pattern))
    mosaic = read_mosaic(spark, source, sites=selected)
    enriched = _publish_six_bands(
        Store(spark, output), selected, pixels, mosaic, ndvi_byte()
    )
    totals = enriched.groupBy("scene_id").agg(
        expr("count(*) AS n_pixels"),
        expr("count_if(height_code != 0) AS n_with_height"),
        expr("sum(ndvi) AS ndvi_sum"),
        expr("sum(height_code) AS height_sum"),
    )
    manifest = selected.select(
        "scene_id",
        output_path("enriched_scene", file_name()).alias("out_name"),
        rejection_reason(ENRICHMENT_RULES).isNull().alias("accepted"),
    )
    return manifest.join(totals, "scene_id", "left").fillna(0)


def points_to_enriched_scenes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rasterise, mosaic and crop each site's latest lidar survey, then build six-band scenes.

    Writes the same tables as ``enrich_scenes``. The ``cells``, ``tile_rasters`` and
    ``cropped_mosaics`` stages are saved under ``checkpoint``, so an interrupted run resumes after
    the last completed stage.
    """
    points, files = read_tables(spark, source, "lidar_points", "lidar_files")
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    store = Store(spark, output)
    checkpoint = store.checkpoint(
        get_fingerprints(spark, source, "lidar_points", "lidar_files", "crop_shapes")
    )

    def build_latest_cells() -> DataFrame:
        latest_surveys = files.groupBy("site_id").agg(F.max("survey").alias("survey"))
        tiles = join_dimension(
            files, latest_surveys, latest_surveys.columns, "left_semi"
        ).select("tile_id", "site_id")
        return join_dimension(cell_grid_for_files(points, tiles), tiles, TILE_KEYS)

    def build_tile_rasters() -> DataFrame:
        rasterised = rasterise_cells(
            fill_null_heights_with_zero(checkpoint.stage("cells", build_latest_cells))
        )
        return rasterised.selectExpr(*SITE_PIXEL_KEY, "code", "tile_id AS raster_id")

    def build_cropped_mosaics() -> DataFrame:
        # Crop first to shuffle less data. The merge also deduplicates pixels where shapes overlap.
        centres = checkpoint.stage("tile_rasters", build_tile_rasters).withColumns(
            grid_centre()
        )
        return first_wins(inside_zones(centres, read_polygons(spark, source), SHAPE))

    mosaic = checkpoint.stage("cropped_mosaics", build_cropped_mosaics)
    return _publish_six_bands(store, scenes, pixels, mosaic, ndvi_byte())


def ndvi_only_rasters(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    red: str = RED,
    infrared: str = NEAR_INFRARED,
    wrap: bool = True,
) -> DataFrame:
    """Write a single-band, 8-bit NDVI raster for every four-band scene.

    Writes ``pixels``, ``headers`` with each output's ``file_path``, and ``refused``.
    """
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    valid_scenes = accepted(scenes, FOUR_BAND_RULES)
    ndvi_pixels = get_scene_pixels(valid_scenes, pixels, "sample_bits").select(
        *SCENE_PIXEL_KEY, ndvi_byte(red, infrared, wrap).alias("ndvi")
    )
    headers = valid_scenes.withColumns(
        {"band_count": lit(1), "file_path": output_path("ndvi_raster")}
    )
    rasters = Rasters(SCENE_KEY, ["ndvi"], headers, ndvi_pixels)
    store = Store(spark, output)
    return publish_rasters(
        store, rasters, gathered=True, refused=refused(scenes, FOUR_BAND_RULES)
    )


def ndvi_height_stack(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stack stored NDVI rasters with the site's heights, resampled to each NDVI raster's grid.

    Writes the two-band ``pixels`` and ``headers``, and ``refused`` for unsupported coordinate
    systems. The output of ``ndvi_only_rasters`` can be used in place of the NDVI input tables.
    """
    rasters = read_table(spark, source, "ndvi_rasters")
    ndvi_pixels = _read_ndvi_pixels(spark, source)
    valid_rasters = accepted(rasters, GRID_SRID_RULES)
    centres = with_pixel_centres(ndvi_pixels, valid_rasters, "ndvi_id")
    bands = ("ndvi", "height_code")
    mosaic = materialise(
        read_mosaic(spark, source, sites=valid_rasters).drop("raster_id")
    )
    stacked = repartition_with_height_code(centres, ["ndvi_id"], mosaic)
    headers = valid_rasters.withColumns(
        {
            "file_path": output_path("ndvi_height_stack"),
            "band_count": lit(len(bands)),
            "sample_bits": lit(8),
        }
    )
    return publish_rasters(
        Store(spark, output),
        Rasters(
            ["ndvi_id"], bands, headers, stacked.select("ndvi_id", *PIXEL_KEY, *bands)
        ),
        gathered=True,
        refused=refused(rasters, GRID_SRID_RULES, "ndvi_id"),
    )


def _read_ndvi_pixels(spark: SparkSession, source: Source) -> DataFrame:
    output = find_output_table(spark, resolve_table(spark, source, "ndvi_rasters"))
    if output and products.can_substitute_table(*output):
        pixels = products.with_single_key(read_rasters(output[0]), "ndvi_id").pixels
        return pixels.select("ndvi_id", *PIXEL_KEY, "ndvi")
    scanlines = read_table(spark, source, "ndvi_lines").dropDuplicates(
        ["ndvi_id", "pix_row"]
    )
    return scanlines.selectExpr(
        "ndvi_id", "pix_row", "posexplode(samples) AS (pix_col, ndvi)"
    )


def georeferenced_ndvi(
    spark: SparkSession,
    source: Source,
    *,
    red: str = RED,
    infrared: str = NEAR_INFRARED,
) -> DataFrame:
    """Return each scene pixel's map coordinates, unscaled NDVI and clamped NDVI byte."""
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    georeferenced = georeference_pixels(accepted(scenes, ENRICHMENT_RULES), pixels)
    return georeferenced.withColumn("ndvi", ndvi(red, infrared)).select(
        *SCENE_PIXEL_KEY, "x", "y", "ndvi", ndvi_clamped_byte("ndvi").alias("ndvi_byte")
    )

"""Vegetation analyses that combine scenes, heights, boundaries and field plots.

They use only *valid observations*: non-black pixels with all four band values present, taken from
four-band, 16-bit scenes on the metre grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, floor, lit

from canopygrid.functions import affine
from canopygrid.functions.bands import ndvi
from canopygrid.functions.heights import TALL_THRESHOLD_METRES, decode_height
from canopygrid.functions.paths import acquisition_time
from canopygrid.joins import join_dimension
from canopygrid.operators import imagery, sampling
from canopygrid.operators.cells import has_position, clean_points
from canopygrid.operators.frames import grid_centre
from canopygrid.operators.mosaic import SITE_KEY, with_height_code
from canopygrid.operators.ranks import value_at, with_ranks
from canopygrid.operators.scenes import (
    ANALYSIS_RULES,
    SCENE_PIXEL_KEY,
    accepted,
    get_valid_observations,
    shot_at,
)
from canopygrid.operators.zones import FEATURE, inside_zones
from canopygrid.plans.boundaries import read_polygons, read_shapes
from canopygrid.plans.enrichment import SCENE_TABLES
from canopygrid.plans.mosaics import read_mosaic
from canopygrid.schemas import BANDS
from canopygrid.sinks.rasters import Rasters, publish_rasters
from canopygrid.sources.geojson import GRID, shape_features
from canopygrid.sources.tables import Source, read_table, read_tables
from canopygrid.store import Output, Store

NO_HEIGHT = -1


def read_plots(spark: SparkSession, source: Source) -> DataFrame:
    """Read distinct field plots with coordinates, normalising ``cover`` to lower case or null."""
    plots = read_table(spark, source, "field_plots").filter(has_position())
    return plots.withColumn("cover", expr("nullif(lower(trim(cover)), '')")).distinct()


def _summarise_ndvi(observations: DataFrame, *group_keys: str) -> DataFrame:
    return observations.groupBy(*group_keys).agg(
        count("*").alias("n_pixels"),
        avg("ndvi").alias("mean_ndvi"),
        F.min("ndvi").alias("min_ndvi"),
        F.max("ndvi").alias("max_ndvi"),
    )


def zonal_height_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute zonal statistics of vegetation height, in metres, for each site boundary feature."""
    pixel_centres = read_mosaic(spark, source).withColumns(grid_centre())
    zone_pixels = inside_zones(
        pixel_centres.select("site_id", "x", "y", "code"),
        read_polygons(spark, source),
        FEATURE,
    )
    histogram = (
        zone_pixels.groupBy(*FEATURE, "code")
        .count()
        .withColumn("metres", decode_height("code"))
    )
    lower_median, upper_median = (
        value_at("metres", (col("n_total") - offset) / 2) for offset in (1, 0)
    )
    zone_stats = (
        with_ranks(histogram, FEATURE, "metres")
        .groupBy(*FEATURE)
        .agg(
            expr("sum(count) AS n_pixels"),
            expr(f"sum(IF(metres >= {TALL_THRESHOLD_METRES}D, count, 0)) AS n_tall"),
            expr("sum(metres * count) / sum(count) AS mean_height"),
            ((lower_median + upper_median) / 2).alias("median_height"),
            expr("max(metres) AS max_height"),
        )
    )
    features = shape_features(read_shapes(spark, source).filter(col("status") == GRID))
    polygon_features = features.filter("polygons IS NOT NULL").select(*FEATURE)
    return polygon_features.join(zone_stats, list(FEATURE), "left").fillna(
        0, ["n_pixels", "n_tall"]
    )


def zonal_ndvi_series(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an NDVI time series for each boundary feature from its site's scenes."""
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    observations = get_valid_observations(scenes, pixels, shot_at()).drop(
        "pix_row", "pix_col", *BANDS
    )
    zone_pixels = inside_zones(observations, read_polygons(spark, source), FEATURE)
    return _summarise_ndvi(zone_pixels, *FEATURE, "scene_id", "shot_at")


def ndvi_by_height_class(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise NDVI by scene and one-metre vegetation height class (-1 if unknown)."""
    observations = get_valid_observations(*read_tables(spark, source, *SCENE_TABLES))
    height_class = coalesce(floor(decode_height("height_code")), lit(NO_HEIGHT)).cast(
        "int"
    )
    binned = with_height_code(observations, read_mosaic(spark, source)).withColumn(
        "height_m", height_class
    )
    return _summarise_ndvi(binned, "scene_id", "height_m")


def ndvi_change(
    spark: SparkSession, source: Source, *, square_metres: float = 10.0
) -> DataFrame:
    """Compute the NDVI change per grid square between consecutive dated scenes."""
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    dated_scenes = scenes.filter(acquisition_time().isNotNull())
    return imagery.ndvi_changes(
        get_valid_observations(dated_scenes, pixels, shot_at()), square_metres
    )


def greenest_composite(
    spark: SparkSession, source: Source, *, square_metres: float = 2.0
) -> DataFrame:
    """Composite each site's maximum-NDVI observation per grid square to suppress clouds."""
    observations = get_valid_observations(*read_tables(spark, source, *SCENE_TABLES))
    return imagery.max_ndvi_per_square(observations, square_metres)


def scene_mosaic(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge each site's unrotated scenes into one image at the first scene's resolution.

    Writes ``pixels`` and ``headers``.
    """
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    unrotated_scenes = accepted(scenes, ANALYSIS_RULES).filter(~affine.is_rotated())
    headers = imagery.merged_headers(unrotated_scenes)
    merged = imagery.merge_scenes(unrotated_scenes, pixels, headers)
    return publish_rasters(
        Store(spark, output), Rasters(SITE_KEY, BANDS, headers, merged)
    )


def colourise_points(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each lidar point with the four bands of the latest satellite pixel covering it."""
    points, files = read_tables(spark, source, "lidar_points", "lidar_files")
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    site_points = join_dimension(
        clean_points(points), files.select("tile_id", "site_id"), "tile_id", "left"
    )
    return sampling.with_latest_pixel(
        site_points, accepted(scenes, ANALYSIS_RULES), pixels
    ).drop("site_id")


def sample_rasters_at_plots(spark: SparkSession, source: Source) -> DataFrame:
    """Sample band values, NDVI and height at each field plot, for every scene that covers it."""
    scenes, pixels = read_tables(spark, source, *SCENE_TABLES)
    plots_with_height = with_height_code(
        read_plots(spark, source), read_mosaic(spark, source)
    )
    samples = sampling.sample_scenes(
        plots_with_height, accepted(scenes, ANALYSIS_RULES), pixels
    )
    return samples.select(
        "plot_id",
        *SCENE_PIXEL_KEY,
        *BANDS,
        ndvi().alias("ndvi"),
        "height_code",
        "cover",
    )

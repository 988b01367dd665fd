"""Jobs that crop mosaics, rasters, scenes and point clouds to a site's boundary files.

``systems`` selects boundaries by coordinate system: ``grid``, ``degrees`` or both. Jobs that write
rasters record unused shapes in ``refused``. The rejection reason is the shape's status if the job
does not accept that status, and ``nothing_to_crop`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopygrid.functions.heights import NODATA
from canopygrid.joins import join_dimension
from canopygrid.layouts import ClusteredTable
from canopygrid.operators import crop
from canopygrid.operators.cells import clean_points
from canopygrid.operators.frames import bounding_frames, frame_headers, byte_band_header
from canopygrid.operators.mosaic import (
    first_wins,
    map_pixels_to_grid_in_windows,
    get_site_extents,
)
from canopygrid.operators.scenes import GRID_SRID_RULES, SCENE_KEY, refused
from canopygrid.operators.zones import SHAPE, inside_zones
from canopygrid.plans.boundaries import read_polygons, unused_shapes
from canopygrid.plans.mosaics import HEIGHT_TABLES
from canopygrid.schemas import BANDS, HEIGHT_BANDS
from canopygrid.scratch import materialise
from canopygrid.sinks.rasters import Rasters, publish_rasters
from canopygrid.sources.geojson import DEGREES, GRID
from canopygrid.sources.tables import Source, read_table, read_tables
from canopygrid.store import Output, Store

CoordinateSystems = tuple[str, ...]


def mosaic_and_crop(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    systems: CoordinateSystems = (GRID,),
) -> DataFrame:
    """Merge each site's height rasters and crop the mosaic to each of its boundary files.

    Writes one raster per shape as ``pixels`` (excluding nodata) and ``headers``.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    polygons = read_polygons(spark, source, systems)
    crop_extents = materialise(
        crop.cut_frames(crop.shape_bounds(polygons), get_site_extents(rasters))
    )
    mosaic = first_wins(
        map_pixels_to_grid_in_windows(
            rasters, pixels, bounding_frames(crop_extents, "site_id")
        )
    )
    cropped = crop.crop_mosaic(mosaic, polygons, crop_extents)
    return publish_rasters(
        Store(spark, output),
        Rasters(SHAPE, HEIGHT_BANDS, frame_headers(crop_extents), cropped),
        refused=unused_shapes(spark, source, crop_extents, systems),
    )


def crop_with_degree_shapes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Crop each site's mosaic to the boundary files that use longitude/latitude coordinates."""
    cropped = mosaic_and_crop(spark, source, output, systems=(DEGREES,))
    return cropped.select("shape_id", "x", "y", "code")


def crop_height_rasters(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    systems: CoordinateSystems = (GRID,),
) -> DataFrame:
    """Crop each height raster to its site's boundary files, with nodata outside the boundary.

    Writes ``pixels``, containing every pixel of each crop window, and ``headers``.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    height_rasters = Rasters(
        ["raster_id"], HEIGHT_BANDS, rasters, pixels.filter(f"code != {NODATA}")
    )
    cropped = crop.crop_all(height_rasters, read_polygons(spark, source, systems))
    store = Store(spark, output)
    padded = crop.pad_with_nodata(
        cropped.pixels, cropped.headers, cropped.keys, store.gather
    )
    return publish_rasters(
        store,
        Rasters(
            cropped.keys,
            HEIGHT_BANDS,
            cropped.headers.withColumns(byte_band_header()),
            padded,
        ),
        gathered=True,
        refused=unused_shapes(spark, source, cropped.headers, systems),
    )


def crop_scenes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    systems: CoordinateSystems = (GRID,),
) -> DataFrame:
    """Crop all bands of each satellite scene to its site's boundary files.

    Writes ``pixels`` inside the boundary, ``headers`` that mark the rest as nodata, and
    ``refused_scenes`` for scenes whose SRID differs from the grid's.
    """
    scenes, pixels = read_tables(spark, source, "scenes", "scene_pixels")
    scene_rasters = Rasters(SCENE_KEY, BANDS, scenes, pixels)
    cropped = crop.crop_all(scene_rasters, read_polygons(spark, source, systems))
    return publish_rasters(
        Store(spark, output),
        cropped,
        gathered=True,
        refused=unused_shapes(spark, source, cropped.headers, systems),
        refused_scenes=refused(scenes, GRID_SRID_RULES),
    )


def crop_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crop window for each overlapping pair of boundary and scene, across all sites."""
    scenes = read_table(spark, source, "scenes")
    headers = crop.crop_headers(scenes, read_polygons(spark, source), across_sites=True)
    return headers.selectExpr(
        "shape_id",
        "scene_id",
        "site_id = shape_site_id AS same_site",
        "row_off",
        "col_off",
        "width_px",
        "height_px",
        "affine.c AS origin_x",
        "affine.f AS origin_y",
    )


def clip_points(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    systems: CoordinateSystems = (GRID,),
) -> DataFrame:
    """Clip lidar points to each of their site's boundary files.

    Writes ``points``, clustered so that each shape can be read independently.
    """
    points, files = read_tables(spark, source, "lidar_points", "lidar_files")
    points_with_site = join_dimension(
        clean_points(points), files.select("tile_id", "site_id"), "tile_id"
    )
    clipped = inside_zones(
        points_with_site, read_polygons(spark, source, systems), SHAPE
    ).drop("site_id")
    store = Store(spark, output)
    store.publish(points=ClusteredTable(clipped, ("shape_id", "tile_id")))
    return store.read("points")

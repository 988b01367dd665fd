"""Jobs that build per-site height mosaics and their derived products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, lit, when

from canopygrid.functions.heights import TALL_THRESHOLD_METRES, decode_height
from canopygrid.functions.paths import FINISHED_RASTER_GLOB, name_matches
from canopygrid.joins import join_dimension
from canopygrid.layouts import ClusteredTable
from canopygrid.operators.crowns import find_crowns
from canopygrid.operators.frames import frame_headers, with_frame_pixels
from canopygrid.operators.mosaic import (
    SITE_KEY,
    build_mosaic,
    compare_with_mosaic,
    build_overviews,
    pack_blocks,
    map_pixels_to_grid,
    get_site_extents,
)
from canopygrid.operators.outlines import find_stands
from canopygrid.schemas import HEIGHT_BANDS
from canopygrid.scratch import materialise
from canopygrid.sinks.rasters import PIXEL_KEY, Rasters, publish_rasters
from canopygrid.sinks.vector import publish_vector
from canopygrid.sources.tables import Source, read_tables
from canopygrid.store import Output, Store

HEIGHT_TABLES = ("height_rasters", "height_pixels")


def read_mosaic(
    spark: SparkSession, source: Source, sites: DataFrame | None = None
) -> DataFrame:
    """Read the height rasters in ``source`` and mosaic them on the shared half-metre grid.

    If ``sites`` is provided, only rasters with a matching ``site_id`` are merged.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    if sites is not None:
        rasters = join_dimension(
            rasters, sites.select(*SITE_KEY).distinct(), SITE_KEY, "left_semi"
        )
    return build_mosaic(rasters, pixels)


def _build_cropped_mosaic(rasters: DataFrame, pixels: DataFrame) -> DataFrame:
    cropped = with_frame_pixels(
        build_mosaic(rasters, pixels), get_site_extents(rasters), "site_id"
    )
    return cropped.select(*SITE_KEY, *PIXEL_KEY, "code", "raster_id")


def site_mosaic(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge each site's height rasters, keeping each pixel's first valid value and its raster ID.

    Writes ``pixels`` and ``headers``.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    headers = frame_headers(get_site_extents(rasters))
    mosaics = Rasters(
        SITE_KEY, HEIGHT_BANDS, headers, _build_cropped_mosaic(rasters, pixels)
    )
    return publish_rasters(Store(spark, output), mosaics)


def merge_tile_folder(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pattern: str = FINISHED_RASTER_GLOB,
    drop_last: bool = True,
) -> DataFrame:
    """Merge the rasters matching ``pattern`` in each site's folder and summarise each mosaic.

    ``drop_last`` excludes each site's last matching file by ``raster_id``. Writes ``pixels`` and
    ``headers``.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    matched = rasters.filter(name_matches(pattern))
    file_stats = matched.groupBy("site_id").agg(
        (count("*") - int(drop_last)).alias("n_files"),
        when(lit(drop_last), F.max("raster_id")).alias("dropped_raster_id"),
    )
    selected = materialise(
        join_dimension(matched, file_stats, SITE_KEY).filter(
            "NOT raster_id <=> dropped_raster_id"
        )
    )
    headers = frame_headers(get_site_extents(selected)).join(file_stats, "site_id")
    store = Store(spark, output)
    pixel_totals = (
        publish_rasters(
            store,
            Rasters(
                SITE_KEY, HEIGHT_BANDS, headers, _build_cropped_mosaic(selected, pixels)
            ),
        )
        .groupBy("site_id")
        .agg(count("*").alias("n_pixels"), F.sum("code").alias("code_sum"))
    )
    metadata = store.read("headers").selectExpr(
        *file_stats.columns,
        "affine.c AS origin_x",
        "affine.f AS origin_y",
        "width_px",
        "height_px",
    )
    return metadata.join(pixel_totals, "site_id", "left").fillna(
        0, ["n_pixels", "code_sum"]
    )


def mosaic_blocks(
    spark: SparkSession, source: Source, output: Output = None, *, block_size: int = 32
) -> DataFrame:
    """Pack each site's mosaic into dense square blocks to support windowed reads.

    Writes ``blocks`` and ``headers``. Blocks containing only nodata are omitted.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    blocks = pack_blocks(_build_cropped_mosaic(rasters, pixels), "site_id", block_size)
    store = Store(spark, output)
    store.publish(
        blocks=ClusteredTable(blocks, ("site_id", "block_row", "block_col")),
        headers=frame_headers(get_site_extents(rasters)).withColumn(
            "block_size", lit(block_size)
        ),
    )
    return store.read("blocks")


def mosaic_overviews(
    spark: SparkSession, source: Source, *, factors: Sequence[int] = (2, 4, 8, 16, 32)
) -> DataFrame:
    """Build downsampled overviews of each site's mosaic for viewing in a GIS."""
    mosaic = _build_cropped_mosaic(*read_tables(spark, source, *HEIGHT_TABLES))
    return build_overviews(mosaic, "site_id", factors)


def mosaic_overlap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count each raster's pixels used in the mosaic, and its matching and conflicting overlaps.

    Earlier rasters take precedence where pixels overlap.
    """
    rasters, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    count_exprs = {
        "n_pixels": "count(*)",
        "n_used": "count_if(wins)",
        "n_agree": "count_if(NOT wins AND diff = 0)",
        "n_conflict": "count_if(diff > 0)",
    }
    agg_exprs = count_exprs | {"max_diff": "max(nullif(diff, 0))"}
    raster_stats = (
        compare_with_mosaic(map_pixels_to_grid(rasters, pixels))
        .groupBy("raster_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        rasters.select("raster_id")
        .join(raster_stats, "raster_id", "left")
        .fillna(0, list(count_exprs))
    )


def vegetation_polygons(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    min_metres: float = TALL_THRESHOLD_METRES,
    whole: bool = True,
) -> DataFrame:
    """Polygonise the connected stands of tall vegetation in each site's mosaic.

    Writes ``stands`` as CSV with WKT geometries. Each stand's geometry must fit in a single row.
    For larger forests, set ``whole=False`` to split stands along a 128 m grid.
    """
    tall_pixels = read_mosaic(spark, source).filter(decode_height("code") >= min_metres)
    return publish_vector(
        Store(spark, output), "stands", find_stands(tall_pixels, whole=whole)
    )


def tree_crowns(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    min_metres: float = TALL_THRESHOLD_METRES,
    radius_m: float = 1.5,
) -> DataFrame:
    """Detect individual trees in each site's mosaic, with their treetop, height and crown area.

    Only pixels at least ``min_metres`` high are used. A treetop is a local maximum within
    ``radius_m``, and its crown consists of the pixels that reach it by hill climbing. Writes
    ``trees`` as CSV with WKT points.
    """
    tall_pixels = read_mosaic(spark, source).filter(decode_height("code") >= min_metres)
    point_wkt = format_string("POINT(%.2f %.2f)", "x", "y")
    trees = find_crowns(tall_pixels, radius_m).withColumn("wkt", point_wkt)
    return publish_vector(Store(spark, output), "trees", trees).drop("wkt")

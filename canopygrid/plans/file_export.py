"""Jobs that export rasters as GeoTIFF files for GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopygrid.operators.crop import into_sheets
from canopygrid.operators.frames import byte_band_header
from canopygrid.plans.enrichment import enrich_scenes
from canopygrid.plans.height_rasters import point_cloud_to_height_raster
from canopygrid.plans.mosaics import HEIGHT_TABLES
from canopygrid.schemas import HEIGHT_BANDS
from canopygrid.scratch import new_scratch_path
from canopygrid.sinks.geotiff import write_geotiffs
from canopygrid.sinks.rasters import Rasters, read_rasters
from canopygrid.sources.tables import Source, read_tables
from canopygrid.store import Output, Store


def export_geotiffs(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    *,
    name_column: str | None = None,
    compress: bool = True,
    sheet_px: int = 0,
) -> DataFrame:
    """Export the rasters in another job's output ``folder`` and return a file manifest.

    Files are named by id by default. If ``name_column`` is set, e.g. to ``out_name`` or
    ``file_path``, they are named from that header column and written to one subfolder per id.

    Each file is assembled by a single task. Set ``sheet_px`` to limit the work per task by
    splitting rasters into square sheets of that many pixels per side. The sheet's row and column
    follow the id in the file name.
    """
    rasters = read_rasters(Store(spark, folder))
    output_dir = Store(spark, output).root
    if sheet_px > 0:
        rasters = into_sheets(rasters, sheet_px)
    return write_geotiffs(
        rasters, output_dir, name_column=name_column, compress=compress, repeats=False
    )


def point_cloud_to_geotiffs(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    fill: bool = False,
    sheet_px: int = 0,
) -> DataFrame:
    """Build each tile's height raster and export it as ``<tile_id>.tif``.

    Set ``sheet_px`` for very large tiles; see ``export_geotiffs``.
    """
    staging_path = new_scratch_path(spark)
    point_cloud_to_height_raster(spark, source, staging_path, fill=fill)
    return export_geotiffs(spark, staging_path, output, sheet_px=sheet_px)


def enriched_scenes_to_geotiffs(
    spark: SparkSession, source: Source, output: Output = None, *, sheet_px: int = 0
) -> DataFrame:
    """Enrich each scene and export its six bands as ``<scene_id>.tif``.

    Set ``sheet_px`` for very large scenes; see ``export_geotiffs``.
    """
    staging_path = new_scratch_path(spark)
    enrich_scenes(spark, source, staging_path)
    return export_geotiffs(spark, staging_path, output, sheet_px=sheet_px)


def write_geotiff_files(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export every height raster as ``<raster_id>.tif`` and return metadata for each file."""
    headers, pixels = read_tables(spark, source, *HEIGHT_TABLES)
    rasters = Rasters(
        ["raster_id"], HEIGHT_BANDS, headers.withColumns(byte_band_header()), pixels
    )
    files = write_geotiffs(rasters, Store(spark, output).root)
    return headers.join(files, "raster_id").selectExpr(
        "raster_id",
        "file_name",
        "width_px",
        "height_px",
        "affine.c AS origin_x",
        "affine.f AS origin_y",
        "n_samples AS n_pixels",
        "sample_sum AS code_sum",
        "n_bytes",
    )

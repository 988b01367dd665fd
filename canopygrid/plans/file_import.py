"""Jobs that import folders of LAS, LAZ, GeoTIFF and GeoJSON files into the input tables.

A file's site is the first subfolder under ``folder``. Each import overwrites only its own tables,
so all imports can share one ``output``, which then serves as the ``source`` for other jobs.
Unreadable files are recorded with a rejection reason and don't fail the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, ltrim, regexp_extract

from canopygrid.functions.heights import NODATA
from canopygrid.joins import join_dimension
from canopygrid.operators.scenes import SCENE_PIXEL_KEY, with_pixel_centres
from canopygrid.schemas import TABLE_SCHEMAS
from canopygrid.scratch import materialise
from canopygrid.sinks.rasters import PIXEL_KEY
from canopygrid.sources import geotiff, las
from canopygrid.sources.listing import get_rejected_files, list_files
from canopygrid.store import Output, Store


def import_point_folder(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    *,
    pattern: str = "*.[Ll][Aa][SsZz]",
    survey: int = 0,
) -> DataFrame:
    """Decode LAS and LAZ files into one row per point.

    A file's survey year is parsed from its subfolder names and defaults to ``survey``. Writes
    ``lidar_points``, ``lidar_files`` and ``refused_lidar_files``. Stored points include
    ``scanned_at`` if their file contains dates. LAZ files need ``laspy[lazrs]`` on the executors.
    """
    path_year = regexp_extract("below", r"/((?:19|20)\d\d)/", 1).try_cast("int")
    survey_year = coalesce(path_year, lit(survey)).alias("survey")
    validated_files = materialise(
        las.validate_files(list_files(spark, folder, pattern, "tile_id", survey_year))
    )
    store = Store(spark, output)
    store.publish(
        lidar_points=las.decode_files(validated_files),
        **_split_headers_and_rejects(validated_files, "lidar_files"),
    )
    return store.read("lidar_points").drop("scanned_at")


def import_scene_folder(
    spark: SparkSession, folder: str, output: Output = None, *, pattern: str = "*.tif"
) -> DataFrame:
    """Import GeoTIFF scenes and return their pixels with map coordinates.

    Writes ``scene_pixels``, ``scenes`` and ``refused_scenes``. Bands beyond the fourth become
    ``b5`` and so on, and are preserved by ``crop_rasters`` and ``export_geotiffs``.
    """
    files = geotiff.with_file_metadata(list_files(spark, folder, pattern, "scene_id"))
    store = Store(spark, output)
    pixels = _import_geotiffs(store, files, "scenes", "scene_pixels", lambda df: df)
    georeferenced = with_pixel_centres(pixels, store.read("scenes"), "scene_id")
    return georeferenced.select(
        *SCENE_PIXEL_KEY, "x", "y", *pixels.drop(*SCENE_PIXEL_KEY).columns
    )


def import_height_folder(
    spark: SparkSession, folder: str, output: Output = None, *, pattern: str = "*.tif"
) -> DataFrame:
    """Import precomputed GeoTIFF height rasters as one row per pixel, excluding nodata.

    Writes ``height_pixels``, ``height_rasters`` and ``refused_height_rasters``. Files that don't
    contain 8-bit codes with nodata 0 are also rejected.
    """

    def extract_height_codes(pixels: DataFrame) -> DataFrame:
        return pixels.filter(f"NOT b1 <=> {NODATA}").selectExpr(
            "raster_id", *PIXEL_KEY, "b1 AS code"
        )

    files = _describe_single_band_files(spark, folder, pattern, "raster_id")
    format_defect_sql = f"IF(sample_bits != 8, 'not_8_bit', IF(nodata != {NODATA}, 'other_nodata', NULL))"
    files = files.withColumn("defect", coalesce("defect", expr(format_defect_sql)))
    return _import_geotiffs(
        Store(spark, output),
        files,
        "height_rasters",
        "height_pixels",
        extract_height_codes,
    )


def import_ndvi_folder(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    *,
    pattern: str = "*_ndvi_only.tif",
) -> DataFrame:
    """Import GeoTIFF NDVI rasters as one row per scan line.

    Writes ``ndvi_lines``, ``ndvi_rasters`` and ``refused_ndvi_rasters``.
    """

    def group_into_scan_lines(pixels: DataFrame) -> DataFrame:
        samples = expr("sort_array(collect_list(struct(pix_col, b1))).b1 AS samples")
        return pixels.groupBy("ndvi_id", "pix_row").agg(samples)

    files = _describe_single_band_files(spark, folder, pattern, "ndvi_id")
    return _import_geotiffs(
        Store(spark, output), files, "ndvi_rasters", "ndvi_lines", group_into_scan_lines
    )


def import_boundary_folder(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    *,
    pattern: str = "*.geojson",
) -> DataFrame:
    """Import GeoJSON boundary files into ``crop_shapes``. Use ``validate_shapes`` to check them."""
    geojson = ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}")).alias(
        "geojson"
    )
    shapes = list_files(spark, folder, pattern, "shape_id", geojson)
    store = Store(spark, output)
    store.publish(crop_shapes=shapes.select(*TABLE_SCHEMAS["crop_shapes"].names))
    return store.read("crop_shapes")


def _describe_single_band_files(
    spark: SparkSession, folder: str, pattern: str, key: str
) -> DataFrame:
    file_metadata = geotiff.with_file_metadata(list_files(spark, folder, pattern, key))
    defect = expr("coalesce(defect, IF(band_count = 1, NULL, 'not_one_band'))")
    return file_metadata.withColumn("defect", defect)


def _import_geotiffs(
    store: Store,
    file_metadata: DataFrame,
    header_table: str,
    data_table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish the file headers and the decoded pixels, applying ``transform`` to the pixels.

    Corrupt pixel data is only detected during decoding, so any rows already written for a corrupt
    file are removed afterwards.
    """
    key = TABLE_SCHEMAS[header_table].names[0]
    files = materialise(file_metadata)
    store.put(data_table, transform(geotiff.decode_pixels(files, key)))
    corrupt_ids = store.read(data_table).filter("pix_row IS NULL").select(key)
    if not corrupt_ids.isEmpty():
        corrupt_ids = corrupt_ids.distinct()
        store.put(
            data_table,
            join_dimension(store.read(data_table), corrupt_ids, key, "left_anti"),
        )
        flagged_files = files.join(
            corrupt_ids.withColumn("damage", lit("pixels_damaged")), key, "left"
        )
        files = flagged_files.withColumn("defect", coalesce("defect", "damage"))
    store.publish(**_split_headers_and_rejects(files, header_table))
    return store.read(data_table)


def _split_headers_and_rejects(
    validated_files: DataFrame, header_table: str
) -> dict[str, DataFrame]:
    """Split files into valid headers and rejected files, keyed by output table name."""
    key, *fields = TABLE_SCHEMAS[header_table].names
    valid_headers = validated_files.filter("defect IS NULL").select(key, *fields)
    return {
        header_table: valid_headers,
        f"refused_{header_table}": get_rejected_files(validated_files, key),
    }

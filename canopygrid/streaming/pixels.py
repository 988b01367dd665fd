"""Streaming jobs that update tables as raster and scene pixels arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, expr, lit

from canopygrid.areas import AREA_SIDE, AreaPartitionedTable
from canopygrid.functions.bands import ndvi_byte
from canopygrid.functions.numeric import floor_div
from canopygrid.joins import join_dimension
from canopygrid.operators.frames import grid_centre, grid_pixel
from canopygrid.operators.mosaic import SITE_PIXEL_KEY, build_mosaic, first_wins
from canopygrid.operators.scenes import (
    ENRICHMENT_RULES,
    SCENE_KEY,
    SCENE_PIXEL_KEY,
    deduplicate_pixels,
    rejection_reason,
    build_six_band_pixels,
    with_pixel_centres,
)
from canopygrid.plans.mosaics import HEIGHT_TABLES, read_mosaic
from canopygrid.scratch import materialise
from canopygrid.sources.tables import Source, get_fingerprints, read_table
from canopygrid.store import Output, Store
from canopygrid.streaming.batches import (
    FILES_PER_BATCH,
    apply_batches,
    read_file_stream,
)

_WORD_BITS = 64


def stream_site_mosaic(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert each site's height ``mosaic``, preferring the lowest raster id even if it is late."""
    rasters_df = read_table(spark, source, "height_rasters")
    store = Store(spark, output)

    def process_batch(pixels_df: DataFrame) -> None:
        AreaPartitionedTable(store, "mosaic", SITE_PIXEL_KEY).upsert(
            build_mosaic(rasters_df, pixels_df), first_wins
        )

    stream_df = read_file_stream(store, source, "height_pixels", files_per_batch)
    apply_batches(stream_df, store, process_batch, follow)
    centres_df = store.read("mosaic").withColumns(grid_centre())
    return centres_df.select("site_id", "x", "y", "code", "raster_id")


def stream_enrich_scenes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Add the NDVI and height bands to incoming scene pixels, writing each pixel once.

    Appends to ``pixels`` and deduplicates against it, however late a duplicate arrives. Rows from
    rejected or unknown scenes are quarantined in ``set_aside`` with the reason. The height mosaic
    is built once, under ``checkpoint``. Each batch reads only the areas it covers from the mosaic
    and from ``pixels``.
    """
    scenes_df = read_table(spark, source, "scenes")
    reasons_df = scenes_df.select(
        "scene_id",
        coalesce(rejection_reason(ENRICHMENT_RULES), lit("")).alias("reason"),
    )
    store = Store(spark, output)
    checkpoint = store.checkpoint(get_fingerprints(spark, source, *HEIGHT_TABLES))
    mosaic_table = AreaPartitionedTable(checkpoint, "mosaic", SITE_PIXEL_KEY)
    if "mosaic" not in checkpoint:
        mosaic_table.append(read_mosaic(spark, source))
        checkpoint.commit()
    pixels_table, quarantine_table = (
        AreaPartitionedTable(store, name, SCENE_PIXEL_KEY)
        for name in ("pixels", "set_aside")
    )

    def process_batch(pixels_df: DataFrame) -> None:
        new_df = pixels_df
        if "pixels" in store:
            existing_df = pixels_table.read_near(pixels_df).hint("merge")
            new_df = deduplicate_pixels(pixels_df).join(
                existing_df, list(SCENE_PIXEL_KEY), "left_anti"
            )
        coverage_df = with_pixel_centres(pixels_df, scenes_df, "scene_id").withColumns(
            grid_pixel()
        )
        pixels_table.append(
            build_six_band_pixels(
                scenes_df, new_df, mosaic_table.read_near(coverage_df), ndvi_byte()
            )
        )
        flagged_df = join_dimension(pixels_df, reasons_df, "scene_id", "left").fillna(
            "no_header", ["reason"]
        )
        quarantine_table.append(flagged_df.filter("reason != ''"))

    stream_df = read_file_stream(store, source, "scene_pixels", files_per_batch)
    apply_batches(stream_df, store, process_batch, follow)
    return store.read("pixels")


def stream_scene_completeness(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Track which scenes are complete in ``status``, so that scene-level processing can start.

    The ``seen`` table is a bitmap with one bit per pixel, so duplicates are never counted twice.
    """
    sizes_df = read_table(spark, source, "scenes").select(
        "scene_id", "width_px", "height_px"
    )
    store = Store(spark, output)
    bitmap_keys = ("scene_id", "pix_row", "word_no")
    # Areas are stripes of whole scan lines, so checking a line's completeness needs one partition.
    seen_table = AreaPartitionedTable(
        store, "seen", bitmap_keys, [floor_div("pix_row", AREA_SIDE)]
    )

    def merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
        return bitmaps_df.groupBy(*bitmap_keys).agg(bit_or("bits").alias("bits"))

    def process_batch(pixels_df: DataFrame) -> None:
        bits_df = pixels_df.selectExpr(
            "scene_id",
            "pix_row",
            f"pix_col DIV {_WORD_BITS} AS word_no",
            f"shiftleft(1L, pix_col % {_WORD_BITS}) AS bits",
        )
        incoming_df = materialise(merge_bitmaps(bits_df))
        existing_df = (
            seen_table.read_near(incoming_df)
            if "seen" in store
            else incoming_df.limit(0)
        )
        bitmaps_df = existing_df.selectExpr("*", "bits AS old").union(
            incoming_df.selectExpr("*", "0L AS old")
        )
        bitmaps_df = bitmaps_df.groupBy(*bitmap_keys).agg(
            *(bit_or(name).alias(name) for name in ("bits", "old"))
        )
        AreaPartitionedTable(store, "status", SCENE_KEY).upsert(
            _aggregate_completeness(_compute_count_deltas(bitmaps_df, sizes_df)),
            _aggregate_completeness,
        )
        seen_table.upsert(incoming_df, merge_bitmaps)

    stream_df = read_file_stream(store, source, "scene_pixels", files_per_batch)
    apply_batches(stream_df, store, process_batch, follow)
    return store.read("status")


def _compute_count_deltas(bitmaps_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Compute each scan line's increments to its scene's counts, from ``old`` to ``bits``."""
    line_counts_df = bitmaps_df.groupBy("scene_id", "pix_row").agg(
        expr("sum(bit_count(bits)) AS n_seen"), expr("sum(bit_count(old)) AS n_before")
    )
    return join_dimension(
        line_counts_df.filter("n_seen > n_before"), sizes_df, "scene_id", "left"
    ).selectExpr(
        "scene_id",
        "n_seen - n_before AS n_pixels",
        "CAST(width_px AS BIGINT) * height_px AS n_expected",
        "CAST(n_seen = width_px AS BIGINT) AS n_full_lines",
    )


def _aggregate_completeness(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("scene_id").agg(
        F.sum("n_pixels").alias("n_pixels"),
        F.max("n_expected").alias("n_expected"),
        F.sum("n_full_lines").alias("n_full_lines"),
    )
    return totals_df.selectExpr("*", "n_pixels <=> n_expected AS complete")

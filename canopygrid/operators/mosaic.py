"""Merge a site's height rasters into a mosaic and look up heights in it.

A *mosaic* has one row per ``site_id``, ``grid_row`` and ``grid_col`` that holds data, with the
``code`` and ``raster_id`` of the first raster that has a value there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from canopygrid.functions.arrays import densify
from canopygrid.functions.heights import NODATA
from canopygrid.functions.numeric import floor_div
from canopygrid.joins import join_dimension
from canopygrid.lots import deduplicate_and_cluster_pixels
from canopygrid.operators.frames import (
    FRAME_COLUMNS,
    GRID_PIXEL_KEYS,
    bounding_frames,
    grid_pixel,
    with_frames,
)

SITE_KEY = ("site_id",)
SITE_PIXEL_KEY = ("site_id", *GRID_PIXEL_KEYS)


class ShufflePlan(NamedTuple):
    """Shuffle settings for joining pixels to a mosaic in ``deduplicate_and_cluster_pixels``.

    ``ids`` are the columns that identify a raster. Shards are sized for a total of ``n_rows``
    rows and consist of blocks of ``side`` x ``side`` mosaic pixels.
    """

    ids: Sequence[str]
    n_rows: int
    side: int


def map_pixels_to_grid(
    rasters: DataFrame, pixels: DataFrame, keys: Sequence[str] = ("raster_id",)
) -> DataFrame:
    """Map the pixels of the given rasters to the shared grid, dropping nodata."""
    grid_pixels = _with_grid_coordinates(pixels, with_frames(rasters), keys, *SITE_KEY)
    return grid_pixels.select(*SITE_PIXEL_KEY, "code", *keys)


def map_pixels_to_grid_in_windows(
    rasters: DataFrame, pixels: DataFrame, windows: DataFrame
) -> DataFrame:
    """Like ``map_pixels_to_grid``, but clip pixels to their site's frame in ``windows``."""
    window_bounds = windows.select(*SITE_KEY, struct(*FRAME_COLUMNS).alias("w"))
    overlapping = join_dimension(with_frames(rasters), window_bounds, SITE_KEY).filter(
        "row_from < w.row_to AND w.row_from < row_to "
        "AND col_from < w.col_to AND w.col_from < col_to"
    )
    clipped = _with_grid_coordinates(
        pixels, overlapping, ["raster_id"], *SITE_KEY, "w"
    ).filter(
        "grid_row >= w.row_from AND grid_row < w.row_to "
        "AND grid_col >= w.col_from AND grid_col < w.col_to"
    )
    return clipped.select(*SITE_PIXEL_KEY, "code", "raster_id")


def merge_by_rank(
    pixels: DataFrame, frames: DataFrame, keys: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Build one mosaic per ``group_keys`` value, preferring the frame with the lowest ``rank``."""
    aggs = [
        min_by(name, "rank").alias(name)
        for name in ("code", *keys)
        if name not in group_keys
    ]
    return (
        _with_grid_coordinates(pixels, frames, keys, *group_keys, "rank")
        .groupBy(*group_keys, *GRID_PIXEL_KEYS)
        .agg(*aggs)
    )


def _with_grid_coordinates(
    pixels: DataFrame, frames: DataFrame, keys: Sequence[str], *fields: str
) -> DataFrame:
    valid = pixels.select(*keys, "pix_row", "pix_col", "code").filter(
        f"code != {NODATA}"
    )
    origins = frames.select(*dict.fromkeys([*keys, *fields]), "row_from", "col_from")
    return join_dimension(valid, origins, keys).selectExpr(
        "*", "row_from + pix_row AS grid_row", "col_from + pix_col AS grid_col"
    )


def first_wins(placed: DataFrame, *extra: Column) -> DataFrame:
    """Keep the pixel with the lowest ``raster_id`` per grid position, plus ``extra`` aggregates.

    One aggregation merges any number of rasters. It is insensitive to duplicates and row order,
    so it can also merge late-arriving pixels into a stored mosaic.
    """
    return placed.groupBy(*SITE_PIXEL_KEY).agg(
        min_by("code", "raster_id").alias("code"),
        F.min("raster_id").alias("raster_id"),
        *extra,
    )


def build_mosaic(rasters: DataFrame, pixels: DataFrame) -> DataFrame:
    """Merge each site's rasters into a mosaic."""
    return first_wins(map_pixels_to_grid(rasters, pixels))


def get_site_extents(rasters: DataFrame) -> DataFrame:
    """Return the bounding frame of each site's raster headers, including those without pixels."""
    return bounding_frames(with_frames(rasters), "site_id")


def with_height_code(
    df: DataFrame, mosaic: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add ``height_code``: the mosaic's code at each row's ``keys``, ``x`` and ``y``, else 0.

    With pixel centres as the positions, this is nearest-neighbour resampling onto any grid.
    """
    join_keys = [*keys, *GRID_PIXEL_KEYS]
    codes = mosaic.select(*join_keys, col("code").alias("height_code"))
    # Use a sort-merge join: a mosaic's compressed size is too misleading to decide on a broadcast.
    joined = df.withColumns(grid_pixel()).join(codes.hint("merge"), join_keys, "left")
    return joined.select(*df.columns, "height_code").fillna(NODATA, ["height_code"])


def deduplicate_with_height_code(
    df: DataFrame, mosaic: DataFrame, shuffle_plan: ShufflePlan | None = None
) -> DataFrame:
    """Like ``with_height_code``, but deduplicate rows and drop ``site_id``, ``x`` and ``y``.

    Duplicates map to the same mosaic pixel. Collecting each pixel's few rows into a set removes
    them before the shuffle that the join needs anyway.

    If ``shuffle_plan`` is given, the compressed shuffle of ``deduplicate_and_cluster_pixels`` is
    used instead, and the result can be written as is.
    """
    gridded = df.withColumns(grid_pixel()).drop("x", "y")
    codes = mosaic.select(*SITE_PIXEL_KEY, col("code").alias("height_code"))
    if shuffle_plan:
        joined = deduplicate_and_cluster_pixels(
            gridded, *shuffle_plan, lookup=codes, on=SITE_PIXEL_KEY
        ).drop(*SITE_KEY)
    else:
        distinct_rows = collect_set(
            struct(*gridded.drop(*SITE_PIXEL_KEY).columns)
        ).alias("rows")
        grouped = gridded.groupBy(*SITE_PIXEL_KEY).agg(distinct_rows)
        joined = grouped.join(codes.hint("merge"), list(SITE_PIXEL_KEY), "left")
        joined = joined.select(inline("rows"), "height_code")
    return joined.fillna(NODATA, ["height_code"])


def repartition_with_height_code(
    pixels: DataFrame,
    id_columns: Sequence[str],
    mosaic: DataFrame,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Like ``with_height_code``, for the pixels of whole rasters identified by ``id_columns``.

    A single shuffle joins the heights, deduplicates and produces sorted shards, without ``x`` and
    ``y``, that can be written as is. Both inputs are counted first, so should be cheap to read.
    """
    join_keys = [*keys, *GRID_PIXEL_KEYS]
    gridded = pixels.withColumns(grid_pixel()).drop("x", "y")
    codes = mosaic.select(*join_keys, col("code").alias("height_code"))
    joined = deduplicate_and_cluster_pixels(
        gridded, id_columns, gridded.count() + codes.count(), lookup=codes, on=join_keys
    )
    return joined.fillna(NODATA, ["height_code"])


def compare_with_mosaic(placed: DataFrame) -> DataFrame:
    """Deduplicate pixels and compare each one with the mosaic.

    Adds ``wins``, whether the mosaic uses the pixel, and ``diff``, the absolute code difference.
    """
    window = Window.partitionBy(*SITE_PIXEL_KEY).orderBy("raster_id")
    return placed.distinct().withColumns(
        {
            "wins": row_number().over(window) == 1,
            "diff": F.abs(col("code") - first("code").over(window)),
        }
    )


def pack_blocks(pixels: DataFrame, key: str, size: int) -> DataFrame:
    """Pack distinct pixels into dense blocks of ``size`` x ``size`` codes in row-major order."""
    entries = pixels.selectExpr(
        key,
        f"CAST(pix_row DIV {size} AS INT) AS block_row",
        f"CAST(pix_col DIV {size} AS INT) AS block_col",
        f"struct(pix_row % {size} * {size} + pix_col % {size} AS place, code AS value) AS entry",
    )
    blocks = entries.groupBy(key, "block_row", "block_col").agg(
        count("*").alias("n_pixels"), sort_array(collect_list("entry")).alias("entries")
    )
    return blocks.withColumn("codes", densify("entries", lit(size * size))).drop(
        "entries"
    )


def unpack_blocks(blocks: DataFrame, key: str, size: int) -> DataFrame:
    """Explode dense blocks into pixels, dropping nodata. The inverse of ``pack_blocks``."""
    codes = blocks.select(
        key, "block_row", "block_col", posexplode("codes").alias("at", "code")
    )
    return codes.filter(f"code != {NODATA}").selectExpr(
        key,
        f"CAST(block_row * {size} + at DIV {size} AS INT) AS pix_row",
        f"block_col * {size} + at % {size} AS pix_col",
        "code",
    )


def build_overviews(pixels: DataFrame, key: str, factors: Sequence[int]) -> DataFrame:
    """Downsample distinct pixels into one overview level per factor.

    Pixels are shuffled once, into squares aligned with every level's pixel boundaries. All levels
    are then aggregated within each partition.
    """
    square_size = math.lcm(*factors)
    partition_keys = (key, "square_row", "square_col")
    partitioned = pixels.selectExpr(
        key,
        "pix_row",
        "pix_col",
        "code",
        f"pix_row DIV {square_size} AS square_row",
        f"pix_col DIV {square_size} AS square_col",
    ).repartition(*partition_keys)
    scaled = partitioned.withColumn(
        "factor", explode(lit(sorted(set(factors))))
    ).withColumns(
        {
            axis: expr(f"CAST({axis} DIV factor AS INT)")
            for axis in ("pix_row", "pix_col")
        }
    )
    return (
        scaled.groupBy(*partition_keys, "factor", "pix_row", "pix_col")
        .agg(
            count("*").alias("n_pixels"),
            avg("code").alias("mean_code"),
            F.max("code").alias("max_code"),
        )
        .drop("square_row", "square_col")
    )

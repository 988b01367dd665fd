"""Rasterise one-metre cells to half-metre pixels, in sparse or dense form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from canopygrid.functions.arrays import densify
from canopygrid.functions.heights import encode_height
from canopygrid.operators.cells import tile_extents
from canopygrid.operators.frames import PIXELS_PER_METRE, frame_pixel
from canopygrid.session import spread

_PIXEL_OFFSETS_SQL = f"explode(sequence(0, {PIXELS_PER_METRE - 1}))"


def fill_null_heights_with_zero(cells: DataFrame) -> DataFrame:
    """Set the height to 0 for cells with no ground return, as an alternative to gap filling."""
    return cells.fillna(0.0, ["height"])


def get_tile_extents(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each tile's raster frame, plus ``extra_aggs`` computed over its cells.

    Cell (cx, cy) is rasterised with its north-west corner at (cx, cy).
    """
    return tile_extents(cells, *extra_aggs).selectExpr(
        "* EXCEPT (min_cx, max_cx, min_cy, max_cy)",
        f"-max_cy * {PIXELS_PER_METRE} AS row_from",
        f"(1 - min_cy) * {PIXELS_PER_METRE} AS row_to",
        f"min_cx * {PIXELS_PER_METRE} AS col_from",
        f"(max_cx + 1) * {PIXELS_PER_METRE} AS col_to",
    )


def rasterise_cells(cells: DataFrame) -> DataFrame:
    """Explode each cell with a non-null height into four grid pixels with its height ``code``."""
    return (
        cells.filter("height IS NOT NULL")
        .withColumn("code", encode_height("height"))
        .withColumn("down", expr(_PIXEL_OFFSETS_SQL))
        .withColumn("across", expr(_PIXEL_OFFSETS_SQL))
        .selectExpr(
            "* EXCEPT (cx, cy, down, across)",
            f"down - cy * {PIXELS_PER_METRE} AS grid_row",
            f"across + cx * {PIXELS_PER_METRE} AS grid_col",
        )
    )


def build_tile_pixels(cells: DataFrame) -> DataFrame:
    """Rasterise cells to tile-relative pixels. ``cells`` must include the tile's frame columns."""
    return (
        rasterise_cells(cells)
        .withColumns(frame_pixel())
        .select("tile_id", "pix_row", "pix_col", "code")
    )


def build_scan_lines(cells: DataFrame) -> DataFrame:
    """Build each tile's dense scan lines (``tile_id``, ``pix_row``, ``codes``), with 0 for nodata.

    Only cells and one small row per line are shuffled. Nodata is filled in afterwards, in whole
    runs, so an outlier far from its tile adds little cost.
    """
    line_extents = tile_extents(cells).selectExpr(
        "tile_id",
        "min_cx",
        "max_cx",
        "max_cy",
        "explode(sequence(min_cy, max_cy)) AS cy",
    )
    encoded_cells = cells.filter("height IS NOT NULL").select(
        "tile_id",
        "cy",
        struct("cx", encode_height("height").alias("code")).alias("cell"),
    )
    entries = expr(
        "transform(cells, c -> struct(c.cx - min_cx AS place, c.code AS value))"
    )
    lines = (
        spread(
            encoded_cells.unionByName(line_extents, allowMissingColumns=True),
            "tile_id",
            "cy",
        )
        .groupBy("tile_id", "cy")
        .agg(
            sort_array(collect_list("cell")).alias("cells"),
            *(F.max(bound).alias(bound) for bound in ("min_cx", "max_cx", "max_cy")),
        )
        .withColumn("entries", entries)
        .withColumn(
            "codes", densify("entries", expr("max_cx - min_cx + 1"), PIXELS_PER_METRE)
        )
    )
    return lines.withColumn("down", expr(_PIXEL_OFFSETS_SQL)).selectExpr(
        "tile_id",
        f"CAST((max_cy - cy) * {PIXELS_PER_METRE} + down AS INT) AS pix_row",
        "codes",
    )

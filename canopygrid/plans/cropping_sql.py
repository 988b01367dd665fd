"""DuckDB reference queries for the jobs in ``cropping`` that have exact results."""

from canopygrid.plans.common_sql import (
    PIXEL_CENTRE,
    FRAMED_MOSAIC,
    PIXELS,
    SHAPES,
    fractional_column,
    fractional_row,
    point_in_polygon_sql,
)


def _crop_windows_cte(headers: str, key: str, join_condition: str) -> str:
    row = fractional_row("x1", "y1")
    column = fractional_column("x1", "y1")
    return f"""windows AS (
        SELECT {key}, shape_id, h.site_id, affine, h.site_id = p.site_id AS same_site,
               greatest(0, floor(min({row})))::INT AS row_off,
               greatest(0, floor(min({column})))::INT AS col_off,
               least(height_px, ceil(max({row})))::INT - row_off AS n_rows,
               least(width_px, ceil(max({column})))::INT - col_off AS n_cols
        FROM {headers} h JOIN positions p ON {join_condition}
        WHERE status = 'grid' AND srid = 28992
        GROUP BY {key}, shape_id, h.site_id, p.site_id, affine, height_px, width_px
        HAVING n_rows > 0 AND n_cols > 0
    )"""


CROPPED_MOSAICS = f"""
    WITH {FRAMED_MOSAIC}, {SHAPES},
    starts AS (
        SELECT shape_id, floor(min(x1) * 2) / 2 AS shape_west, ceil(max(y1) * 2) / 2 AS shape_north
        FROM positions GROUP BY shape_id
    )
    SELECT DISTINCT shape_id, floor((least(north, shape_north) - y) * 2)::INT AS pix_row,
           floor((x - greatest(west, shape_west)) * 2)::INT AS pix_col, x, y, code
    FROM framed JOIN ({point_in_polygon_sql("mosaic")}) USING (site_id, x, y) JOIN starts USING (shape_id)"""

CROPPED_RASTERS = f"""
    WITH {SHAPES}, {_crop_windows_cte("height_rasters", "raster_id", "h.site_id = p.site_id")},
    places AS (
        SELECT *, {PIXEL_CENTRE}
        FROM windows, range(row_off, row_off + n_rows) AS lines(pix_row),
             range(col_off, col_off + n_cols) AS line(pix_col)
    ),
    held AS (SELECT DISTINCT shape_id, x, y, true AS is_inside FROM ({point_in_polygon_sql("places")}))
    SELECT DISTINCT raster_id, shape_id, (pix_row - row_off)::INT AS pix_row,
           (pix_col - col_off)::INT AS pix_col, if(is_inside, coalesce(code, 0), 0) AS code
    FROM places LEFT JOIN held USING (shape_id, x, y)
    LEFT JOIN height_pixels USING (raster_id, pix_row, pix_col)"""

CROPPED_SCENES = f"""
    WITH {PIXELS}, {SHAPES}, {_crop_windows_cte("scenes", "scene_id", "h.site_id = p.site_id")}
    SELECT DISTINCT scene_id, shape_id, pix_row - row_off AS pix_row, pix_col - col_off AS pix_col,
           b1, b2, b3, b4
    FROM pixels JOIN ({point_in_polygon_sql("pixels")}) USING (site_id, x, y)
    JOIN windows USING (scene_id, shape_id)"""

CROP_WINDOWS = f"""
    WITH {SHAPES}, {_crop_windows_cte("scenes", "scene_id", "true")}
    SELECT shape_id, scene_id, same_site, row_off, col_off, n_cols AS width_px, n_rows AS height_px,
           affine.c + affine.a * col_off + affine.b * row_off AS origin_x,
           affine.f + affine.d * col_off + affine.e * row_off AS origin_y
    FROM windows"""

CLIPPED_POINTS = f"""
    WITH {SHAPES},
    points AS (
        FROM lidar_points JOIN lidar_files USING (tile_id) WHERE isfinite(x) AND isfinite(y)
    ),
    held AS (SELECT DISTINCT site_id, x, y, shape_id FROM ({point_in_polygon_sql("points")}))
    SELECT shape_id, tile_id, x, y, if(isfinite(z), z, NULL) AS z, classification
    FROM points JOIN held USING (site_id, x, y)"""

"""DuckDB reference queries for the jobs in ``height_rasters``."""

from canopygrid.plans.common_sql import CELLS, FILE_NAME, height_code_sql, filled

_ZERO_FILLED_HEIGHT_CODE = height_code_sql("coalesce(height, 0)")


def _rasterise_sql(cells_table: str) -> str:
    return f"""
        SELECT tile_id, (top_row + down)::INT AS pix_row, (left_col + across)::INT AS pix_col,
               {height_code_sql("height")} AS code
        FROM (
            SELECT *, 2 * (max(cy) OVER tile - cy) AS top_row,
                   2 * (cx - min(cx) OVER tile) AS left_col
            FROM {cells_table} WINDOW tile AS (PARTITION BY tile_id)
        ), range(2) AS lines(down), range(2) AS places(across)
        WHERE height IS NOT NULL"""


CELL_GRID = f"WITH {CELLS} SELECT tile_id, cx, cy, z_veg, z_ground, height FROM cells"

HEIGHT_RASTER = f"""
    WITH {CELLS}, bare AS (SELECT * REPLACE (coalesce(height, 0) AS height) FROM cells)
    {_rasterise_sql("bare")}"""

FILLED_RASTER = (
    f"WITH RECURSIVE {CELLS}, {filled('cells', 'tile_id')} {_rasterise_sql('filled')}"
)

CONVERTED_FILES = f"""
    WITH {CELLS}
    SELECT tile_id, replace(file_path, '.LAZ', '.parquet') AS grid_path,
           replace(file_path, '.LAZ', '.tif') AS raster_path,
           min(cx) AS origin_x, max(cy) AS origin_y,
           (2 * (max(cx) - min(cx)) + 2)::INT AS width_px,
           (2 * (max(cy) - min(cy)) + 2)::INT AS height_px,
           4 * count(cx) AS n_pixels, 4 * sum(if(cx IS NULL, 0, {_ZERO_FILLED_HEIGHT_CODE}))::BIGINT AS code_sum
    FROM lidar_files LEFT JOIN cells USING (tile_id)
    WHERE regexp_matches({FILE_NAME}, '[^HN1][.]LAZ$')
    GROUP BY tile_id, file_path"""

SCAN_LINES = f"""
    WITH {CELLS},
    lines AS (
        SELECT tile_id, min(cx) AS west, max(cx) AS east, max(cy) AS north,
               unnest(range(2 * (max(cy) - min(cy)) + 2)) AS pix_row
        FROM cells GROUP BY tile_id
    ),
    places AS (
        SELECT tile_id, pix_row, pix_col, west + pix_col // 2 AS cx, north - pix_row // 2 AS cy
        FROM (SELECT *, unnest(range(2 * (east - west) + 2)) AS pix_col FROM lines)
    )
    SELECT tile_id, pix_row::INT AS pix_row,
           list(if(n_points IS NULL, 0, {_ZERO_FILLED_HEIGHT_CODE}) ORDER BY pix_col) AS codes
    FROM places LEFT JOIN cells USING (tile_id, cx, cy)
    GROUP BY tile_id, pix_row"""

CELL_SQUARES = f"""
    WITH {CELLS}
    SELECT tile_id, cx, cy, height,
           printf('POLYGON((%d %d,%d %d,%d %d,%d %d,%d %d))',
                  cx, cy, cx, cy - 1, cx + 1, cy - 1, cx + 1, cy, cx, cy) AS wkt
    FROM cells"""

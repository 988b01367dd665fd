"""DuckDB SQL equivalents of the jobs in ``upserts``, computed as a full refresh."""

from canopygrid.plans.common_sql import (
    CELLS,
    MOSAIC,
    SURVEY_CELLS,
    cell_grid_sql,
    mosaic_sql,
)

MERGED_CELL_GRID = f"""
    WITH {CELLS},
    first_load AS (
        SELECT *, floor(epoch_us(scanned_at) / 86400e6) AS day FROM lidar_points
        QUALIFY day IS NULL OR day = min(day) OVER (PARTITION BY tile_id)
    ),
    old AS ({cell_grid_sql("first_load", "tile_id")})
    SELECT tile_id, cx, cy, cells.z_veg, cells.z_ground, cells.height,
           CASE WHEN old.n_points IS NULL THEN 'inserted'
                WHEN cells.z_veg IS DISTINCT FROM old.z_veg
                  OR cells.z_ground IS DISTINCT FROM old.z_ground THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM cells LEFT JOIN old USING (tile_id, cx, cy)"""

MERGED_MOSAIC = f"""
    WITH {MOSAIC},
    early AS (FROM height_rasters WHERE modified_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'),
    old AS ({mosaic_sql("early")})
    SELECT mosaic.*,
           CASE WHEN old.raster_id IS NULL THEN 'inserted'
                WHEN old.raster_id != mosaic.raster_id THEN 'replaced'
                ELSE 'unchanged' END AS outcome
    FROM mosaic LEFT JOIN old USING (site_id, x, y)"""

NEWEST_HEIGHTS = f"""
    WITH {SURVEY_CELLS}
    SELECT site_id, cx, cy, height, survey, count(*) OVER cell AS n_surveys
    FROM survey_cells
    WINDOW cell AS (PARTITION BY site_id, cx, cy)
    QUALIFY row_number() OVER (cell ORDER BY height IS NULL, survey DESC) = 1"""

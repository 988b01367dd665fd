"""DuckDB reference queries for the results of the ``points`` streams after all files arrive."""

from canopygrid.plans.common_sql import CELLS

COUNTED_CELL_GRID = f"""
    WITH {CELLS} SELECT tile_id, cx, cy, z_veg, z_ground, height, n_points FROM cells"""

SCAN_PROGRESS = """
    SELECT tile_id, date_trunc('minute', make_timestamp(epoch_us(scanned_at))) AS minute_start,
           count(*) AS n_points, count(*) FILTER (classification = 2) AS n_ground,
           count(*) FILTER (classification = 1) AS n_veg,
           count(*) FILTER ((isfinite(x) AND isfinite(y) AND isfinite(z)) IS NOT true) AS n_broken
    FROM lidar_points WHERE scanned_at IS NOT NULL
    GROUP BY ALL"""

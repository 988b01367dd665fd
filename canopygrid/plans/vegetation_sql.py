"""DuckDB SQL equivalents of the jobs in ``vegetation``."""

from canopygrid.plans.common_sql import (
    MOSAIC,
    OBSERVED,
    SHAPES,
    fractional_column,
    fractional_row,
    point_in_polygon_sql,
    with_heights,
)

_NDVI_SUMMARY = """count(*) AS n_pixels, avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi,
    max(ndvi) AS max_ndvi"""


def _sample_pixels_sql(points_table: str) -> str:
    """Return SQL that joins each point to every valid pixel of its site that contains it."""
    return f"""
        SELECT wanted.*, b1, b2, b3, b4, ndvi, shot_at, affine
        FROM (
            SELECT p.*, scene_id, floor({fractional_row("x", "y")})::INT AS pix_row,
                   floor({fractional_column("x", "y")})::INT AS pix_col
            FROM {points_table} p JOIN scenes USING (site_id)
        ) wanted JOIN observed USING (scene_id, pix_row, pix_col)"""


ZONAL_HEIGHTS = f"""
    WITH {MOSAIC}, {SHAPES},
    held AS (
        SELECT shape_id, feature_no, (code - 1) ** 2 / 2550 AS metres
        FROM mosaic JOIN ({point_in_polygon_sql("mosaic")}) USING (site_id, x, y)
    )
    SELECT shape_id, feature_no, count(metres) AS n_pixels, count(*) FILTER (metres >= 2) AS n_tall,
           avg(metres) AS mean_height, median(metres) AS median_height, max(metres) AS max_height
    FROM features LEFT JOIN held USING (shape_id, feature_no)
    WHERE status = 'grid' AND kind IN ('Polygon', 'MultiPolygon')
    GROUP BY ALL"""

ZONAL_NDVI = f"""
    WITH {OBSERVED}, {SHAPES}
    SELECT shape_id, feature_no, scene_id, shot_at, {_NDVI_SUMMARY}
    FROM observed JOIN ({point_in_polygon_sql("observed")}) USING (site_id, x, y)
    GROUP BY ALL"""

NDVI_BY_HEIGHT = f"""
    WITH {MOSAIC}, {OBSERVED}
    SELECT scene_id, if(height_code = 0, -1, floor((height_code - 1) ** 2 / 2550))::INT AS height_m,
           {_NDVI_SUMMARY}
    FROM ({with_heights("observed")})
    GROUP BY ALL"""

NDVI_CHANGE = f"""
    WITH {OBSERVED},
    squares AS (
        SELECT scene_id, floor(x / 10)::BIGINT AS square_x, floor(y / 10)::BIGINT AS square_y,
               site_id, shot_at, (sum(b4) - sum(b3)) / (sum(b4) + sum(b3) + 1e-10) AS ndvi
        FROM observed WHERE shot_at IS NOT NULL GROUP BY ALL
    )
    SELECT *, lag(scene_id) OVER history AS prev_scene_id,
           ndvi - lag(ndvi) OVER history AS ndvi_delta
    FROM squares
    WINDOW history AS (PARTITION BY site_id, square_x, square_y ORDER BY shot_at, scene_id)"""

GREENEST_COMPOSITE = f"""
    WITH {OBSERVED}
    SELECT site_id, floor(x / 2)::BIGINT AS square_x, floor(y / 2)::BIGINT AS square_y,
           scene_id, b1, b2, b3, b4, ndvi, count(DISTINCT scene_id) OVER square AS n_scenes
    FROM observed
    WINDOW square AS (PARTITION BY site_id, square_x, square_y)
    QUALIFY row_number() OVER (square ORDER BY ndvi DESC, scene_id, pix_row, pix_col) = 1"""

SCENE_MOSAIC = f"""
    WITH {OBSERVED},
    upright AS (
        FROM scenes
        WHERE band_count = 4 AND sample_bits = 16 AND srid = 28992 AND affine.b = 0 AND affine.d = 0
    ),
    grids AS (
        SELECT site_id, arg_min(affine.a, scene_id) AS x_step,
               arg_min(affine.e, scene_id) AS y_step, min(affine.c) AS west, max(affine.f) AS north
        FROM upright GROUP BY site_id
    ),
    windows AS (
        SELECT grids.*,
               floor((affine.f - north) / y_step)::INT AS row_from,
               ceil((affine.f + affine.e * height_px - north) / y_step)::INT AS row_to,
               floor((affine.c - west) / x_step)::INT AS col_from,
               ceil((affine.c + affine.a * width_px - west) / x_step)::INT AS col_to
        FROM grids JOIN upright USING (site_id)
    ),
    targets AS (
        SELECT DISTINCT site_id, down, across, west + x_step * (across + 0.5) AS x,
               north + y_step * (down + 0.5) AS y
        FROM windows, range(row_from, row_to) AS lines(down),
             range(col_from, col_to) AS line(across)
    )
    SELECT site_id, down::INT AS pix_row, across::INT AS pix_col, scene_id, b1, b2, b3, b4
    FROM ({_sample_pixels_sql("targets")}) WHERE affine.b = 0 AND affine.d = 0
    QUALIFY scene_id = min(scene_id) OVER (PARTITION BY site_id, down, across)"""

COLOURED_POINTS = f"""
    WITH {OBSERVED},
    points AS MATERIALIZED (
        FROM lidar_points LEFT JOIN lidar_files USING (tile_id) WHERE isfinite(x) AND isfinite(y)
    ),
    spots AS (SELECT DISTINCT site_id, x, y FROM points),
    newest AS (
        FROM ({_sample_pixels_sql("spots")})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY site_id, x, y ORDER BY shot_at DESC NULLS LAST, scene_id
        )
    )
    SELECT tile_id, x, y, if(isfinite(z), z, NULL) AS z, classification, scene_id, b1, b2, b3, b4
    FROM points LEFT JOIN newest USING (site_id, x, y)"""

PLOT_SAMPLES = f"""
    WITH {MOSAIC}, {OBSERVED},
    plots AS (SELECT DISTINCT * FROM field_plots WHERE isfinite(x) AND isfinite(y)),
    measured AS ({with_heights("plots")})
    SELECT plot_id, scene_id, pix_row, pix_col, b1, b2, b3, b4, ndvi, height_code,
           nullif(lower(trim(cover, ' ')), '') AS cover
    FROM ({_sample_pixels_sql("measured")})"""

"""DuckDB reference queries for the pipelines in ``chains``."""

from canopygrid.plans.common_sql import (
    CELLS,
    FILE_NAME,
    SHAPES,
    height_code_sql,
    point_in_polygon_sql,
)
from canopygrid.plans.cropping_sql import CROP_WINDOWS, CROPPED_SCENES
from canopygrid.plans.enrichment_sql import ENRICHED_SCENES
from canopygrid.plans.scene_quality_sql import STRETCHED_SCENES

CROPPED_SURVEY_MOSAICS = f"""
    WITH {CELLS}, {SHAPES},
    merged AS (
        SELECT site_id, survey, cx + across::DOUBLE AS x, cy - down::DOUBLE AS y,
               first({height_code_sql("coalesce(height, 0)")} ORDER BY file_path, tile_id) AS code,
               first(tile_id ORDER BY file_path, tile_id) AS winner
        FROM cells JOIN lidar_files USING (tile_id),
             unnest([0.25, 0.75]) AS places(across), unnest([0.25, 0.75]) AS lines(down)
        WHERE regexp_matches({FILE_NAME}, '[^HN1][.]LAZ$')
        GROUP BY ALL
    ),
    corners AS (SELECT site_id, survey, min(x) AS west, max(y) AS north FROM merged GROUP BY ALL),
    starts AS (
        SELECT shape_id, floor(min(x1) * 2) / 2 AS shape_west, ceil(max(y1) * 2) / 2 AS shape_north
        FROM positions GROUP BY shape_id
    )
    SELECT DISTINCT shape_id, survey, floor((least(north, shape_north) - y) * 2)::INT AS pix_row,
           floor((x - greatest(west, shape_west)) * 2)::INT AS pix_col, x, y, code,
           winner AS tile_id
    FROM merged JOIN corners USING (site_id, survey)
    JOIN ({point_in_polygon_sql("merged")}) USING (site_id, x, y) JOIN starts USING (shape_id)"""

CROPPED_PRODUCTS = f"""
    WITH products AS (
        SELECT scene_id, pix_row, pix_col,
               unnest(['enriched', 'normalised', 'stack']) AS product,
               unnest([[b1, b2, b3, b4, ndvi, height_code], [s1, s2, s3, alpha, s4],
                       [ndvi, height_code]]) AS bands
        FROM ({ENRICHED_SCENES}) JOIN ({STRETCHED_SCENES}) USING (scene_id, pix_row, pix_col)
    )
    SELECT product, c.scene_id, shape_id, c.pix_row, c.pix_col,
           [coalesce(band, 0) FOR band IN bands] AS samples
    FROM ({CROPPED_SCENES}) c JOIN ({CROP_WINDOWS}) w USING (scene_id, shape_id)
    JOIN products p ON p.scene_id = c.scene_id
     AND p.pix_row = c.pix_row + row_off AND p.pix_col = c.pix_col + col_off"""

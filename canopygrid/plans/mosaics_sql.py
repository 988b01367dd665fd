"""DuckDB SQL equivalents of the table-valued jobs in ``mosaics``."""

from canopygrid.plans.common_sql import (
    PIXEL_CENTRE,
    FILE_NAME,
    FRAMED_MOSAIC,
    MOSAIC,
    mosaic_sql,
)

SITE_MOSAIC = f"WITH {FRAMED_MOSAIC} SELECT site_id, pix_row, pix_col, code, raster_id FROM framed"

MERGED_FOLDERS = f"""
    WITH kept AS (
        SELECT *, max(raster_id) OVER (PARTITION BY site_id) AS dropped_raster_id
        FROM height_rasters WHERE regexp_matches({FILE_NAME}, '[^empty][.]tif$')
        QUALIFY raster_id < dropped_raster_id
    ),
    merged AS ({mosaic_sql("kept")})
    SELECT site_id, count(*) AS n_files, dropped_raster_id,
           min(affine.c) AS origin_x, max(affine.f) AS origin_y,
           (max(2 * affine.c + width_px) - 2 * origin_x)::INT AS width_px,
           (2 * origin_y - min(2 * affine.f - height_px))::INT AS height_px,
           (SELECT count(*) FROM merged WHERE site_id = kept.site_id) AS n_pixels,
           (SELECT coalesce(sum(code), 0)::BIGINT FROM merged WHERE site_id = kept.site_id)
               AS code_sum
    FROM kept GROUP BY site_id, dropped_raster_id"""

MOSAIC_BLOCKS = f"""
    WITH {FRAMED_MOSAIC},
    places AS (
        SELECT *, block_row * 32 + place // 32 AS pix_row, block_col * 32 + place % 32 AS pix_col
        FROM (
            SELECT DISTINCT site_id, pix_row // 32 AS block_row, pix_col // 32 AS block_col
            FROM framed
        ), range(1024) AS block(place)
    )
    SELECT site_id, block_row, block_col, count(code) AS n_pixels,
           list(coalesce(code, 0) ORDER BY place) AS codes
    FROM places LEFT JOIN framed USING (site_id, pix_row, pix_col)
    GROUP BY ALL"""

OVERVIEWS = f"""
    WITH {FRAMED_MOSAIC}
    SELECT site_id, factor, pix_row // factor AS pix_row, pix_col // factor AS pix_col,
           count(*) AS n_pixels, avg(code) AS mean_code, max(code) AS max_code
    FROM framed, unnest([2, 4, 8, 16, 32]) AS levels(factor)
    GROUP BY ALL"""

OVERLAPS = f"""
    WITH {MOSAIC},
    own AS (
        SELECT DISTINCT raster_id, site_id, {PIXEL_CENTRE}, code
        FROM height_pixels JOIN height_rasters USING (raster_id) WHERE code != 0
    ),
    compared AS (
        SELECT own.raster_id, own.raster_id = mosaic.raster_id AS wins,
               abs(own.code - mosaic.code) AS diff
        FROM own JOIN mosaic USING (site_id, x, y)
    )
    SELECT raster_id, count(diff) AS n_pixels, count(*) FILTER (wins) AS n_used,
           count(*) FILTER (NOT wins AND diff = 0) AS n_agree,
           n_pixels - n_used - n_agree AS n_conflict, max(diff) FILTER (diff > 0) AS max_diff
    FROM height_rasters LEFT JOIN compared USING (raster_id)
    GROUP BY raster_id"""

TREE_CROWNS = f"""
    WITH RECURSIVE {MOSAIC},
    tall AS (SELECT site_id, x, y, (code - 1) ** 2 / 2550 AS metres FROM mosaic WHERE code >= 73),
    leads AS (
        SELECT site_id, x, y, to_x, to_y
        FROM tall JOIN (
            SELECT site_id, x + dx / 2 AS x, y + dy / 2 AS y, x AS to_x, y AS to_y,
                   metres AS offered
            FROM tall, range(-3, 4) AS across(dx), range(-3, 4) AS up(dy)
            WHERE dx * dx + dy * dy <= 9
        ) USING (site_id, x, y)
        QUALIFY row_number() OVER (PARTITION BY site_id, x, y ORDER BY offered DESC, to_x, to_y) = 1
    ),
    walks AS (
        SELECT site_id, x, y, metres FROM tall
        UNION ALL
        SELECT site_id, to_x, to_y, metres
        FROM walks JOIN leads USING (site_id, x, y) WHERE to_x != x OR to_y != y
    )
    SELECT site_id, x, y, max(metres) AS top_height, count(*) / 4 AS crown_area,
           avg(metres) AS mean_height
    FROM walks JOIN leads USING (site_id, x, y) WHERE to_x = x AND to_y = y
    GROUP BY ALL"""

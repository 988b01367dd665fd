"""DuckDB reference queries for the jobs in ``enrichment``."""

from canopygrid.plans.common_sql import (
    CELLS,
    PIXEL_CENTRE,
    FILE_NAME,
    MOSAIC,
    PIXELS,
    SHAPES,
    TRUE_NDVI,
    WRAPPED_NDVI,
    height_code_sql,
    point_in_polygon_sql,
    with_heights,
)

_SIX_BANDS = f"""
    SELECT scene_id, pix_row, pix_col, b1, b2, b3, b4, {WRAPPED_NDVI} AS ndvi, height_code
    FROM ({with_heights("pixels")}) WHERE band_count = 4 AND srid = 28992"""

ENRICHED_SCENES = f"WITH {MOSAIC}, {PIXELS} {_SIX_BANDS}"

ENRICHED_FOLDER = f"""
    WITH {MOSAIC}, {PIXELS}
    SELECT scene_id, replace({FILE_NAME}, '.tif', '_ndvi_height.tif') AS out_name,
           coalesce(band_count = 4 AND srid = 28992, false) AS accepted,
           count(pix_row) AS n_pixels, count(*) FILTER (height_code != 0) AS n_with_height,
           coalesce(sum(ndvi), 0)::BIGINT AS ndvi_sum,
           coalesce(sum(height_code), 0)::BIGINT AS height_sum
    FROM scenes LEFT JOIN ({_SIX_BANDS}) USING (scene_id)
    WHERE left({FILE_NAME}, 4) IN ('2018', '2019', '201|') AND suffix(file_path, 'cropped.tif')
    GROUP BY ALL"""

SCENES_WITH_NEWEST_HEIGHTS = f"""
    WITH {CELLS}, {SHAPES}, {PIXELS},
    newest AS (FROM lidar_files QUALIFY survey = max(survey) OVER (PARTITION BY site_id)),
    merged AS (
        SELECT site_id, cx + across::DOUBLE AS x, cy - down::DOUBLE AS y,
               arg_min({height_code_sql("coalesce(height, 0)")}, tile_id) AS code
        FROM cells JOIN newest USING (tile_id),
             unnest([0.25, 0.75]) AS places(across), unnest([0.25, 0.75]) AS lines(down)
        GROUP BY ALL
    ),
    mosaic AS (FROM merged SEMI JOIN ({point_in_polygon_sql("merged")}) USING (site_id, x, y))
    {_SIX_BANDS}"""

NDVI_RASTERS = f"""
    WITH {PIXELS}
    SELECT scene_id, pix_row, pix_col, {WRAPPED_NDVI} AS ndvi FROM pixels WHERE band_count = 4"""

NDVI_HEIGHT_STACK = f"""
    WITH {MOSAIC},
    numbered AS (
        SELECT DISTINCT ndvi_id, pix_row, (place - 1)::INT AS pix_col, ndvi
        FROM ndvi_lines, unnest(samples) WITH ORDINALITY AS line(ndvi, place)
    ),
    centres AS (
        SELECT *, {PIXEL_CENTRE} FROM numbered JOIN ndvi_rasters USING (ndvi_id) WHERE srid = 28992
    )
    SELECT ndvi_id, pix_row, pix_col, ndvi, height_code FROM ({with_heights("centres")})"""

LOCATED_NDVI = f"""
    WITH {PIXELS}
    SELECT scene_id, pix_row, pix_col, x, y, {TRUE_NDVI} AS ndvi,
           if(ndvi < 0, 0, floor(ndvi * 255))::INT AS ndvi_byte
    FROM pixels WHERE band_count = 4 AND srid = 28992"""

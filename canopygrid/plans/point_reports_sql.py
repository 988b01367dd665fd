"""DuckDB SQL equivalents of the jobs in ``point_reports`` that return exact results."""

from canopygrid.plans.common_sql import (
    CELLS,
    SURVEY_CELLS,
    height_code_sql,
    round_half_even,
)

MISSING_HEIGHTS = f"""
    WITH {CELLS}
    SELECT tile_id, min(cx) AS min_cx, max(cx) AS max_cx, min(cy) AS min_cy, max(cy) AS max_cy,
           count(*) AS n_cells, count(z_veg + z_ground) AS n_measured,
           count(*) - count(height) AS n_missing, n_cells - n_measured - n_missing AS n_bare,
           (max_cx - min_cx + 1) * (max_cy - min_cy + 1) - n_cells AS n_nodata
    FROM cells GROUP BY tile_id"""

CLASS_PROFILE = """
    SELECT site_id, survey, class AS classification, count(*) AS n_points,
           count(*) / sum(count(*)) OVER (PARTITION BY site_id, survey) AS share,
           class IN (1, 2) AS kept,
           min(z) FILTER (isfinite(z)) AS min_z, max(z) FILTER (isfinite(z)) AS max_z
    FROM (SELECT tile_id, z, coalesce(classification, -1) AS class FROM lidar_points)
    JOIN lidar_files USING (tile_id)
    GROUP BY site_id, survey, class"""

TILE_SEAMS = f"""
    WITH {CELLS}, listed AS (FROM cells JOIN lidar_files USING (tile_id))
    SELECT a.tile_id AS tile_a, b.tile_id AS tile_b, count(*) AS n_shared,
           count(a.height - b.height) AS n_compared, avg(abs(a.height - b.height)) AS mean_diff,
           max(abs(a.height - b.height)) AS max_diff
    FROM listed a JOIN listed b USING (site_id, survey, cx, cy)
    WHERE a.tile_id < b.tile_id
    GROUP BY ALL"""

ENCODING_LOSS = f"""
    WITH {CELLS},
    coded AS (
        SELECT height, {height_code_sql("height")} AS code, (code - 1) ** 2 / 2550 AS decoded
        FROM cells WHERE height IS NOT NULL
    )
    SELECT code, decoded, count(*) AS n_cells, count(*) FILTER (height < 0) AS n_negative,
           min(height) AS min_height, max(height) AS max_height,
           max(abs(height - decoded)) AS max_error
    FROM coded GROUP BY ALL"""

HEIGHT_CHANGE = f"""
    WITH {SURVEY_CELLS},
    pairs AS (
        SELECT site_id, later.survey, max(earlier.survey) AS prev_survey
        FROM lidar_files later JOIN lidar_files earlier USING (site_id)
        WHERE earlier.survey < later.survey GROUP BY ALL
    ),
    earlier AS (SELECT * RENAME (survey AS prev_survey) FROM survey_cells)
    SELECT site_id, survey, cx, cy, prev_survey, later.height - earlier.height AS height_change,
           later.z_ground - earlier.z_ground AS ground_change
    FROM survey_cells later JOIN pairs USING (site_id, survey)
    JOIN earlier USING (site_id, prev_survey, cx, cy)"""

CANOPY_METRICS = f"""
    WITH {CELLS},
    echoes AS (
        SELECT tile_id, {round_half_even("x")}::BIGINT AS cx, {round_half_even("y")}::BIGINT AS cy, z
        FROM lidar_points
        WHERE classification = 1 AND isfinite(x) AND isfinite(y) AND isfinite(z)
    ),
    lifts AS (SELECT *, z - z_ground AS lift FROM echoes JOIN cells USING (tile_id, cx, cy))
    SELECT tile_id, floor(cx / 10)::BIGINT AS square_x, floor(cy / 10)::BIGINT AS square_y,
           count(*) AS n_points, count(*) - count(lift) AS n_no_ground,
           count(*) FILTER (lift >= 2) AS n_tall,
           list(lift ORDER BY lift NULLS LAST)[count(lift) * 50 // 100 + 1] AS p50_lift,
           list(lift ORDER BY lift NULLS LAST)[count(lift) * 95 // 100 + 1] AS p95_lift,
           max(lift) AS max_lift
    FROM lifts GROUP BY tile_id, square_x, square_y"""

SLOPES_AND_ASPECTS = f"""
    WITH {SURVEY_CELLS},
    ground AS (SELECT site_id, survey, cx, cy, z_ground FROM survey_cells WHERE z_ground NOTNULL),
    rises AS (
        SELECT site_id, survey, cx, cy, z_ground,
               coalesce((e - w) / 2, e - z_ground, z_ground - w) AS eastward,
               coalesce((n - s) / 2, n - z_ground, z_ground - s) AS northward
        FROM ground
        NATURAL LEFT JOIN (SELECT site_id, survey, cx - 1 AS cx, cy, z_ground AS e FROM ground)
        NATURAL LEFT JOIN (SELECT site_id, survey, cx + 1 AS cx, cy, z_ground AS w FROM ground)
        NATURAL LEFT JOIN (SELECT site_id, survey, cx, cy - 1 AS cy, z_ground AS n FROM ground)
        NATURAL LEFT JOIN (SELECT site_id, survey, cx, cy + 1 AS cy, z_ground AS s FROM ground)
    )
    SELECT site_id, survey, cx, cy, z_ground,
           degrees(atan(sqrt(eastward ** 2 + northward ** 2))) AS slope_deg,
           if(slope_deg > 0, (degrees(atan2(-eastward, -northward)) + 360) % 360, NULL)
               AS aspect_deg
    FROM rises"""

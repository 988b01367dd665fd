"""DuckDB SQL equivalents of the jobs in ``scene_quality``."""

from canopygrid.plans.common_sql import FILE_NAME, PIXELS, SHOT_AT, round_half_even


def _percentile_limits_sql(group_key: str, condition: str) -> str:
    return f"""
        SELECT {group_key}, count(*) AS n_samples,
               list(sample ORDER BY sample)[count(*) * 5 // 1000 + 1] AS lo,
               list(sample ORDER BY sample)[count(*) * 995 // 1000 + 1] AS hi
        FROM pixels, unnest([b1, b2, b3, b4]) AS bands(sample)
        WHERE band_count = 4 AND sample IS NOT NULL AND {condition}
        GROUP BY {group_key}"""


def _stretch_band_sql(band: str) -> str:
    rounded = round_half_even(f"({band} - lo) / (hi - lo) * 255")
    return (
        f"if({band} IS NULL OR hi = lo, NULL, least(255, greatest(0, {rounded})))::INT"
    )


SCENE_CATALOG = f"""
    WITH corners AS (
        SELECT scene_id, affine.c + affine.a * across + affine.b * down AS x,
               affine.f + affine.d * across + affine.e * down AS y
        FROM scenes, unnest([0, width_px]) AS sides(across), unnest([0, height_px]) AS ends(down)
    )
    SELECT scene_id, {FILE_NAME} AS file_name, {SHOT_AT} AS shot_at,
           min(x) AS west, min(y) AS south, max(x) AS east, max(y) AS north,
           abs(affine.a * affine.e - affine.b * affine.d) AS pixel_area,
           replace(file_name, '.tif', '_ndvi_height.tif') AS enriched_name,
           replace(file_path, '.tif', '_ndvi_only.tif') AS ndvi_path
    FROM scenes JOIN corners USING (scene_id)
    GROUP BY scene_id, file_path, affine"""

SCENE_CHECKS = """
    WITH counts AS (
        SELECT scene_id, count(*) AS n_all, count(DISTINCT (pix_row, pix_col)) AS n_distinct,
               count(DISTINCT (pix_row, pix_col)) FILTER (greatest(b1, b2, b3, b4) > 2047) AS n_high
        FROM scene_pixels GROUP BY scene_id
    )
    SELECT scene_id,
           CASE WHEN site_id IS NULL THEN 'no_header'
                WHEN band_count != 4 THEN 'not_four_bands'
                WHEN srid IS DISTINCT FROM 28992 THEN 'wrong_srid'
                WHEN coalesce(n_distinct, 0) < width_px::BIGINT * height_px THEN 'incomplete'
                ELSE 'ok' END AS status,
           coalesce(n_all, 0) AS n_rows, coalesce(n_distinct, 0) AS n_pixels,
           width_px::BIGINT * height_px - n_pixels AS n_missing, coalesce(n_high, 0) AS n_over
    FROM scenes FULL JOIN counts USING (scene_id)"""

BAND_STATISTICS = """
    SELECT scene_id, band::INT AS band, count(*) AS n_samples,
           count(*) FILTER (sample = 0) AS n_zero,
           min(nullif(sample, 0)) AS min_value, max(nullif(sample, 0)) AS max_value,
           avg(nullif(sample, 0)) AS mean_value, stddev_pop(nullif(sample, 0)) AS std_value
    FROM (SELECT DISTINCT * FROM scene_pixels),
         unnest([b1, b2, b3, b4]) WITH ORDINALITY AS bands(sample, band)
    WHERE sample IS NOT NULL
    GROUP BY ALL"""

SCENE_LIMITS = f"""
    WITH {PIXELS}
    SELECT every.*, coalesce(lit.n_samples, 0) AS n_positive, lit.lo AS lo_positive,
           lit.hi AS hi_positive
    FROM ({_percentile_limits_sql("scene_id", "true")}) every
    LEFT JOIN ({_percentile_limits_sql("scene_id", "sample > 0")}) lit USING (scene_id)"""

SITE_LIMITS = f"WITH {PIXELS} {_percentile_limits_sql('site_id', 'sample_bits = 16')}"

STRETCHED_SCENES = f"""
    WITH {PIXELS}
    SELECT scene_id, pix_row, pix_col, {_stretch_band_sql("b1")} AS s1, {_stretch_band_sql("b2")} AS s2,
           {_stretch_band_sql("b3")} AS s3, 255 AS alpha, {_stretch_band_sql("b4")} AS s4
    FROM pixels JOIN ({_percentile_limits_sql("scene_id", "true")}) USING (scene_id)"""

"""DuckDB reference queries for the results of the ``pixels`` streams after all files arrive.

For ``stream_enrich_scenes``, the reference query is ``plans.enrichment_sql.ENRICHED_SCENES``.
"""

from canopygrid.plans.common_sql import MOSAIC

MOSAIC_CENTRES = f"WITH {MOSAIC} SELECT site_id, x, y, code, raster_id FROM mosaic"

SCENE_COMPLETENESS = """
    WITH lines AS (
        SELECT scene_id, pix_row, count(DISTINCT pix_col) AS n_seen FROM scene_pixels GROUP BY ALL
    )
    SELECT scene_id, sum(n_seen)::BIGINT AS n_pixels, width_px::BIGINT * height_px AS n_expected,
           if(width_px IS NULL, NULL, count(*) FILTER (n_seen = width_px)) AS n_full_lines,
           coalesce(n_pixels = n_expected, false) AS complete
    FROM lines LEFT JOIN scenes USING (scene_id)
    GROUP BY scene_id, width_px, height_px"""

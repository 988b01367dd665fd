"""DuckDB reference queries for the point table jobs in ``ingest``."""

from canopygrid.plans.common_sql import NEIGHBOUR_OFFSETS, round_half_even

POINT_ACCOUNT = """
    WITH points AS (
        SELECT *, coalesce(isfinite(x) AND isfinite(y), false) AS stored FROM lidar_points
    )
    SELECT tile_id, site_id IS NOT NULL AS listed, count(stored) AS n_rows,
           count(*) FILTER (NOT stored) AS n_rejected, count(*) FILTER (stored) AS n_stored,
           count(*) FILTER (stored AND isfinite(z) IS NOT true) AS n_no_z,
           count(*) FILTER (stored AND classification IN (1, 2)) AS n_usable
    FROM points FULL JOIN lidar_files USING (tile_id)
    GROUP BY ALL"""

FLAGGED_STRAYS = f"""
    WITH placed AS (
        SELECT *, {round_half_even("x * 1000")}::BIGINT AS i, {round_half_even("y * 1000")}::BIGINT AS j,
               {round_half_even("z * 1000")}::BIGINT AS k
        FROM lidar_points WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
    ),
    spots AS (
        SELECT DISTINCT tile_id, i, j, k, floor(i / 3000) AS u, floor(j / 3000) AS v FROM placed
    ),
    verdicts AS (
        SELECT tile_id, a.i, a.j, a.k, count(*) - 1 < 3 AS stray
        FROM (SELECT * REPLACE (u + dx AS u, v + dy AS v) FROM spots, {NEIGHBOUR_OFFSETS}) a
        JOIN spots b USING (tile_id, u, v)
        WHERE (a.i - b.i) ** 2 + (a.j - b.j) ** 2 + (a.k - b.k) ** 2 <= 3000 ** 2
        GROUP BY ALL
    )
    SELECT tile_id, x, y, z, classification, stray
    FROM placed JOIN verdicts USING (tile_id, i, j, k)"""

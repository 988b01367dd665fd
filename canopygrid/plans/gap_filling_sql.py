"""DuckDB reference queries for the jobs in ``gap_filling``."""

from canopygrid.plans.common_sql import (
    CELLS,
    NEIGHBOUR_OFFSETS,
    SURVEY_CELLS,
    filled,
    median_of_sorted,
)

_NEIGHBOUR_COLUMNS = """x_prev, x_next, y_prev, y_next,
    x_prev_y_prev, x_prev_y_next, x_next_y_prev, x_next_y_next"""


def _scan_neighbours_sql(cells_table: str) -> str:
    return f"""
        SELECT *, list_sort([{_NEIGHBOUR_COLUMNS}], 'ASC', 'NULLS LAST') AS ranked,
               (ranked[4] + ranked[5]) / 2 AS median_height
        FROM (
            SELECT *, lag(height) OVER by_y AS y_prev, lead(height) OVER by_y AS y_next,
                   lag(x_prev) OVER by_y AS x_prev_y_prev, lead(x_prev) OVER by_y AS x_prev_y_next,
                   lag(x_next) OVER by_y AS x_next_y_prev, lead(x_next) OVER by_y AS x_next_y_next
            FROM (
                SELECT *, lag(height) OVER by_x AS x_prev, lead(height) OVER by_x AS x_next
                FROM {cells_table} WINDOW by_x AS (PARTITION BY tile_id ORDER BY cx, cy)
            ) WINDOW by_y AS (PARTITION BY tile_id ORDER BY cy, cx)
        )"""


ADJACENT_FILL = (
    f"WITH RECURSIVE {CELLS}, {filled('cells', 'tile_id')} SELECT * FROM filled"
)

SEAMLESS_FILL = f"""
    WITH RECURSIVE {SURVEY_CELLS}, {filled("survey_cells", "site_id, survey")}
    SELECT site_id, survey, cx, cy, filled.height, coalesce(fill_round > 0, false) AS was_filled,
           n_tiles
    FROM filled JOIN survey_cells USING (site_id, survey, cx, cy)"""

SCAN_NEIGHBOURS = f"""
    WITH {CELLS}
    SELECT tile_id, cx, cy, height, {_NEIGHBOUR_COLUMNS}, median_height FROM ({_scan_neighbours_sql("cells")})"""

SCAN_ORDER_FILL = f"""
    WITH RECURSIVE {CELLS},
    states AS (
        SELECT tile_id, cx, cy, height, if(height IS NULL, NULL, 0) AS fill_round, 0 AS turn
        FROM cells
        UNION ALL
        SELECT tile_id, cx, cy, coalesce(height, median_height),
               coalesce(fill_round, if(median_height IS NULL, NULL, turn + 1)), turn + 1
        FROM ({_scan_neighbours_sql("states")})
        WHERE EXISTS (FROM states WHERE fill_round > turn - 3)
    )
    SELECT * EXCLUDE (turn) FROM states WHERE turn = (SELECT max(turn) FROM states)"""

GROUND_MODEL = f"""
    WITH RECURSIVE {CELLS},
    extents AS (
        SELECT tile_id, min(cx) AS west, max(cx) AS east, min(cy) AS south, max(cy) AS north
        FROM cells GROUP BY tile_id
    ),
    states AS (
        SELECT tile_id, cx, cy, z_ground, 0 AS fill_round, 0 AS turn
        FROM cells WHERE z_ground IS NOT NULL
        UNION ALL
        SELECT tile_id, cx, cy, coalesce(z_ground, {median_of_sorted("around")}),
               coalesce(fill_round, now), now
        FROM states FULL JOIN (
            SELECT tile_id, cx + dx AS cx, cy + dy AS cy,
                   list(z_ground ORDER BY z_ground) AS around, max(turn) + 1 AS now
            FROM states, {NEIGHBOUR_OFFSETS} GROUP BY ALL
        ) USING (tile_id, cx, cy) JOIN extents USING (tile_id)
        WHERE now <= 5 AND cx BETWEEN west AND east AND cy BETWEEN south AND north
    )
    SELECT * EXCLUDE (turn) FROM states WHERE turn = 5"""

GAP_REGIONS = f"""
    WITH RECURSIVE {CELLS},
    missing AS (SELECT tile_id, cx, cy FROM cells WHERE height IS NULL),
    states AS (
        SELECT *, {{x: cx, y: cy}} AS first, true AS moved FROM missing
        UNION ALL
        SELECT tile_id, cx, cy, least_near, least_near != first
        FROM states JOIN (
            SELECT tile_id, cx + dx AS cx, cy + dy AS cy, min(first) AS least_near
            FROM states, {NEIGHBOUR_OFFSETS} GROUP BY ALL
        ) USING (tile_id, cx, cy)
        WHERE tile_id IN (SELECT tile_id FROM states WHERE moved)
    ),
    labelled AS (SELECT tile_id, cx, cy, min(first) AS first FROM states GROUP BY ALL),
    borders AS (
        SELECT tile_id, first, count(*) AS n_border
        FROM (SELECT DISTINCT tile_id, first, cx + dx AS cx, cy + dy AS cy FROM labelled, {NEIGHBOUR_OFFSETS})
        JOIN cells USING (tile_id, cx, cy)
        WHERE height IS NOT NULL GROUP BY ALL
    )
    SELECT tile_id, first.x AS cx, first.y AS cy, count(*) AS n_cells,
           max(labelled.cx) - min(labelled.cx) + 1 AS span_x,
           max(labelled.cy) - min(labelled.cy) + 1 AS span_y,
           coalesce(max(borders.n_border), 0) AS n_border, count(borders.n_border) > 0 AS fillable
    FROM labelled LEFT JOIN borders USING (tile_id, first)
    GROUP BY tile_id, first"""

AXIS_NEIGHBOURS = f"""
    WITH {CELLS}
    SELECT tile_id, cx, cy, height,
           cx - lag(cx) OVER eastward AS west_gap, lag(height) OVER eastward AS west_height,
           lead(cx) OVER eastward - cx AS east_gap, lead(height) OVER eastward AS east_height,
           cy - lag(cy) OVER northward AS south_gap, lag(height) OVER northward AS south_height,
           lead(cy) OVER northward - cy AS north_gap, lead(height) OVER northward AS north_height
    FROM cells
    WINDOW eastward AS (PARTITION BY tile_id, cy ORDER BY cx),
           northward AS (PARTITION BY tile_id, cx ORDER BY cy)"""

NEIGHBOURHOOD_QUARTILES = f"""
    WITH {CELLS},
    offers AS (
        SELECT tile_id, cx + dx AS cx, cy + dy AS cy, height AS near
        FROM cells, {NEIGHBOUR_OFFSETS} WHERE dx != 0 OR dy != 0
    )
    SELECT tile_id, cx, cy, height, count(near)::INT AS n_neighbours,
           quantile_cont(near, 0.25) AS p25, quantile_cont(near, 0.5) AS p50,
           quantile_cont(near, 0.75) AS p75
    FROM cells LEFT JOIN offers USING (tile_id, cx, cy)
    GROUP BY ALL"""

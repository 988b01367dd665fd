"""DuckDB reference queries for the jobs in ``boundaries`` that have exact results."""

from canopygrid.plans.common_sql import SHAPES

SHAPE_CHECKS = f"""
    WITH {SHAPES},
    counts AS (
        SELECT shape_id,
               (SELECT count(*) FROM features WHERE shape_id = shapes.shape_id) AS n_features,
               count(rings) AS n_polygons, coalesce(sum(len(rings[2:])), 0)::BIGINT AS n_holes
        FROM shapes LEFT JOIN polygons USING (shape_id)
        WHERE shapes.status != 'unreadable' GROUP BY shapes.shape_id
    ),
    bounds AS (
        SELECT shape_id, min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
        FROM positions GROUP BY shape_id
    )
    SELECT shape_id, status, n_features, n_polygons, n_holes, min_x, min_y, max_x, max_y
    FROM shapes LEFT JOIN counts USING (shape_id) LEFT JOIN bounds USING (shape_id)"""

SHAPE_EDGES = f"""
    WITH {SHAPES}
    SELECT shape_id, feature_no, polygon_no, ring_no, position_no AS edge_no, x1, y1, x2, y2
    FROM positions WHERE x2 IS NOT NULL"""

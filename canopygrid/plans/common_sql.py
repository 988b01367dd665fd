"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected result as a DuckDB reference query over views named after
the input tables. The queries are written for clarity rather than performance, and the tests
compare job output against them. The jobs themselves never use them.
"""


def round_half_even(value: str) -> str:
    """Build SQL that rounds to the nearest integer, with ties to even."""
    return f"if(({value}) - floor({value}) = 0.5, 2 * round(({value}) / 2), round({value}))"


def height_code_sql(height: str) -> str:
    """Build SQL that encodes a non-null height as a byte."""
    return f"(1 + least(254, {round_half_even(f'sqrt(abs({height} * 2550))')}))::INT"


def fractional_row(x: str, y: str) -> str:
    """Build SQL for a position's fractional pixel row by inverting the ``affine`` transform."""
    return f"((affine.a * ({y} - affine.f) - affine.d * ({x} - affine.c)) / {_DETERMINANT})"


def fractional_column(x: str, y: str) -> str:
    """Build SQL for a position's fractional pixel column by inverting the ``affine`` transform."""
    return f"((affine.e * ({x} - affine.c) - affine.b * ({y} - affine.f)) / {_DETERMINANT})"


def cell_grid_sql(points: str, keys: str) -> str:
    """Build a query that aggregates points into one-metre grid cells."""
    return f"""
        SELECT {keys}, {round_half_even("x")}::BIGINT AS cx, {round_half_even("y")}::BIGINT AS cy,
               max(z) FILTER (classification = 1 AND isfinite(z)) AS z_veg,
               min(z) FILTER (classification = 2 AND isfinite(z)) AS z_ground,
               if(z_veg IS NULL, 0, z_veg - z_ground) AS height,
               count(*) AS n_points, count(DISTINCT tile_id) AS n_tiles
        FROM {points}
        WHERE classification IN (1, 2) AND isfinite(x) AND isfinite(y)
        GROUP BY {keys}, cx, cy"""


def mosaic_sql(rasters: str) -> str:
    """Build a query that mosaics height rasters, taking the first non-zero code at each pixel."""
    return f"""
        SELECT site_id, {PIXEL_CENTRE}, arg_min(code, raster_id) AS code, min(raster_id) AS raster_id
        FROM height_pixels JOIN {rasters} USING (raster_id)
        WHERE code != 0
        GROUP BY site_id, x, y"""


def with_heights(positions: str, mosaic: str = "mosaic") -> str:
    """Build a query that adds the height code of the mosaic pixel containing each position."""
    return f"""
        SELECT p.*, coalesce(m.code, 0) AS height_code
        FROM {positions} p LEFT JOIN {mosaic} m
          ON m.site_id = p.site_id
         AND m.x = floor(p.x * 2) / 2 + 0.25 AND m.y = ceil(p.y * 2) / 2 - 0.25"""


def point_in_polygon_sql(positions: str) -> str:
    """Spatially join distinct positions to their site's grid-CRS features. Requires ``SHAPES``."""
    return f"""
        SELECT DISTINCT site_id, x, y, shape_id, feature_no
        FROM (SELECT DISTINCT site_id, x, y FROM {positions}) JOIN rising_edges USING (site_id)
        WHERE low.y <= y AND y < high.y
          AND low.x + (y - low.y) * (high.x - low.x) / (high.y - low.y) > x
        GROUP BY site_id, x, y, shape_id, feature_no, polygon_no
        HAVING count(*) % 2 = 1"""


def median_of_sorted(sorted_list: str) -> str:
    """Build SQL for the median of a sorted list: the mean of its one or two middle values."""
    size = f"len({sorted_list})"
    return f"({sorted_list}[({size} + 1) // 2] + {sorted_list}[{size} // 2 + 1]) / 2"


def filled(cells: str, keys: str) -> str:
    """Build recursive CTEs, ending in ``filled``, that fill null heights from adjacent cells."""
    return f"""
    states AS (
        SELECT {keys}, cx, cy, height, if(height IS NULL, NULL, 0) AS fill_round, 0 AS turn
        FROM {cells}
        UNION ALL
        SELECT {keys}, cx, cy, coalesce(height, {median_of_sorted("around")}),
               coalesce(fill_round, if(around IS NULL, NULL, turn + 1)), turn + 1
        FROM states LEFT JOIN (
            SELECT {keys}, cx + dx AS cx, cy + dy AS cy, list(height ORDER BY height) AS around
            FROM states, {NEIGHBOUR_OFFSETS} WHERE height IS NOT NULL GROUP BY ALL
        ) USING ({keys}, cx, cy)
        WHERE EXISTS (FROM states WHERE fill_round = turn)
    ),
    filled AS (SELECT * EXCLUDE (turn) FROM states WHERE turn = (SELECT max(turn) FROM states))"""


_DETERMINANT = "(affine.a * affine.e - affine.b * affine.d)"

NEIGHBOUR_OFFSETS = "range(-1, 2) AS across(dx), range(-1, 2) AS up(dy)"
FILE_NAME = "string_split(file_path, '/')[-1]"
SHOT_AT = f"try_strptime(regexp_extract({FILE_NAME}, '^[0-9]{{8}}_[0-9]{{6}}'), '%Y%m%d_%H%M%S')"
PIXEL_CENTRE = """
    affine.c + affine.a * (pix_col + 0.5) + affine.b * (pix_row + 0.5) AS x,
    affine.f + affine.d * (pix_col + 0.5) + affine.e * (pix_row + 0.5) AS y"""
TRUE_NDVI = "(b4 - b3) / (b4 + b3 + 1e-10)"
WRAPPED_NDVI = """
    (floor((b4 - b3 + (1 << sample_bits)) % (1 << sample_bits)
           / ((b4 + b3) % (1 << sample_bits) + 1e-10) * 255)::BIGINT % 256)::INT"""

CELLS = f"cells AS ({cell_grid_sql('lidar_points', 'tile_id')})"
SURVEY_CELLS = f"""survey_cells AS (
    {cell_grid_sql("lidar_points JOIN lidar_files USING (tile_id)", "site_id, survey")})"""

MOSAIC = f"mosaic AS ({mosaic_sql('height_rasters')})"
FRAMED_MOSAIC = f"""{MOSAIC},
    corners AS (
        SELECT site_id, min(affine.c) AS west, max(affine.f) AS north
        FROM height_rasters GROUP BY site_id
    ),
    framed AS (
        SELECT *, floor((north - y) * 2)::INT AS pix_row, floor((x - west) * 2)::INT AS pix_col
        FROM mosaic JOIN corners USING (site_id)
    )"""

PIXELS = f"""pixels AS (
    SELECT *, {PIXEL_CENTRE}, {SHOT_AT} AS shot_at
    FROM (SELECT DISTINCT * FROM scene_pixels) JOIN scenes USING (scene_id))"""
OBSERVED = f"""{PIXELS},
    observed AS (
        SELECT *, {TRUE_NDVI} AS ndvi FROM pixels
        WHERE band_count = 4 AND sample_bits = 16 AND srid = 28992 AND b1 + b2 + b3 + b4 > 0
    )"""

SHAPES = """
    documents AS (
        SELECT shape_id, site_id, if(json_valid(geojson), geojson, NULL)::JSON AS doc
        FROM crop_shapes
    ),
    shapes AS (
        SELECT *, doc ->> '$.crs.properties.name' AS crs,
               CASE WHEN (doc ->> '$.type') IS DISTINCT FROM 'FeatureCollection' THEN 'unreadable'
                    WHEN crs LIKE '%:28992' THEN 'grid'
                    WHEN crs IS NULL OR crs LIKE '%:CRS84' OR crs LIKE '%:4326' THEN 'degrees'
                    ELSE 'other_crs' END AS status
        FROM documents
    ),
    features AS (
        SELECT shape_id, site_id, status, (place - 1)::INT AS feature_no,
               feature ->> '$.geometry.type' AS kind, feature -> '$.geometry.coordinates' AS numbers
        FROM shapes, unnest(doc -> '$.features[*]') WITH ORDINALITY AS listed(feature, place)
        WHERE status != 'unreadable'
    ),
    polygons AS (
        SELECT shape_id, site_id, status, feature_no, (place - 1)::INT AS polygon_no, rings
        FROM features, unnest(
            (CASE kind WHEN 'Polygon' THEN json_array(numbers) WHEN 'MultiPolygon' THEN numbers END)
            ::DOUBLE[][][][]
        ) WITH ORDINALITY AS listed(rings, place)
    ),
    positions AS (
        SELECT shape_id, site_id, status, feature_no, polygon_no, (ring_place - 1)::INT AS ring_no,
               (place - 1)::INT AS position_no, pair[1] AS x1, pair[2] AS y1,
               ring[place + 1][1] AS x2, ring[place + 1][2] AS y2
        FROM polygons, unnest(rings) WITH ORDINALITY AS each_ring(ring, ring_place),
             unnest(ring) WITH ORDINALITY AS listed(pair, place)
    ),
    rising_edges AS (
        SELECT site_id, shape_id, feature_no, polygon_no,
               least({y: y1, x: x1}, {y: y2, x: x2}) AS low,
               greatest({y: y1, x: x1}, {y: y2, x: x2}) AS high
        FROM positions WHERE status = 'grid' AND y1 != y2
    )"""

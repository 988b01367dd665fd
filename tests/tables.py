"""Builders for small input tables. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import json
import math
import random
import struct
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from canopygrid.schemas import TABLE_SCHEMAS, TIMESTAMPED_POINTS_SCHEMA

BASE_TIMESTAMP = datetime(2020, 1, 1, tzinfo=timezone.utc)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

# Sites that straddle the CRS origin, block and district boundaries, and the most extreme
# coordinates.
SITE_CORNERS = {1: (-9, -11), 2: (8182, 4087), 3: (-9_999_900, 9_999_900)}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file. Values must follow the schema's column order."""
    schema = to_arrow_schema(
        TIMESTAMPED_POINTS_SCHEMA if name == "lidar_points" else TABLE_SCHEMAS[name]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return folder


def make_lidar_points(
    tile_id: int, heights: dict[tuple[int, int], float | None]
) -> list[tuple]:
    """Build LiDAR points that yield the given cell heights; None omits the ground return."""
    canopy_points = [
        (tile_id, x, y, 9.0 if h is None else h, 1) for (x, y), h in heights.items()
    ]
    return canopy_points + [
        (tile_id, x, y, 0.0, 2) for (x, y), h in heights.items() if h is not None
    ]


def header(
    key,
    site,
    west,
    north,
    width,
    height,
    *extra_fields,
    step=0.5,
    turn=(0, 0),
    **overrides,
) -> tuple:
    """Build a raster header row; ``extra_fields`` holds a scene's band count and bit depth."""
    affine = dict(
        a=step, b=turn[0], c=west, d=turn[1], e=overrides.get("y_step", -step), f=north
    )
    path = overrides.get("path", f"/rasters/r{key}.tif")
    stored_at = overrides.get("stored", BASE_TIMESTAMP)
    return (
        key,
        site,
        path,
        width,
        height,
        overrides.get("srid", 28992),
        affine,
        stored_at,
        *extra_fields,
    )


def rectangle(west, south, east, north) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def make_feature_collection(*geometries, crs: str | None = "EPSG:28992") -> str:
    features = [
        {"type": "Feature", "properties": {}, "geometry": g} for g in geometries
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps({"type": "FeatureCollection", **crs_member, "features": features})


def make_las_file(
    records, *, point_format=0, length=20, start=227, scale=0.01, offset=(0, 0, 0)
) -> bytes:
    """Encode (x, y, z, classification byte) records as LAS, using 1.4 for point formats 6+."""
    is_extended = point_format % 128 >= 6
    content = bytearray(start + len(records) * length)
    struct.pack_into("<4s20xBB", content, 0, b"LASF", 1, 4 if is_extended else 2)
    legacy_count = 0 if is_extended else len(records)
    struct.pack_into("<I4xBHI", content, 96, start, point_format, length, legacy_count)
    struct.pack_into("<6d", content, 131, scale, scale, scale, *offset)
    if is_extended:
        struct.pack_into("<Q", content, 247, len(records))
    for i, record in enumerate(records):
        struct.pack_into(
            "<3i4xB" if is_extended else "<3i3xB", content, start + i * length, *record
        )
    return bytes(content)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables, coarsely quantized so that ties and boundary hits are common."""
    rng = random.Random(seed)
    tables = {name: [] for name in TABLE_SCHEMAS}
    for site, corner in SITE_CORNERS.items():
        for add_rows in (
            _add_scans,
            _add_height_rasters,
            _add_scenes,
            _add_shapes,
            _add_random_plots,
        ):
            add_rows(tables, rng, site, *corner)
    for name in (
        "lidar_points",
        "height_pixels",
        "scene_pixels",
        "ndvi_lines",
        "field_plots",
    ):
        rows = tables[name]
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 200
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else default


def _add_scans(tables, rng, site, west, south) -> None:
    suffixes = [
        "2.LAZ",
        "_N.LAZ",
        ".LAZ é.LAZ",
        ".laz",
        "3.LAZ.bak",
        "4.LAZ",
        "5.LAZ",
        "6.LAZ",
    ]
    for i, survey_year in enumerate(
        (2014, 2014, 2017, 2020, 2020, 2020, 2020 - site, None)
    ):
        tile_id = site * 100 + i
        if survey_year:
            path = f"/scans.LAZ/it's {tile_id}/S{suffixes[i]}"
            tables["lidar_files"].append(
                (tile_id, site, survey_year, path, BASE_TIMESTAMP)
            )
        x0 = west + rng.randrange(6)
        y0 = south + rng.randrange(6)
        gap_centre = (x0 + rng.randrange(18), y0 + rng.randrange(18))
        start = BASE_TIMESTAMP - timedelta(days=rng.choice((0, 18262)), seconds=90)
        for _ in range({2: 60, 5: 1, 6: 0}.get(i, 900)):
            x, y = x0 + rng.randrange(72) / 4, y0 + rng.randrange(72) / 4
            in_ground_gap = math.dist((x, y), gap_centre) < 4.5
            classification = (
                1 if in_ground_gap else rng.choice((1, 1, 2, 2, 2, 6, 9, None))
            )
            z = rng.choice((0.255, 2.0, 40.0, rng.randrange(-2000, 9000) / 1000))
            z = z if classification == 1 else rng.choice((0.0, 0.0, -0.35, 1.2))
            event_time = start + timedelta(
                seconds=rng.choice((0.5, 29.9, 30, 89.999, 89.999, 90, 1e6))
            )
            position = [
                _maybe_edge_case(rng, value, *NON_FINITE_VALUES) for value in (x, y, z)
            ]
            event_time = None if i == 1 else _maybe_edge_case(rng, event_time, None)
            tables["lidar_points"].append(
                (tile_id, *position, classification, event_time)
            )


def _add_height_rasters(tables, rng, site, west, south) -> None:
    for i, suffix in enumerate(
        ["1.tif", "_empty.tif", "2.tif", "3.TIF", "4.tif", None]
    ):
        raster_id = site * 100 + i
        width = rng.randrange(1, 40)
        height = rng.randrange(1, 40)
        if suffix:
            corner = (west + rng.randrange(-2, 8), south + rng.randrange(14, 24))
            stored_at = BASE_TIMESTAMP + timedelta(
                seconds=rng.choice((-1, 0, -1e7, 1e7))
            )
            tables["height_rasters"].append(
                header(
                    raster_id,
                    site,
                    *corner,
                    width,
                    height,
                    path=f"/h/{suffix}",
                    stored=stored_at,
                )
            )
        for row in range(0 if (site, i) == (2, 0) else height):
            for column in range(width):
                code = rng.choice((0, 0, 1, 72, 73, 255, rng.randrange(256)))
                if rng.random() < 0.95:
                    tables["height_pixels"].append((raster_id, row, column, code))


def _add_scenes(tables, rng, site, west, south) -> None:
    scene_specs = [
        dict(path="/s/20180301_101500_a_cropped.tif", step=(0.75, 2.0, 0.5)[site - 1]),
        dict(path="/s/20180301_101500.tif_cropped.tif", step=1.5, y_step=-1.0),
        dict(path="20190704_235959_cropped.tif", step=0.75, turn=(0.5, 0.625)),
        dict(path="/s.tif/20180231_000000_cropped.tif", step=0.5),
        dict(path="/s/201|_cropped.tif", step=1.0, bits=8),
        dict(path="/s/20190101_000060 ë_cropped.TIF", step=1.0, turn=(-4.0, 0.0)),
        dict(path="/s/20180101_240000_cropped.tif", bands=3),
        dict(path="/s/20190102_000000_cropped.tif", srid=None),
        dict(path="/s/copy of 20180101_000000.tif", srid=32631, level=site % 2 * 9),
        dict(path="/s/20200101_000000.tif", lines=0),
        None,
    ]
    for i, spec in enumerate(scene_specs):
        scene_id = site * 100 + i
        width = rng.randrange(8, 22)
        height = rng.randrange(8, 22)
        corner = (west + rng.randrange(-8, 24) / 4, south + rng.randrange(48, 88) / 4)
        options = {"bands": 4, "bits": 16, "lines": height, **(spec or {})}
        if spec:
            header_args = (scene_id, site, *corner, width, height)
            tables["scenes"].append(
                header(*header_args, options["bands"], options["bits"], **spec)
            )
            tables["ndvi_rasters"].append(header(*header_args, **spec))
        max_value = 2 ** options["bits"] - 1
        for row in range(options["lines"]):
            if rng.random() < 0.9:
                tables["ndvi_lines"].append(
                    (scene_id, row, rng.choices(range(256), k=width))
                )
            for column in range(width - (i % 2 and row == 3)):
                bands = [
                    rng.choice((0, 1, 50, 100, max_value, rng.randrange(250)))
                    for _ in range(4)
                ]
                fill_value = options.get("level")
                bands = (
                    _maybe_edge_case(rng, bands, [0] * 4)
                    if fill_value is None
                    else [fill_value] * 4
                )
                infrared = (
                    _maybe_edge_case(rng, bands[3], None)
                    if options["bands"] == 4
                    else None
                )
                tables["scene_pixels"].append(
                    (scene_id, row, column, *bands[:3], infrared)
                )


def _add_shapes(tables, rng, site, west, south) -> None:
    def make_random_ring(n_vertices: int) -> list[list[float]]:
        ring = [
            [v + rng.randrange(88) / 4 for v in (west, south)]
            for _ in range(n_vertices)
        ]
        return [*ring, ring[-1], ring[0]]

    def make_box(*offsets: float) -> list[list[float]]:
        return rectangle(
            *(origin + offset for origin, offset in zip((west, south) * 2, offsets))
        )

    polygon_with_hole = polygon(
        make_box(2.25, 3.25, 18.25, 19.25), make_box(6, 8, 10, 12)[::-1]
    )
    overlapping = {
        "type": "MultiPolygon",
        "coordinates": [[make_box(0, 0, 12, 14)], [make_random_ring(5)]],
    }
    line = {"type": "LineString", "coordinates": make_random_ring(2)}
    valid_geojson = make_feature_collection(
        polygon([[*vertex, 7] for vertex in make_random_ring(9)])
    )
    documents = [
        make_feature_collection(
            None,
            polygon_with_hole,
            line,
            overlapping,
            crs="urn:ogc:def:crs:EPSG::28992",
        ),
        valid_geojson,
        make_feature_collection(
            polygon(make_box(5.05, 15.05, 5.1, 15.1)), polygon(), polygon([])
        ),
        make_feature_collection(polygon(make_box(4, 2, 4, 20))),
        make_feature_collection(polygon(make_box(-60, 5, -40, 25))),
        make_feature_collection(
            polygon(
                rectangle(-9e6, -9e6, 9e6, 9e6) if site == 1 else make_random_ring(3)
            )
        ),
        make_feature_collection(),
        make_feature_collection(polygon_with_hole, crs="EPSG:32631"),
        make_feature_collection(polygon(rectangle(5.1, 52.1, 5.2, 52.2)), crs=None),
        '{"features": [null, {"geometry": 3}], "crs": "EPSG:28992", "type": "FeatureCollection"}',
        valid_geojson[:-1],
        valid_geojson + "}",
        valid_geojson.replace('"', "'"),
        f"[{valid_geojson}]",
        json.dumps(polygon_with_hole),
        "",
        None,
    ]
    for i, document in enumerate(documents):
        tables["crop_shapes"].append(
            (site * 100 + i, site, f"/b/{i}.geojson", document)
        )


def _add_random_plots(tables, rng, site, west, south) -> None:
    for i in range(60):
        x, y = (
            _maybe_edge_case(rng, v + rng.randrange(88) / 4, *NON_FINITE_VALUES)
            for v in (west, south)
        )
        cover = rng.choice(("grass", " Grass ", "SAND", "forest", "", "  ", None))
        tables["field_plots"].append(
            (site * 100 + i, _maybe_edge_case(rng, site, 9), x, y, cover)
        )

"""Write rasters as tiled GeoTIFF files.

Spark assembles and compresses the tiles of all rasters in parallel. Each file needs a single
writer, so a raster's encoded tiles are then shuffled to one task, which streams them to the file.
Files larger than 4 GB are written as BigTIFF.
"""

from __future__ import annotations

import dataclasses
import itertools
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, explode, expr, lit

from canopygrid.files import Location, resolve_task_file_system
from canopygrid.functions.paths import file_name
from canopygrid.joins import join_dimension
from canopygrid.scratch import materialise
from canopygrid.session import register_pickle_by_value, spread
from canopygrid.sinks.rasters import PIXEL_KEY, Rasters
from canopygrid.tiff_tags import (
    BIG_TIFF,
    CLASSIC_TIFF,
    FIELD_TYPES,
    Compression,
    GeoKey,
    Tag,
)

register_pickle_by_value(__name__)
register_pickle_by_value(Tag.__module__)

TILE_SIZE = 256
CLASSIC_MAX_BYTES = 2**32 - 1

# Sort order of a raster's rows in the writer task. Tile sizes arrive before tile data, so the
# image file directory (IFD) can be written at the start of the file without seeking.
_HEADER, _TILE_SUMMARY, _TILE_DATA = range(3)

_LAYOUT_COLUMNS = ("width_px", "height_px", "band_count", "sample_bits", "side")
_TOTALS_SCHEMA = "n_bytes bigint, n_samples bigint, sample_sum bigint"

_Fields = dict[Tag, tuple[str, Sequence]]


def write_geotiffs(
    rasters: Rasters,
    output_dir: str,
    *,
    name_column: str | None = None,
    compress: bool = True,
    tile_size: int = TILE_SIZE,
    repeats: bool = True,
) -> DataFrame:
    """Write one GeoTIFF to ``output_dir`` for each header with a positive width.

    Files are named ``<id>.tif``, or ``<id>/<file name>`` using the path in the header's
    ``name_column``. Each is written to a temporary path and renamed once complete, overwriting any
    existing file. Only the first ``band_count`` bands are written. Missing pixels and null samples
    are stored as 0. If there are no duplicate pixels, set ``repeats=False`` to skip deduplication
    and avoid a shuffle.

    Returns one row per file with its keys, ``file_name``, ``n_bytes``, ``n_samples`` (the number
    of non-zero samples) and ``sample_sum``.
    """
    if tile_size <= 0 or tile_size % 16:
        raise ValueError("TIFF needs a tile size that is a multiple of 16")
    keys = list(rasters.keys)
    output_uri = Location(rasters.headers.sparkSession, output_dir).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for ids, group in itertools.groupby(
            rows, lambda row: {key: row[key] for key in keys}
        ):
            yield pa.RecordBatch.from_pylist(
                [ids | _write_file(output_uri, group, compress)]
            )

    if repeats:
        distinct_pixels = rasters.pixels.select(
            *keys, *PIXEL_KEY, *rasters.bands
        ).distinct()
        rasters = dataclasses.replace(rasters, pixels=distinct_pixels)
    headers = _build_file_headers(rasters, name_column, tile_size)
    tiles = (
        _encode_tiles(rasters, headers, compress)
        .withColumn("turn", explode(lit([_TILE_SUMMARY, _TILE_DATA])))
        .withColumn("data", expr(f"IF(turn = {_TILE_DATA}, data, NULL)"))
    )
    header_rows = headers.select(
        *keys, F.struct("*").alias("header"), lit(_HEADER).alias("turn")
    )
    partitioned = spread(
        tiles.unionByName(header_rows, allowMissingColumns=True), *keys
    )
    file_stats = partitioned.sortWithinPartitions(*keys, "turn", "tile_no").mapInArrow(
        write_partition, f"{_id_schema(keys)}, file_name string, {_TOTALS_SCHEMA}"
    )
    return materialise(file_stats)


def _id_schema(keys: Sequence[str]) -> str:
    return ", ".join(f"{key} bigint" for key in keys)


def _build_file_headers(
    rasters: Rasters, name_column: str | None, tile_size: int
) -> DataFrame:
    """Build each file's metadata, including its ``file_name`` and tile size (``side``)."""
    suffix = concat(lit("/"), file_name(name_column)) if name_column else lit(".tif")
    nodata = (
        col("nodata") if "nodata" in rasters.headers.columns else lit(None).cast("int")
    )
    side = expr(f"least({tile_size}, 16 * ceil(greatest(width_px, height_px) / 16))")
    return (
        rasters.headers.filter("width_px > 0")
        .withColumn("side", side)
        .select(
            *rasters.keys,
            *_LAYOUT_COLUMNS,
            "srid",
            "affine",
            nodata.alias("nodata"),
            concat(concat_ws("_", *rasters.keys), suffix).alias("file_name"),
        )
    )


def _encode_tiles(rasters: Rasters, headers: DataFrame, compress: bool) -> DataFrame:
    """Encode each non-empty tile as one row with its ``tile_no``, totals and binary ``data``."""
    tile_key = [*rasters.keys, "tile_no"]
    bands = list(rasters.bands)

    def encode_tile(rows: pa.Table) -> pa.Table:
        metadata = rows.slice(0, 1).to_pylist()[0]
        side = metadata["side"]
        dtype = np.dtype(f"<u{metadata['sample_bits'] // 8}")
        tile = np.zeros((side, side, metadata["band_count"]), dtype)
        indices = tuple(rows[axis].to_numpy() % side for axis in PIXEL_KEY)
        for band_index, band in enumerate(bands[: metadata["band_count"]]):
            tile[(*indices, band_index)] = (
                rows[band].fill_null(0).cast(pa.from_numpy_dtype(dtype))
            )
        data = zlib.compress(tile.tobytes()) if compress else tile.tobytes()
        encoded = {
            "n_bytes": len(data),
            "n_samples": int(np.count_nonzero(tile)),
            "sample_sum": int(tile.sum()),
            "data": data,
        }
        return pa.Table.from_pylist(
            [{key: metadata[key] for key in tile_key} | encoded]
        )

    pixels = rasters.pixels.select(*rasters.keys, *PIXEL_KEY, *bands)
    tile_no = expr("pix_row DIV side * ceil(width_px / side) + pix_col DIV side")
    return (
        join_dimension(
            pixels, headers.select(*rasters.keys, *_LAYOUT_COLUMNS), rasters.keys
        )
        .filter(
            "pix_row BETWEEN 0 AND height_px - 1 AND pix_col BETWEEN 0 AND width_px - 1"
        )
        .withColumn("tile_no", tile_no)
        .groupBy(*tile_key)
        .applyInArrow(
            encode_tile, f"{_id_schema(tile_key)}, {_TOTALS_SCHEMA}, data binary"
        )
    )


def _write_file(
    output_uri: str, rows: Iterator[dict], compress: bool
) -> dict[str, str | int]:
    header = next(rows)["header"]
    name, side = header["file_name"], header["side"]
    sizes = np.zeros(
        -(-header["width_px"] // side) * -(-header["height_px"] // side), np.int64
    )
    n_samples = sample_sum = 0
    first_tile = b""
    for row in rows:
        if row["turn"] == _TILE_DATA:
            first_tile = row["data"]
            break
        sizes[row["tile_no"]] = row["n_bytes"]
        n_samples += row["n_samples"]
        sample_sum += row["sample_sum"]

    # All empty tiles point to a single zero-filled tile, which is written first.
    empty_tile = b""
    if not sizes.all():
        empty_tile = bytes(
            side * side * header["band_count"] * header["sample_bits"] // 8
        )
        empty_tile = zlib.compress(empty_tile) if compress else empty_tile
    starts = np.where(sizes > 0, len(empty_tile) + sizes.cumsum() - sizes, 0)
    sizes[sizes == 0] = len(empty_tile)
    header_and_ifd = _encode_header_and_ifd(_fields(header, compress), starts, sizes)

    file_system, path = resolve_task_file_system(output_uri)
    file_system.create_dir(posixpath.dirname(f"{path}/{name}"))
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        n_bytes = file.write(header_and_ifd + empty_tile + first_tile)
        n_bytes += sum(file.write(row["data"]) for row in rows)
    file_system.move(temp_path, f"{path}/{name}")
    return {
        "file_name": name,
        "n_bytes": n_bytes,
        "n_samples": n_samples,
        "sample_sum": sample_sum,
    }


def _fields(header: dict, compress: bool) -> _Fields:
    """Return each IFD field's struct format and values, except tile offsets and byte counts."""
    band_count = header["band_count"]
    fields = {
        Tag.WIDTH: ("I", [header["width_px"]]),
        Tag.HEIGHT: ("I", [header["height_px"]]),
        Tag.BITS_PER_SAMPLE: ("H", [header["sample_bits"]] * band_count),
        Tag.COMPRESSION: ("H", [Compression.DEFLATE if compress else Compression.NONE]),
        Tag.PHOTOMETRIC: ("H", [1]),
        Tag.SAMPLES_PER_PIXEL: ("H", [band_count]),
        Tag.PLANAR_CONFIGURATION: ("H", [1]),
        Tag.TILE_WIDTH: ("I", [header["side"]]),
        Tag.TILE_HEIGHT: ("I", [header["side"]]),
        Tag.SAMPLE_FORMAT: ("H", [1] * band_count),
    }
    if band_count > 1:
        fields[Tag.EXTRA_SAMPLES] = ("H", [0] * (band_count - 1))
    if header["nodata"] is not None:
        fields[Tag.NODATA] = ("B", f"{header['nodata']}\0".encode())

    a, b, c, d, e, f = (header["affine"][term] for term in "abcdef")
    if b or d:
        fields[Tag.TRANSFORMATION] = (
            "d",
            [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1],
        )
    else:
        fields[Tag.PIXEL_SCALE] = ("d", [a, -e, 0])
        fields[Tag.TIE_POINT] = ("d", [0, 0, 0, c, f, 0])

    geo_keys, srid = {GeoKey.RASTER_TYPE: 1}, header["srid"]
    if srid in range(4000, 5000):
        geo_keys |= {GeoKey.MODEL_TYPE: 2, GeoKey.GEOGRAPHIC_SYSTEM: srid}
    elif srid in range(1, 2**16):
        geo_keys |= {GeoKey.MODEL_TYPE: 1, GeoKey.PROJECTED_SYSTEM: srid}
    entries = [
        value for key in sorted(geo_keys) for value in (key, 0, 1, geo_keys[key])
    ]
    return fields | {Tag.GEO_KEYS: ("H", [1, 1, 0, len(geo_keys), *entries])}


def _encode_header_and_ifd(
    fields: _Fields, starts: np.ndarray, sizes: np.ndarray
) -> bytes:
    """Encode the TIFF header and IFD. ``starts`` are offsets from the start of the tile data."""

    def encode(is_bigtiff: bool, data_offset: int) -> bytes:
        count_fmt, offset_fmt, width = ("Q", "Q", 8) if is_bigtiff else ("H", "I", 4)
        all_fields = fields | {
            Tag.TILE_OFFSETS: (offset_fmt, (starts + data_offset).tolist()),
            Tag.TILE_BYTES: (offset_fmt, sizes.tolist()),
        }
        header_args = (
            ("<HHHQ", BIG_TIFF, 8, 0, 16) if is_bigtiff else ("<HI", CLASSIC_TIFF, 8)
        )
        entry_struct = struct.Struct(f"<HH{offset_fmt}{width}s")
        buffer = (
            b"II"
            + struct.pack(*header_args)
            + struct.pack(f"<{count_fmt}", len(all_fields))
        )
        overflow_start = len(buffer) + len(all_fields) * (4 + 2 * width) + width
        overflow = b""
        for tag, (format_char, values) in sorted(all_fields.items()):
            value = struct.pack(f"<{len(values)}{format_char}", *values)
            if len(value) > width:
                value_offset = struct.pack(
                    f"<{offset_fmt}", overflow_start + len(overflow)
                )
                overflow = overflow + value + bytes(len(value) % 2)
                value = value_offset
            buffer += entry_struct.pack(
                tag, FIELD_TYPES[format_char], len(values), value
            )
        return buffer + bytes(width) + overflow

    is_bigtiff = len(encode(True, 0)) + (starts + sizes).max() > CLASSIC_MAX_BYTES
    return encode(is_bigtiff, len(encode(is_bigtiff, 0)))

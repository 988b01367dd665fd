"""Read GeoTIFF files into header and pixel tables.

Tasks first read only the image file directory (IFD), which lists the file's *chunks*: its
independently stored strips or tiles. Each chunk becomes a row, and the rows are repartitioned so
that a large scene is decoded in parallel.

Supports classic TIFF and BigTIFF in either byte order, with any number of unsigned 8- or 16-bit
bands, interleaved or planar, and uncompressed or compressed with deflate or LZW.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from canopygrid.files import resolve_task_file_system
from canopygrid.schemas import BANDS
from canopygrid.session import register_pickle_by_value, spread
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

# Adjacent chunks are grouped into reads of up to roughly this many pixels.
PIXELS_PER_READ = 1 << 20

_METADATA_SCHEMA = """
    width_px int, height_px int, srid int,
    affine struct<a: double, b: double, c: double, d: double, e: double, f: double>,
    band_count int, sample_bits int, nodata double, defect string,
    encoding struct<byte_order: string, compression: int, differenced: boolean, chunk_width: int>
"""
_CHUNK_SCHEMA = "row int, col int, rows int, starts array<bigint>, sizes array<bigint>"
_CHUNKS_PER_BATCH = 4096
_USER_DEFINED_CRS = 32767


class _Layout(NamedTuple):
    """An image's storage layout. ``starts`` and ``sizes`` index chunks by (plane, row, column)."""

    width: int
    height: int
    bands: int
    bits: int
    compression: Compression
    chunk_width: int
    chunk_height: int
    starts: np.ndarray
    sizes: np.ndarray


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add header columns and ``encoding`` to a file listing, or a ``defect`` for invalid files."""
    schema = StructType.fromDDL(_METADATA_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def read_metadata_batch(paths: pa.Array) -> pa.Array:
        metadata = []
        for uri in paths.to_pylist():
            file_system, path = resolve_task_file_system(uri)
            with file_system.open_input_file(path) as file:
                try:
                    metadata.append(_read_metadata(file))
                except (
                    ValueError,
                    LookupError,
                    ArithmeticError,
                    struct.error,
                ) as error:
                    metadata.append({"defect": f"{type(error).__name__}: {error}"})
        return pa.array(metadata, arrow_type)

    file_metadata = spread(files, "file_path").withColumn(
        "found", arrow_udf(read_metadata_batch, schema)("file_path")
    )
    return file_metadata.select(*files.columns, "found.*")


def decode_pixels(file_metadata: DataFrame, key: str) -> DataFrame:
    """Decode valid files into pixel rows: ``key``, ``pix_row``, ``pix_col``, ``b1``, ``b2``, etc.

    The number of band columns is the largest band count of any file, with a minimum of four. A
    corrupt chunk produces a single row in which every column except ``key`` is null.
    """
    (max_bands,) = (
        file_metadata.where("defect IS NULL").agg(F.max("band_count")).first()
    )
    bands = [f"b{index + 1}" for index in range(max(max_bands or 0, len(BANDS)))]
    columns = ("pix_row", "pix_col", *bands)
    layout = ("width_px", "band_count", "sample_bits", "encoding.*")
    chunks = _list_chunks(
        file_metadata.where("defect IS NULL").select(key, "file_path", *layout)
    )
    pixel_offset = "CAST(row AS BIGINT) * width_px + CAST(col AS BIGINT) * rows"
    chunks = chunks.withColumn(
        "read_no", expr(f"({pixel_offset}) DIV {PIXELS_PER_READ}")
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (chunk for batch in batches for chunk in batch.to_pylist())
        for uri, file_chunks in itertools.groupby(
            rows, lambda chunk: chunk["file_path"]
        ):
            file_system, path = resolve_task_file_system(uri)
            with file_system.open_input_file(path) as file:
                for chunk in file_chunks:
                    try:
                        yield _to_record_batch(
                            key, bands, chunk, _read_chunk(file, chunk)
                        )
                    except (zlib.error, ValueError):
                        nulls = dict.fromkeys(columns, pa.nulls(1, pa.int32()))
                        yield pa.record_batch({key: [chunk[key]], **nulls})

    schema = ", ".join([f"{key} bigint", *(f"{name} int" for name in columns)])
    return spread(chunks, key, "read_no").mapInArrow(decode_partition, schema)


def _list_chunks(files: DataFrame) -> DataFrame:
    """Explode each file into one row per chunk, emitting the rows in batches."""
    chunk_schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_type = to_arrow_type(chunk_schema)

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, uri in enumerate(batch["file_path"].to_pylist()):
                file_system, path = resolve_task_file_system(uri)
                with file_system.open_input_file(path) as file:
                    chunks = _iter_chunks(_parse_layout(_read_ifd(file)[1]))
                while chunk_batch := list(itertools.islice(chunks, _CHUNKS_PER_BATCH)):
                    file_rows = batch.take(np.full(len(chunk_batch), index))
                    columns = (
                        file_rows.columns + pa.array(chunk_batch, arrow_type).flatten()
                    )
                    yield pa.record_batch(
                        columns, file_rows.column_names + chunk_schema.names
                    )

    schema = StructType(files.schema.fields + chunk_schema.fields)
    return spread(files, "file_path").mapInArrow(explode_chunks, schema)


def _read_ifd(file: pa.NativeFile) -> tuple[str, dict[int, tuple]]:
    """Return the file's byte order and the numeric fields of its first IFD."""

    def unpack_at(fmt: str, offset: int) -> tuple:
        size = struct.calcsize(order + fmt)
        if offset + size > file.size():
            raise ValueError("the directory is cut off")
        return struct.unpack(order + fmt, file.read_at(size, offset))

    order = {b"II": "<", b"MM": ">"}.get(file.read_at(2, 0))
    if order is None or (version := unpack_at("H", 2)[0]) not in (
        CLASSIC_TIFF,
        BIG_TIFF,
    ):
        raise ValueError("not a TIFF file")
    count_fmt, offset_fmt, width = (
        ("Q", "Q", 8) if version == BIG_TIFF else ("H", "I", 4)
    )
    (ifd_offset,) = unpack_at(offset_fmt, width)
    (n_fields,) = unpack_at(count_fmt, ifd_offset)
    (entries,) = unpack_at(
        f"{n_fields * (4 + 2 * width)}s", ifd_offset + struct.calcsize(count_fmt)
    )

    format_chars = {type_id: char for char, type_id in FIELD_TYPES.items()}
    known_tags = set(Tag)
    fields = {}
    for tag, type_id, count, value in struct.iter_unpack(
        f"{order}HH{offset_fmt}{width}s", entries
    ):
        if tag in known_tags and type_id in format_chars:
            fmt = f"{count}{format_chars[type_id]}"
            if struct.calcsize(order + fmt) <= width:
                fields[tag] = struct.unpack_from(order + fmt, value)
            else:
                fields[tag] = unpack_at(fmt, *struct.unpack(order + offset_fmt, value))
    return order, fields


def _parse_layout(fields: dict[int, tuple]) -> _Layout:
    scalars = {tag: values[0] for tag, values in fields.items()}
    width = scalars[Tag.WIDTH]
    height = scalars[Tag.HEIGHT]
    bands = scalars.get(Tag.SAMPLES_PER_PIXEL, 1)
    bits = scalars.get(Tag.BITS_PER_SAMPLE, 1)
    if bits not in (8, 16) or scalars.get(Tag.SAMPLE_FORMAT, 1) != 1:
        raise ValueError("only unsigned bands of 8 or 16 bits are supported")
    compression = Compression(scalars.get(Tag.COMPRESSION, Compression.NONE))

    chunk_width = scalars.get(Tag.TILE_WIDTH, width)
    chunk_height = scalars.get(Tag.TILE_HEIGHT, scalars.get(Tag.ROWS_PER_STRIP, height))
    n_planes = bands if scalars.get(Tag.PLANAR_CONFIGURATION) == 2 else 1
    shape = (n_planes, -(-height // chunk_height), -(-width // chunk_width))
    offsets = np.reshape(
        fields.get(Tag.TILE_OFFSETS) or fields[Tag.STRIP_OFFSETS], shape
    )
    sizes = np.reshape(fields.get(Tag.TILE_BYTES) or fields[Tag.STRIP_BYTES], shape)
    return _Layout(
        width,
        height,
        bands,
        bits,
        compression,
        chunk_width,
        chunk_height,
        offsets,
        sizes,
    )


def _read_metadata(file: pa.NativeFile) -> dict:
    byte_order, fields = _read_ifd(file)
    layout = _parse_layout(fields)
    if (layout.starts + layout.sizes).max() > file.size():
        raise ValueError("the pixels are cut off")
    nodata = bytes(fields.get(Tag.NODATA, ())).strip(b"\0 ")
    is_compressed = layout.compression != Compression.NONE
    return {
        "width_px": layout.width,
        "height_px": layout.height,
        "band_count": layout.bands,
        "sample_bits": layout.bits,
        "nodata": float(nodata) if nodata else None,
        "encoding": {
            "byte_order": byte_order,
            "compression": layout.compression.value,
            "differenced": is_compressed and fields.get(Tag.PREDICTOR) == (2,),
            "chunk_width": layout.chunk_width,
        },
        **_parse_georeference(fields),
    }


def _iter_chunks(layout: _Layout) -> Iterator[dict]:
    """Yield the pixel position and byte ranges of each chunk.

    Uncompressed chunks can be read from any row, so even a single-strip file is splittable.
    """
    n_planes = len(layout.starts)
    row_bytes = layout.chunk_width * (layout.bands // n_planes) * layout.bits // 8
    splittable = layout.compression == Compression.NONE and layout.sizes.all()
    step = (
        max(1, PIXELS_PER_READ // layout.chunk_width)
        if splittable
        else layout.chunk_height
    )
    for chunk_y, chunk_x in np.ndindex(layout.starts.shape[1:]):
        first_row = chunk_y * layout.chunk_height
        height = min(layout.chunk_height, layout.height - first_row)
        offsets = layout.starts[:, chunk_y, chunk_x]
        sizes = layout.sizes[:, chunk_y, chunk_x]
        for row_offset in range(0, height, step):
            n_rows = min(step, height - row_offset)
            yield {
                "row": first_row + row_offset,
                "col": chunk_x * layout.chunk_width,
                "rows": n_rows,
                "starts": offsets + row_offset * row_bytes,
                "sizes": [n_rows * row_bytes] * n_planes if splittable else sizes,
            }


def _parse_georeference(fields: dict[int, tuple]) -> dict:
    """Extract the ``affine`` transform and ``srid`` from the IFD fields."""
    if Tag.TRANSFORMATION in fields:
        a, b, _, c, d, e, _, f = fields[Tag.TRANSFORMATION][:8]
    elif Tag.TIE_POINT in fields:
        column, row, _, x, y, _ = fields[Tag.TIE_POINT][:6]
        a = fields[Tag.PIXEL_SCALE][0]
        b = 0.0
        d = 0.0
        e = -fields[Tag.PIXEL_SCALE][1]
        c, f = x - a * column, y - e * row
    else:
        raise ValueError("the file states no position")

    entries = np.reshape(fields.get(Tag.GEO_KEYS, ()), (-1, 4))[1:].tolist()
    geo_keys = {
        key: value for key, tag_location, _, value in entries if not tag_location
    }
    if geo_keys.get(GeoKey.RASTER_TYPE) == 2:
        # PixelIsPoint rasters reference the centre of the first pixel rather than its corner.
        c, f = c - (a + b) / 2, f - (d + e) / 2
    srid = geo_keys.get(GeoKey.PROJECTED_SYSTEM, geo_keys.get(GeoKey.GEOGRAPHIC_SYSTEM))
    return {
        "affine": dict(a=a, b=b, c=c, d=d, e=e, f=f),
        "srid": None if srid in (0, _USER_DEFINED_CRS) else srid,
    }


def _read_chunk(file: pa.NativeFile, chunk: dict) -> np.ndarray:
    """Read a chunk's samples into an array of shape (rows, columns, bands)."""
    dtype = np.dtype(f"{chunk['byte_order']}u{chunk['sample_bits'] // 8}")
    shape = (
        chunk["rows"],
        chunk["chunk_width"],
        chunk["band_count"] // len(chunk["starts"]),
    )
    decompress = {Compression.NONE: bytes, Compression.LZW: _decompress_lzw}.get(
        chunk["compression"], zlib.decompress
    )
    planes = [
        (
            np.frombuffer(
                decompress(file.read_at(size, offset)), dtype, np.prod(shape)
            ).reshape(shape)
            if size
            else np.zeros(shape, dtype)
        )
        for offset, size in zip(chunk["starts"], chunk["sizes"])
    ]
    samples = np.concatenate(planes, axis=2)[:, : chunk["width_px"] - chunk["col"]]
    if chunk["differenced"]:
        samples = samples.cumsum(axis=1) % (1 << chunk["sample_bits"])
    return samples.astype(np.int32)


def _decompress_lzw(data: bytes) -> bytes:
    """Decompress TIFF LZW: 9- to 12-bit codes, where 256 clears the table and 257 ends the data."""
    initial_table = [bytes([value]) for value in range(256)] + [b"", b""]
    table = list(initial_table)
    previous = b""
    output = bytearray()
    bit_buffer = bit_count = 0
    for byte in data:
        bit_buffer = bit_buffer << 8 | byte
        bit_count = bit_count + 8
        code_bits = min(12, (len(table) + 1).bit_length())
        if bit_count < code_bits:
            continue
        bit_count -= code_bits
        code, bit_buffer = divmod(bit_buffer, 1 << bit_count)
        if code == 257:
            break
        if code == 256:
            table, previous = list(initial_table), b""
            continue
        entry = table[code] if code < len(table) else previous + previous[:1]
        if previous:
            table.append(previous + entry[:1])
        output += entry
        previous = entry
    return bytes(output)


def _to_record_batch(
    key: str, bands: list[str], chunk: dict, samples: np.ndarray
) -> pa.RecordBatch:
    rows, columns = np.indices(samples.shape[:2], np.int32).reshape(2, -1)
    band_values = dict(zip(bands, samples.reshape(rows.size, -1).T))
    return pa.record_batch(
        {
            key: np.full(rows.size, chunk[key]),
            "pix_row": rows + chunk["row"],
            "pix_col": columns + chunk["col"],
            **{
                band: band_values.get(band, pa.nulls(rows.size, pa.int32()))
                for band in bands
            },
        }
    )

"""Minimal TIFF writer and reader for tests, implemented independently of the library."""

from __future__ import annotations

import itertools
import struct
import zlib

import numpy as np

_STRUCT_FORMAT_BY_FIELD_TYPE = {2: "B", 3: "H", 4: "I", 12: "d", 16: "Q"}


def lzw(data: bytes) -> bytes:
    """Compress ``data`` with the TIFF variant of LZW."""
    initial_codes = {bytes([value]): value for value in range(256)}
    codes, prefix, bits = dict(initial_codes), b"", f"{256:09b}"
    for symbol in (*(bytes([value]) for value in data), None):
        if symbol and prefix + symbol in codes:
            prefix += symbol
            continue
        bits += f"{codes[prefix]:0{(len(codes) + 2).bit_length()}b}"
        codes[symbol and prefix + symbol] = len(codes) + 2
        prefix = symbol
        if len(codes) + 2 == 4094:
            codes, bits = dict(initial_codes), f"{bits}{256:012b}"
    bits += f"{257:0{(len(codes) + 2).bit_length()}b}"
    return np.packbits([bit == "1" for bit in bits]).tobytes()


def build_striped_tiff(
    samples: np.ndarray, *, order="<", compression=1, predictor=1, planar=1, lines=5
) -> bytes:
    """Encode (row, column, band) samples as a striped GeoTIFF (2 m pixels, origin (100, 900))."""
    height, width, bands = samples.shape
    if predictor == 2:
        samples = np.diff(samples, axis=1, prepend=samples.dtype.type(0))
    encoded = samples.astype(samples.dtype.newbyteorder(order))
    planes = np.moveaxis(encoded, 2, 0) if planar == 2 else [encoded]
    compress = {1: bytes, 5: lzw, 8: zlib.compress}[compression]
    strips = [
        compress(p[row : row + lines].tobytes())
        for p in planes
        for row in range(0, height, lines)
    ]
    strip_sizes = [len(strip) for strip in strips]
    fields = {
        256: (4, [width]),
        257: (4, [height]),
        258: (3, [samples.itemsize * 8] * bands),
        259: (3, [compression]),
        273: (4, list(itertools.accumulate(strip_sizes[:-1], initial=8))),
        277: (3, [bands]),
        278: (3, [lines]),
        279: (4, strip_sizes),
        284: (3, [planar]),
        317: (3, [predictor]),
        33550: (12, [2, 2, 0]),
        33922: (12, [0, 0, 0, 100, 900, 0]),
        34735: (3, [1, 1, 0, 1, 3072, 0, 1, 28992]),
    }
    body = b"".join(strips)
    ifd = struct.pack(f"{order}H", len(fields))
    for tag, (field_type, values) in fields.items():
        value = struct.pack(
            f"{order}{len(values)}{_STRUCT_FORMAT_BY_FIELD_TYPE[field_type]}", *values
        )
        if len(value) > 4:
            body, value = body + value, struct.pack(f"{order}I", 8 + len(body))
        ifd += struct.pack(f"{order}HHI4s", tag, field_type, len(values), value)
    byte_order_mark = b"II" if order == "<" else b"MM"
    return (
        struct.pack(f"{order}2sHI", byte_order_mark, 42, 8 + len(body))
        + body
        + ifd
        + bytes(4)
    )


def read_tiled_tiff(content: bytes) -> tuple[dict[int, tuple], np.ndarray]:
    """Return the fields and (row, column, band) samples of a tiled little-endian TIFF."""
    count_format, offset_format, offset_size = {
        b"II*\0": ("H", "I", 4),
        b"II+\0": ("Q", "Q", 8),
    }[content[:4]]
    (ifd_offset,) = struct.unpack_from(f"<{offset_format}", content, offset_size)
    fields = {}
    for index in range(*struct.unpack_from(f"<{count_format}", content, ifd_offset)):
        entry_offset = (
            ifd_offset + struct.calcsize(count_format) + index * (4 + 2 * offset_size)
        )
        tag, field_type, count, value_offset = struct.unpack_from(
            f"<HH2{offset_format}", content, entry_offset
        )
        value_format = f"<{count}{_STRUCT_FORMAT_BY_FIELD_TYPE[field_type]}"
        is_inline = struct.calcsize(value_format) <= offset_size
        fields[tag] = struct.unpack_from(
            value_format,
            content,
            entry_offset + 4 + offset_size if is_inline else value_offset,
        )
    assert list(fields) == sorted(fields)

    (width,), (height,), (tile_size,), bit_depths = (
        fields[256],
        fields[257],
        fields[322],
        fields[258],
    )
    decompress = {1: bytes, 8: zlib.decompress}[fields[259][0]]
    data = b"".join(
        decompress(content[offset : offset + size])
        for offset, size in zip(fields[324], fields[325])
    )
    tiles_across = -(-width // tile_size)
    tiles = np.frombuffer(data, f"<u{bit_depths[0] // 8}").reshape(
        -1, tiles_across, tile_size, tile_size, len(bit_depths)
    )
    return (
        fields,
        tiles.swapaxes(1, 2).reshape(-1, tiles_across * tile_size, len(bit_depths))[
            :height, :width
        ],
    )

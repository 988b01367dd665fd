"""Constants from the TIFF 6.0 and GeoTIFF specifications, shared by the reader and writer."""

from enum import IntEnum


class Tag(IntEnum):
    """Tag ids in an image file directory (IFD)."""

    WIDTH = 256
    HEIGHT = 257
    BITS_PER_SAMPLE = 258
    COMPRESSION = 259
    PHOTOMETRIC = 262
    STRIP_OFFSETS = 273
    SAMPLES_PER_PIXEL = 277
    ROWS_PER_STRIP = 278
    STRIP_BYTES = 279
    PLANAR_CONFIGURATION = 284
    PREDICTOR = 317
    TILE_WIDTH = 322
    TILE_HEIGHT = 323
    TILE_OFFSETS = 324
    TILE_BYTES = 325
    EXTRA_SAMPLES = 338
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIE_POINT = 33922
    TRANSFORMATION = 34264
    GEO_KEYS = 34735
    NODATA = 42113


class GeoKey(IntEnum):
    """Key ids in the ``Tag.GEO_KEYS`` directory."""

    MODEL_TYPE = 1024
    RASTER_TYPE = 1025
    GEOGRAPHIC_SYSTEM = 2048
    PROJECTED_SYSTEM = 3072


class Compression(IntEnum):
    """The values of ``Tag.COMPRESSION``."""

    NONE = 1
    LZW = 5
    DEFLATE = 8
    OLD_DEFLATE = 32946


CLASSIC_TIFF = 42
BIG_TIFF = 43

# Field types by ``struct`` format character: ASCII, SHORT, LONG, DOUBLE and LONG8.
FIELD_TYPES = {"B": 2, "H": 3, "I": 4, "d": 12, "Q": 16}

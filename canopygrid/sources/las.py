"""Read LAS point clouds from a binary column or a directory.

Spark reads and validates the headers, then divides each file into splits of consecutive records so
that large files are decoded in parallel. Each split is unpacked into columns with one NumPy view.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, substring

from canopygrid.files import resolve_task_file_system
from canopygrid.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

# Public header block: minimum size, size in LAS 1.4, and each field's (offset, size) in bytes.
MIN_HEADER_BYTES = 227
FULL_HEADER_BYTES = 375
GLOBAL_ENCODING = (6, 2)
MINOR_VERSION = (25, 1)
RECORDS_START = (96, 4)
POINT_FORMAT = (104, 1)
RECORD_LENGTH = (105, 2)
RECORD_COUNT = (107, 4)
SCALES_AND_OFFSETS = (131, 48)
EXTENDED_RECORD_COUNT = (247, 8)

MIN_RECORD_BYTES = 20
# LAZ files set this bit in the point format.
COMPRESSED_FLAG = 128
# From this point format onwards, classification occupies a full byte, one byte later in the record.
FIRST_EXTENDED_FORMAT = 6

# These formats have no GPS time. The others count from 10^9 seconds after the GPS epoch if bit 0
# of the global encoding is set; otherwise they store GPS week time, and the week is unknown.
FORMATS_WITHOUT_GPS_TIME = (0, 2)
ADJUSTED_GPS_EPOCH = 315_964_800 + 10**9
# GPS time was 13 s ahead of UTC in 1999, and gained a leap second on each of these dates.
_GPS_UTC_OFFSET_1999 = 13
_LEAP_SECOND_DATES = np.array(
    ["2006-01", "2009-01", "2012-07", "2015-07", "2017-01"], "datetime64[s]"
)

RECORDS_PER_SPLIT = 250_000

_POINT_SCHEMA = "point_no bigint, x double, y double, z double, classification int"
_LAYOUT_COLUMNS = ("point_format", "record_length", "scaling")


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add header fields parsed from ``file_bytes``, and a ``defect`` if it is not valid LAS 1.2."""
    raw_headers = deliveries.withColumns(
        {
            "head": substring("file_bytes", 1, MIN_HEADER_BYTES),
            "file_length": length("file_bytes"),
        }
    )
    return _with_header(raw_headers, "point_format <= 3")


def decode_deliveries(
    validated: DataFrame, records_per_run: int = RECORDS_PER_SPLIT
) -> DataFrame:
    """Decode valid deliveries into points with ``delivery_id`` and record index ``point_no``."""
    splits = _plan_splits(validated, records_per_run).selectExpr(
        "delivery_id",
        "first_record",
        *_LAYOUT_COLUMNS,
        "substring(file_bytes, CAST(run_start + 1 AS INT), CAST(run_bytes AS INT)) AS records",
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield _to_record_batch(
                    "delivery_id", split, _unpack_records(split["records"], split)
                )

    schema = f"delivery_id bigint, {_POINT_SCHEMA}"
    return spread(splits, "delivery_id", "first_record").mapInArrow(
        decode_partition, schema
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add the header fields and any ``defect`` to a listing of LAS and LAZ files, up to LAS 1.4."""

    def read_headers(paths: pa.Array) -> pa.Array:
        headers = []
        for uri in paths.to_pylist():
            file_system, path = resolve_task_file_system(uri)
            with file_system.open_input_file(path) as file:
                headers.append(file.read(FULL_HEADER_BYTES))
        return pa.array(headers, pa.binary())

    header_bytes = arrow_udf(read_headers, "binary")("file_path")
    raw_headers = spread(files, "file_path").withColumn("head", header_bytes)
    return _with_header(raw_headers, f"point_format % {COMPRESSED_FLAG} <= 10")


def decode_files(
    validated: DataFrame, records_per_run: int = RECORDS_PER_SPLIT
) -> DataFrame:
    """Decode valid files into points with ``tile_id`` and ``scanned_at`` (null if unknown).

    Each task reads only the byte ranges of its splits. LAZ files require ``laspy`` and one of its
    LAZ backends on the executors.
    """
    splits = _plan_splits(validated, records_per_run).select(
        "tile_id",
        "first_record",
        *_LAYOUT_COLUMNS,
        "is_dated",
        "file_path",
        "run_start",
        "run_bytes",
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                file_system, path = resolve_task_file_system(split["file_path"])
                with file_system.open_input_file(path) as file:
                    if split["point_format"] >= COMPRESSED_FLAG:
                        records = _decompress(file, split)
                    else:
                        records = file.read_at(split["run_bytes"], split["run_start"])
                split["point_format"] %= COMPRESSED_FLAG
                points = _to_record_batch(
                    "tile_id", split, _unpack_records(records, split)
                )
                yield points.append_column(
                    "scanned_at", _decode_timestamps(records, split)
                )

    schema = f"tile_id bigint, {_POINT_SCHEMA}, scanned_at timestamp"
    return spread(splits, "tile_id", "first_record").mapInArrow(
        decode_partition, schema
    )


def _unsigned_int_sql(field: tuple[int, int]) -> str:
    """Build SQL that reads a little-endian unsigned integer from the ``head`` column."""
    offset, size = field
    hex_bytes = ", ".join(
        f"hex(substring(head, {offset + size - i}, 1))" for i in range(size)
    )
    return f"try_cast(conv(concat({hex_bytes}), 16, 10) AS BIGINT)"


def _with_header(files: DataFrame, is_supported_sql: str) -> DataFrame:
    has_extended_count = f"length(head) = {FULL_HEADER_BYTES} AND {_unsigned_int_sql(MINOR_VERSION)} >= 4"
    scaling_start, scaling_bytes = SCALES_AND_OFFSETS
    parsed = files.selectExpr(
        "*",
        f"{_unsigned_int_sql(GLOBAL_ENCODING)} % 2 = 1 AS is_dated",
        f"{_unsigned_int_sql(RECORDS_START)} AS records_start",
        f"{_unsigned_int_sql(POINT_FORMAT)} AS point_format",
        f"{_unsigned_int_sql(RECORD_LENGTH)} AS record_length",
        f"IF({has_extended_count}, {_unsigned_int_sql(EXTENDED_RECORD_COUNT)}, {_unsigned_int_sql(RECORD_COUNT)}) "
        "AS n_records",
        f"substring(head, {scaling_start + 1}, {scaling_bytes}) AS scaling",
    )
    records_end = "try_add(records_start, try_multiply(n_records, record_length))"
    return parsed.selectExpr(
        "* EXCEPT (head)",
        f"""CASE WHEN head IS NULL THEN 'no_content'
                 WHEN substring(head, 1, 4) != CAST('LASF' AS BINARY) THEN 'not_las'
                 WHEN file_length < {MIN_HEADER_BYTES} THEN 'header_cut_off'
                 WHEN NOT ({is_supported_sql}) THEN 'unsupported_point_format'
                 WHEN record_length < {MIN_RECORD_BYTES} THEN 'records_too_short'
                 WHEN point_format < {COMPRESSED_FLAG}
                      AND coalesce({records_end} > file_length, true) THEN 'records_cut_off'
            END AS defect""",
    )


def _plan_splits(validated: DataFrame, split_size: int) -> DataFrame:
    splits = validated.filter("defect IS NULL AND n_records > 0").selectExpr(
        "*", f"explode(sequence(0, n_records - 1, {split_size})) AS first_record"
    )
    return splits.selectExpr(
        "*",
        "records_start + first_record * record_length AS run_start",
        f"least({split_size}, n_records - first_record) * record_length AS run_bytes",
    )


def _unpack_records(records: bytes, split: dict) -> list[np.ndarray]:
    """Unpack uncompressed records into x, y, z and classification arrays."""
    class_offset, class_mask = (
        (16, 255) if split["point_format"] >= FIRST_EXTENDED_FORMAT else (15, 31)
    )
    layout = {
        "names": ["position", "class"],
        "formats": [("<i4", 3), "u1"],
        "offsets": [0, class_offset],
        "itemsize": split["record_length"],
    }
    raw_points = np.frombuffer(records, np.dtype(layout))
    scale, offset = np.frombuffer(split["scaling"], "<f8").reshape(2, 3)
    return [
        *(raw_points["position"] * scale + offset).T,
        raw_points["class"] & class_mask,
    ]


def _decode_timestamps(records: bytes, split: dict) -> pa.Array:
    """Return the UTC timestamp of each uncompressed record, or null if it is unknown."""
    arrow_type = pa.timestamp("us", "UTC")
    size = split["record_length"]
    offset = 22 if split["point_format"] >= FIRST_EXTENDED_FORMAT else 20
    if (
        not split["is_dated"]
        or split["point_format"] in FORMATS_WITHOUT_GPS_TIME
        or size < offset + 8
    ):
        return pa.nulls(len(records) // size, arrow_type)
    gps_times = np.ndarray(len(records) // size, "<f8", records, offset, size)
    is_valid = np.abs(gps_times) < 1e10
    seconds = (
        np.where(is_valid, gps_times, 0) + ADJUSTED_GPS_EPOCH - _GPS_UTC_OFFSET_1999
    )
    seconds -= (
        _LEAP_SECOND_DATES.astype(int) + np.arange(_LEAP_SECOND_DATES.size)
    ).searchsorted(seconds)
    return pa.array(np.rint(seconds * 1e6).astype(np.int64), arrow_type, mask=~is_valid)


def _decompress(file: pa.NativeFile, split: dict) -> bytes:
    """Decompress one split of a LAZ file, using the chunk table to seek to its first record."""
    try:
        import laspy
    except ImportError as error:
        message = (
            f"{split['file_path']} is compressed; install laspy[lazrs] on the executors"
        )
        raise ImportError(message) from error
    with laspy.open(file, closefd=False) as reader:
        reader.seek(split["first_record"])
        points = reader.read_points(split["run_bytes"] // split["record_length"])
    return points.array.tobytes()


def _to_record_batch(
    key: str, split: dict, columns: list[np.ndarray]
) -> pa.RecordBatch:
    x, y, z, classification = columns
    return pa.record_batch(
        {
            key: np.full(x.size, split[key]),
            "point_no": split["first_record"] + np.arange(x.size),
            "x": x,
            "y": y,
            "z": z,
            "classification": classification.astype(np.int32),
        }
    )

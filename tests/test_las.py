"""Tests for decoding LAS and LAZ point cloud files."""

from __future__ import annotations

import importlib.util
import struct

import pyarrow.parquet as pq
import pytest

from canopygrid import Store
from canopygrid.plans.file_import import import_point_folder
from canopygrid.plans.ingest import decode_las_files
from canopygrid.sources import las
from canopygrid.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.tables import make_las_file, write_tables

RECORDS = [(4, -8, 2**31 - 1, 2), (4, -8, 2**31 - 1, 2), (-(2**31), 0, 1, 0b1110_0001)]
POINTS = [
    (x / 4 + 100, y / 4 + 200, z / 4 - 1, class_byte & 31)
    for x, y, z, class_byte in RECORDS
]
SCALE_AND_OFFSET = {"scale": 0.25, "offset": (100, 200, -1)}


def decode_expected_points(content: bytes | None) -> list[tuple]:
    if content is None or len(content) < 227 or content[:4] != b"LASF":
        return []
    start, point_format, length, count = struct.unpack_from("<I4xBHI", content, 96)
    if point_format > 3 or length < 20 or start + count * length > len(content):
        return []
    scale_offset = struct.unpack_from("<6d", content, 131)
    records = (
        struct.unpack_from("<3i3xB", content, start + n * length) for n in range(count)
    )
    return [
        (
            index,
            *(record[i] * scale_offset[i] + scale_offset[3 + i] for i in range(3)),
            record[3] % 32,
        )
        for index, record in enumerate(records)
    ]


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_decoded_points_match_reference_decoder(spark, tables, request):
    source = request.getfixturevalue(tables)
    expected = [
        (delivery["delivery_id"], *point)
        for delivery in pq.read_table(source / "las_deliveries.parquet").to_pylist()
        for point in decode_expected_points(delivery["file_bytes"])
    ]
    assert collect_sorted_rows(decode_las_files(spark, source)) == sorted(expected)


def test_invalid_deliveries_are_rejected_with_reason(spark, tmp_path):
    valid_las = make_las_file(
        RECORDS, point_format=3, length=37, start=300, **SCALE_AND_OFFSET
    )
    # These corruption cases are synthetic.
    contents = {
        "no_content": None,
        "not_las": b"PK" + valid_las[2:],
        "header_cut_off": valid_las[:226],
        "unsupported_point_format": make_las_file(RECORDS, point_format=4),
        "records_too_short": make_las_file(RECORDS, length=19),
        "records_cut_off": valid_las[:-1],
        "sound": valid_las + b"trailing bytes, enough for one more record",
        "no records": make_las_file([]),
    }
    deliveries = [
        (delivery_id, 1, *item) for delivery_id, item in enumerate(contents.items())
    ]
    source = write_tables(tmp_path, las_deliveries=deliveries)

    points_df = decode_las_files(spark, source, tmp_path / "out")
    assert collect_sorted_rows(points_df) == [
        (6, i, *point) for i, point in enumerate(POINTS)
    ]
    rejected_df = Store(spark, tmp_path / "out").read("refused")
    assert (
        collect_sorted_rows(rejected_df, "delivery_id", "reason")
        == list(enumerate(contents))[:6]
    )


def test_large_file_is_decoded_in_chunks(spark, tmp_path):
    content = make_las_file([(x, 0, 0, 1) for x in range(23)])
    source = write_tables(tmp_path, las_deliveries=[(1, 1, "a.las", content)])
    validated_df = las.validate_deliveries(read_table(spark, source, "las_deliveries"))
    points_df = las.decode_deliveries(validated_df, records_per_run=5)
    assert collect_sorted_rows(points_df.drop("delivery_id")) == decode_expected_points(
        content
    )


def test_import_infers_site_and_survey_from_path(spark, tmp_path):
    format6_las = make_las_file(
        RECORDS[:1], point_format=6, length=30, start=375, **SCALE_AND_OFFSET
    )
    files = {
        "1.las": make_las_file(RECORDS, **SCALE_AND_OFFSET),
        "12/2020/2.LAS": format6_las,
        "12/2014/it's 50% é.las": format6_las,
        "13/3.las": format6_las,
        "14/3.las": format6_las,
        "14/4.las": format6_las[:-1],
        "14/5.las.bak": format6_las,
    }
    for name, content in files.items():
        path = tmp_path / "scans [1]" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    points_df = import_point_folder(
        spark, tmp_path / "scans [1]", tmp_path / "out", survey=1999
    )
    store = Store(spark, tmp_path / "out")
    joined_df = points_df.join(store.read("lidar_files"), "tile_id")
    site_surveys = [(12, 2014), (12, 2020), (13, 1999), (14, 1999)]
    expected = [(0, 1999, *point) for point in POINTS] + [
        (*key, *POINTS[0]) for key in site_surveys
    ]
    assert collect_sorted_rows(
        joined_df, "site_id", "survey", "x", "y", "z", "classification"
    ) == sorted(expected)
    rejected_df = store.read("refused_lidar_files")
    assert collect_sorted_rows(rejected_df, "tile_id", "reason") == [
        (4, "records_cut_off")
    ]


@pytest.mark.skipif(
    importlib.util.find_spec("laspy") is not None, reason="laspy is installed"
)
def test_laz_import_reports_missing_laspy(spark, tmp_path):
    (tmp_path / "1.laz").write_bytes(
        make_las_file(RECORDS, point_format=las.COMPRESSED_FLAG)
    )
    with pytest.raises(Exception, match="install laspy"):
        import_point_folder(spark, tmp_path)


def test_laz_decodes_to_same_points_as_las(spark, tmp_path):
    laspy = pytest.importorskip("laspy")
    laspy.read(make_las_file(RECORDS, **SCALE_AND_OFFSET)).write(
        str(tmp_path / "1.laz")
    )
    points_df = import_point_folder(spark, tmp_path)
    assert collect_sorted_rows(points_df) == [
        (1, i, *point) for i, point in enumerate(POINTS)
    ]

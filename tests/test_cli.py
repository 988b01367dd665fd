"""Tests for the CLI, including an end-to-end run from raw input files to exports."""

from __future__ import annotations

import subprocess
import sys
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pytest

import canopygrid
from canopygrid.cli import build_parser, run_job
from canopygrid.jobs import JOBS
from tests.compare import collect_sorted_rows
from tests.tables import make_feature_collection, make_las_file, polygon, rectangle
from tests.tiffs import read_tiled_tiff, build_striped_tiff


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "name", "value"),
    [
        ("point_cloud_to_height_raster a b --fill", "fill", True),
        ("merge_tile_folder a b --no-drop-last", "drop_last", False),
        ("merge_tile_folder a b --pattern *.TIF", "pattern", "*.TIF"),
        ("mosaic_overviews a b --factors 3 9", "factors", [3, 9]),
        ("site_mosaic a b --conf spark.a=b=c", "conf", [("spark.a", "b=c")]),
        (
            "mosaic_upsert a b --late-from 2021-03-01",
            "late_from",
            datetime(2021, 3, 1, tzinfo=timezone.utc),
        ),
    ],
)
def test_option_types_are_inferred_from_defaults(line, name, value):
    assert getattr(build_parser().parse_args(line.split()), name) == value


def test_end_to_end_pipeline_exports_six_band_geotiff(spark, tmp_path):
    def run_cli(command: str):
        argv = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        return run_job(spark, build_parser().parse_args(argv))

    # The scene's three pixel centres fall in cells x = 101, 103 and 105 at y = 899.
    points = [
        (x, 899, z, classification)
        for x in (101, 103, 105)
        for z, classification in ((0, 2), (x - 100, 1))
    ]
    scene = np.array([[[1, 2, 50, 100]] * 3], np.uint16)
    (tmp_path / "files").mkdir()
    (tmp_path / "files/scan.las").write_bytes(make_las_file(points, scale=1))
    (tmp_path / "files/spring.tif").write_bytes(build_striped_tiff(scene))
    (tmp_path / "files/dune.geojson").write_text(
        make_feature_collection(polygon(rectangle(0, 0, 104.5, 999)))
    )

    run_cli("import_point_folder ~/files ~/tables")
    run_cli("import_scene_folder ~/files ~/tables")
    run_cli("import_boundary_folder ~/files ~/boundaries")
    run_cli("point_cloud_to_geotiffs ~/tables ~/tiles")
    run_cli("import_height_folder ~/tiles ~/tables")
    run_cli(
        "mosaic_and_crop ~/tables ~/cropped --table crop_shapes=~/boundaries/crop_shapes"
    )
    run_cli("export_geotiffs ~/cropped ~/mosaic")
    run_cli("import_height_folder ~/mosaic ~/tables")
    run_cli("enrich_scenes ~/tables ~/enriched")
    run_cli("export_geotiffs ~/enriched ~/final --name-column out_name")

    [output_file] = tmp_path.glob("final/*/spring_ndvi_height.tif")
    _, samples = read_tiled_tiff(output_file.read_bytes())
    assert samples.tolist() == [[[1, 2, 50, 100, 84, code] for code in (51, 88, 0)]]
    assert collect_sorted_rows(
        run_cli("validate_scenes ~/tables ~/report"), "status"
    ) == [("ok",)]


def test_module_entry_point_runs_job_and_cleans_up_checkpoints(awkward, tmp_path):
    command = [
        sys.executable,
        "-m",
        "canopygrid",
        "dense_height_raster",
        awkward,
        tmp_path / "out",
    ]
    command += [
        "--master",
        "local[2]",
        "--conf",
        f"spark.checkpoint.dir={tmp_path}/scratch",
    ]
    command += ["--conf", "spark.sql.shuffle.partitions=2"]
    package_parent = Path(canopygrid.__file__).parent.parent
    result = subprocess.run(
        command, cwd=package_parent, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
    assert "pix_row" in result.stdout
    assert list(tmp_path.glob("out/result/*/*.parquet"))
    assert not list(tmp_path.glob("scratch/**/*.parquet"))

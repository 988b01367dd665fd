"""Tests that each job expressible in SQL returns the same rows as its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from canopygrid.plans import (
    cropping,
    cropping_sql,
    enrichment,
    enrichment_sql,
    gap_filling,
    gap_filling_sql,
    height_rasters,
    height_rasters_sql,
    ingest,
    ingest_sql,
    mosaics,
    mosaics_sql,
    vegetation,
    vegetation_sql,
)
from canopygrid.streaming import pixels, pixels_sql, points, points_sql
from tests.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    height_rasters.point_cloud_to_cell_grid: height_rasters_sql.CELL_GRID,
    height_rasters.point_cloud_to_height_raster: height_rasters_sql.HEIGHT_RASTER,
    height_rasters.point_cloud_to_filled_raster: height_rasters_sql.FILLED_RASTER,
    height_rasters.convert_survey_folder: height_rasters_sql.CONVERTED_FILES,
    height_rasters.dense_height_raster: height_rasters_sql.SCAN_LINES,
    height_rasters.cells_to_vector: height_rasters_sql.CELL_SQUARES,
    gap_filling.neighbour_fill: gap_filling_sql.ADJACENT_FILL,
    gap_filling.scan_order_fill: gap_filling_sql.SCAN_ORDER_FILL,
    gap_filling.seamless_site_fill: gap_filling_sql.SEAMLESS_FILL,
    gap_filling.terrain_fill: gap_filling_sql.GROUND_MODEL,
    gap_filling.gap_regions: gap_filling_sql.GAP_REGIONS,
    gap_filling.scan_order_neighbours: gap_filling_sql.SCAN_NEIGHBOURS,
    gap_filling.axis_neighbours: gap_filling_sql.AXIS_NEIGHBOURS,
    gap_filling.neighbourhood_percentiles: gap_filling_sql.NEIGHBOURHOOD_QUARTILES,
    mosaics.site_mosaic: mosaics_sql.SITE_MOSAIC,
    mosaics.merge_tile_folder: mosaics_sql.MERGED_FOLDERS,
    mosaics.mosaic_blocks: mosaics_sql.MOSAIC_BLOCKS,
    mosaics.mosaic_overviews: mosaics_sql.OVERVIEWS,
    mosaics.mosaic_overlap_report: mosaics_sql.OVERLAPS,
    cropping.mosaic_and_crop: cropping_sql.CROPPED_MOSAICS,
    cropping.crop_height_rasters: cropping_sql.CROPPED_RASTERS,
    cropping.crop_scenes: cropping_sql.CROPPED_SCENES,
    cropping.crop_windows: cropping_sql.CROP_WINDOWS,
    cropping.clip_points: cropping_sql.CLIPPED_POINTS,
    enrichment.enrich_scenes: enrichment_sql.ENRICHED_SCENES,
    enrichment.enrich_scene_folder: enrichment_sql.ENRICHED_FOLDER,
    enrichment.points_to_enriched_scenes: enrichment_sql.SCENES_WITH_NEWEST_HEIGHTS,
    enrichment.ndvi_only_rasters: enrichment_sql.NDVI_RASTERS,
    enrichment.ndvi_height_stack: enrichment_sql.NDVI_HEIGHT_STACK,
    enrichment.georeferenced_ndvi: enrichment_sql.LOCATED_NDVI,
    vegetation.zonal_height_stats: vegetation_sql.ZONAL_HEIGHTS,
    vegetation.zonal_ndvi_series: vegetation_sql.ZONAL_NDVI,
    vegetation.ndvi_by_height_class: vegetation_sql.NDVI_BY_HEIGHT,
    vegetation.ndvi_change: vegetation_sql.NDVI_CHANGE,
    vegetation.greenest_composite: vegetation_sql.GREENEST_COMPOSITE,
    vegetation.scene_mosaic: vegetation_sql.SCENE_MOSAIC,
    vegetation.colourise_points: vegetation_sql.COLOURED_POINTS,
    vegetation.sample_rasters_at_plots: vegetation_sql.PLOT_SAMPLES,
    ingest.ingest_points: ingest_sql.POINT_ACCOUNT,
    ingest.remove_stray_echoes: ingest_sql.FLAGGED_STRAYS,
    mosaics.tree_crowns: mosaics_sql.TREE_CROWNS,
    points.stream_cell_grid: points_sql.COUNTED_CELL_GRID,
    points.stream_scan_progress: points_sql.SCAN_PROGRESS,
    pixels.stream_site_mosaic: pixels_sql.MOSAIC_CENTRES,
    pixels.stream_scene_completeness: pixels_sql.SCENE_COMPLETENESS,
    pixels.stream_enrich_scenes: enrichment_sql.ENRICHED_SCENES,
}

# Names of the Spark session fixture and input data fixture for each scenario.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample"),
    "awkward": ("shuffling_spark", "awkward"),
    "empty": ("spark", "empty"),
}


@pytest.fixture(scope="module")
def results(request):
    """Submit the selected cases concurrently up front, as one small job leaves most cores idle."""

    def run_job(job, session, input_dir):
        return job(session, input_dir).toArrow()

    cases = [
        (item.callspec.params["job"], item.callspec.params["setting"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (job, setting): pool.submit(
            run_job, job, *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[setting])
        )
        for job, setting in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(job, setting, results, request):
    input_dir = request.getfixturevalue(FIXTURES_BY_SCENARIO[setting][1])
    expected = run_sql(SQL_BY_JOB[job], input_dir)
    assert (len(expected) == 0) == (setting == "empty")
    assert_same_rows(results[job, setting].result(), expected)

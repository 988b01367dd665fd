"""All jobs, by name.

A job takes a session and a ``source`` of tables or a ``folder`` of files, and returns a DataFrame.
Jobs that write tables also take an ``output`` folder, for which they use scratch space if it is
left out. Their further parameters are keyword-only.
"""

from canopygrid.plans import (
    boundaries,
    chains,
    cropping,
    enrichment,
    file_export,
    file_import,
    gap_filling,
    height_rasters,
    ingest,
    learning,
    mosaics,
    point_reports,
    scene_quality,
    upserts,
    vegetation,
)
from canopygrid.streaming import pixels, points

_ALL_JOBS = (
    file_import.import_point_folder,
    file_import.import_scene_folder,
    file_import.import_height_folder,
    file_import.import_ndvi_folder,
    file_import.import_boundary_folder,
    ingest.ingest_points,
    ingest.decode_las_files,
    ingest.remove_stray_echoes,
    height_rasters.point_cloud_to_cell_grid,
    height_rasters.point_cloud_to_height_raster,
    height_rasters.point_cloud_to_filled_raster,
    height_rasters.convert_survey_folder,
    height_rasters.dense_height_raster,
    height_rasters.cells_to_vector,
    gap_filling.neighbour_fill,
    gap_filling.scan_order_fill,
    gap_filling.seamless_site_fill,
    gap_filling.terrain_fill,
    gap_filling.gap_regions,
    gap_filling.scan_order_neighbours,
    gap_filling.axis_neighbours,
    gap_filling.neighbourhood_percentiles,
    point_reports.missing_height_report,
    point_reports.class_profile,
    point_reports.tile_seam_report,
    point_reports.encoding_loss_report,
    point_reports.survey_height_change,
    point_reports.canopy_metrics,
    point_reports.approx_elevation_quantiles,
    point_reports.approx_survey_coverage,
    point_reports.terrain_slope_aspect,
    mosaics.site_mosaic,
    mosaics.merge_tile_folder,
    mosaics.mosaic_blocks,
    mosaics.mosaic_overviews,
    mosaics.mosaic_overlap_report,
    mosaics.vegetation_polygons,
    mosaics.tree_crowns,
    boundaries.validate_shapes,
    boundaries.shape_edges,
    boundaries.reproject_shapes,
    cropping.mosaic_and_crop,
    cropping.crop_with_degree_shapes,
    cropping.crop_height_rasters,
    cropping.crop_scenes,
    cropping.crop_windows,
    cropping.clip_points,
    enrichment.enrich_scenes,
    enrichment.enrich_scene_folder,
    enrichment.points_to_enriched_scenes,
    enrichment.ndvi_only_rasters,
    enrichment.ndvi_height_stack,
    enrichment.georeferenced_ndvi,
    scene_quality.scene_catalog,
    scene_quality.validate_scenes,
    scene_quality.band_statistics,
    scene_quality.stretch_limits,
    scene_quality.approx_stretch_limits,
    scene_quality.normalise_scenes,
    chains.merge_rasters,
    chains.crop_rasters,
    chains.crop_by_list,
    chains.enrich_by_list,
    chains.crop_and_enrich_by_list,
    chains.survey_folder_to_cropped_mosaics,
    chains.crop_stored_products,
    vegetation.zonal_height_stats,
    vegetation.zonal_ndvi_series,
    vegetation.ndvi_by_height_class,
    vegetation.ndvi_change,
    vegetation.greenest_composite,
    vegetation.scene_mosaic,
    vegetation.colourise_points,
    vegetation.sample_rasters_at_plots,
    learning.land_cover_map,
    learning.height_from_bands,
    learning.pixel_clusters,
    upserts.cell_grid_upsert,
    upserts.mosaic_upsert,
    upserts.newest_survey_merge,
    points.stream_cell_grid,
    points.stream_scan_progress,
    pixels.stream_site_mosaic,
    pixels.stream_enrich_scenes,
    pixels.stream_scene_completeness,
    file_export.export_geotiffs,
    file_export.point_cloud_to_geotiffs,
    file_export.enriched_scenes_to_geotiffs,
    file_export.write_geotiff_files,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}

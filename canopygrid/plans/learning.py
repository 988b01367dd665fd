"""Land cover classification, surface clustering and height regression on six-band pixels."""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from canopygrid.functions.heights import NODATA
from canopygrid.layouts import ClusteredTable
from canopygrid.lots import deduplicate_and_cluster_pixels, lot_rows
from canopygrid.operators import models
from canopygrid.operators.mosaic import with_height_code
from canopygrid.operators.sampling import sample_scenes
from canopygrid.operators.scenes import (
    ANALYSIS_RULES,
    SCENE_KEY,
    SCENE_PIXEL_KEY,
    accepted,
    get_valid_observations,
)
from canopygrid.plans.enrichment import SCENE_TABLES
from canopygrid.plans.mosaics import read_mosaic
from canopygrid.plans.vegetation import read_plots
from canopygrid.schemas import BANDS
from canopygrid.scratch import materialise
from canopygrid.sources.tables import Source, read_table, read_tables
from canopygrid.store import Output, Store

log = logging.getLogger(__name__)


def _read_observations_with_heights(spark: SparkSession, source: Source) -> DataFrame:
    """Join valid pixels to height codes and materialise them for both training and prediction."""
    observations = get_valid_observations(*read_tables(spark, source, *SCENE_TABLES))
    enriched = with_height_code(observations, read_mosaic(spark, source))
    return materialise(enriched.select(*SCENE_PIXEL_KEY, *BANDS, "height_code"))


@contextlib.contextmanager
def _partition_for_training(pixels: DataFrame) -> Iterator[DataFrame]:
    """Yield all pixels in partitions with a bounded row count and a deterministic order.

    Training caches each partition as vectors, which take many times the space of its file split.
    """
    n_rows = pixels.count()
    if n_rows <= lot_rows(pixels.sparkSession):
        yield pixels
        return
    repartitioned = deduplicate_and_cluster_pixels(pixels, SCENE_KEY, n_rows).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield repartitioned
    finally:
        repartitioned.unpersist()


def _publish_with_report(
    store: Store, pixels: DataFrame, report: DataFrame
) -> DataFrame:
    store.publish(pixels=ClusteredTable(pixels, SCENE_PIXEL_KEY), report=report)
    log.info("on the held-out data: %s", store.read("report").first().asDict())
    return store.read("pixels")


def land_cover_map(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a land cover classifier on the pixels at field plots and classify every valid pixel.

    Plots whose id is divisible by ``hold_out_every`` are held out from training. Writes ``pixels``
    and a ``report`` of the accuracy on the held-out plots.
    """
    pixels = _read_observations_with_heights(spark, source)
    scenes = accepted(read_table(spark, source, "scenes"), ANALYSIS_RULES)
    labelled_plots = read_plots(spark, source).filter("cover IS NOT NULL")
    examples = materialise(sample_scenes(labelled_plots, scenes, pixels))
    is_held_out = col("plot_id") % hold_out_every == 0

    predict = models.train_cover_model(examples.filter(~is_held_out))
    report = predict(examples.filter(is_held_out)).selectExpr(
        "count(*) AS n_held_out",
        "avg(CAST(predicted_cover <=> cover AS INT)) AS accuracy",
    )
    predictions = predict(pixels).select(*SCENE_PIXEL_KEY, "predicted_cover")
    return _publish_with_report(Store(spark, output), predictions, report)


def height_from_bands(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a regressor on the four bands to estimate height codes outside lidar coverage.

    Scenes whose id is divisible by ``hold_out_every`` are held out from training. Writes ``pixels``
    and a ``report`` of the RMSE on the held-out scenes.
    """
    pixels = _read_observations_with_heights(spark, source).withColumn(
        "held_out", col("scene_id") % hold_out_every == 0
    )
    labelled_pixels = pixels.filter(col("height_code") != NODATA)

    with _partition_for_training(
        labelled_pixels.filter("NOT held_out")
    ) as training_data:
        predict = models.train_height_model(training_data)
    report = predict(labelled_pixels.filter("held_out")).selectExpr(
        "count(*) AS n_held_out",
        "sqrt(avg(pow(predicted_code - height_code, 2))) AS rmse",
    )
    return _publish_with_report(
        Store(spark, output), predict(pixels).drop(*BANDS), report
    )


def pixel_clusters(
    spark: SparkSession, source: Source, output: Output = None, *, n_clusters: int = 6
) -> DataFrame:
    """Cluster the valid pixels of all scenes into surface types using k-means.

    Writes ``pixels``, and ``clusters`` with each cluster's size and feature means.
    """
    pixels = _read_observations_with_heights(spark, source)
    with _partition_for_training(pixels) as training_data:
        predictions = models.train_kmeans_model(training_data, n_clusters)(pixels)
    features = models.cluster_features()
    feature_means = [
        avg(column).alias(f"mean_{name}") for name, column in features.items()
    ]
    store = Store(spark, output)
    store.publish(
        pixels=ClusteredTable(
            predictions.select(*SCENE_PIXEL_KEY, "cluster_no"), SCENE_PIXEL_KEY
        ),
        clusters=predictions.groupBy("cluster_no").agg(
            count("*").alias("n_pixels"), *feature_means
        ),
    )
    return store.read("pixels")

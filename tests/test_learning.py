"""Tests that the models outperform naive baselines on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from canopygrid import Store
from canopygrid.plans import learning, vegetation_sql
from canopygrid.plans.common_sql import MOSAIC, OBSERVED, with_heights
from canopygrid.schemas import BANDS
from tests.compare import collect_sorted_rows, run_sql
from tests.tables import header, write_tables

PIXEL_KEY_COLUMNS = ["scene_id", "pix_row", "pix_col"]


def join_ground_truth(result_df, source) -> pd.DataFrame:
    """Join the result to the observed pixels, asserting a one-to-one match."""
    ground_truth = run_sql(
        f"WITH {MOSAIC}, {OBSERVED} {with_heights('observed')}", source
    ).to_pandas()
    predictions = result_df.toArrow().to_pandas()
    joined = ground_truth.merge(
        predictions,
        on=PIXEL_KEY_COLUMNS,
        suffixes=("", "_found"),
        validate="one_to_one",
    )
    assert len(joined) == len(ground_truth) == len(predictions)
    return joined


def write_single_scene(directory, scene_id: int, samples: list[tuple]):
    return write_tables(
        directory,
        scenes=[header(scene_id, 1, 0, 0, len(samples), 1, 4, 16)],
        scene_pixels=[
            (scene_id, 0, column, *bands) for column, bands in enumerate(samples)
        ],
        height_rasters=[header(1, 1, 0, 0, 1, 1)],
        height_pixels=[(1, 0, 0, 80)],
        field_plots=[(scene_id, 1, 0.25, -0.25, " Grass")],
    )


def test_land_cover_beats_majority_class_baseline(spark, sample, tmp_path):
    predictions = join_ground_truth(
        learning.land_cover_map(spark, sample, tmp_path), sample
    )
    plots = (
        run_sql(vegetation_sql.PLOT_SAMPLES, sample).to_pandas().dropna(subset="cover")
    )
    examples = plots.merge(
        predictions[[*PIXEL_KEY_COLUMNS, "predicted_cover"]], on=PIXEL_KEY_COLUMNS
    )
    holdout, train = (
        examples[(examples.plot_id % 5 == 0) == is_holdout]
        for is_holdout in (True, False)
    )

    error_rate = (holdout.cover != holdout.predicted_cover).mean()
    assert len(holdout) >= 100
    assert error_rate <= 0.6 * (holdout.cover != train.cover.mode()[0]).mean()
    assert set(predictions.predicted_cover) <= set(train.cover)
    report = Store(spark, tmp_path).read("report").first()
    assert tuple(report) == pytest.approx((len(holdout), 1 - error_rate))


def test_height_model_beats_mean_baseline(spark, sample, tmp_path):
    pixels = join_ground_truth(
        learning.height_from_bands(spark, sample, tmp_path), sample
    )
    labelled = pixels[pixels.height_code > 0]
    holdout = labelled[labelled.held_out]
    train = labelled[~labelled.held_out]

    def compute_rmse(prediction) -> float:
        return np.sqrt(((holdout.height_code - prediction) ** 2).mean())

    assert (pixels.height_code == pixels.height_code_found).all()
    assert (pixels.held_out == (pixels.scene_id % 5 == 0)).all()
    assert pixels.predicted_code.between(1, 255).all()
    assert compute_rmse(holdout.predicted_code) <= 0.9 * compute_rmse(
        train.height_code.mean()
    )
    report = Store(spark, tmp_path).read("report").first()
    assert tuple(report) == pytest.approx(
        (len(holdout), compute_rmse(holdout.predicted_code))
    )


@pytest.fixture
def nearly_alike(tmp_path):
    """Write a scene with two dense, spectrally similar pixel groups surrounded by outliers."""
    dense_samples = [
        (v, v, 1990, 2000 + n * 6 // 80_000) for n in range(80_000) for v in (257, 319)
    ]
    outliers = [
        (32 + 64 * (n % 11), 32 + 64 * (n // 11), 1990, 2002) for n in range(110)
    ]
    return write_single_scene(tmp_path / "in", 1, dense_samples + outliers)


@pytest.mark.parametrize("tables", ["sample", "nearly_alike"])
def test_clustering_beats_ndvi_quantile_baseline(spark, tables, tmp_path, request):
    source = request.getfixturevalue(tables)
    pixels = join_ground_truth(learning.pixel_clusters(spark, source, tmp_path), source)
    features = pixels[list(BANDS)].clip(upper=2047) / 2047
    features = features.assign(ndvi=pixels.ndvi, height=pixels.height_code / 255)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pixels.cluster_no).mean()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert centroids.index.tolist() == list(range(6))
    assert (nearest_cluster == pixels.cluster_no).mean() >= 0.95
    ndvi_bins = pd.qcut(features.ndvi.rank(method="first"), 6, labels=False)
    assert compute_inertia(pixels.cluster_no) <= compute_inertia(ndvi_bins)
    stored_clusters = np.array(
        collect_sorted_rows(Store(spark, tmp_path).read("clusters"))
    )
    assert stored_clusters[:, 1].tolist() == np.bincount(pixels.cluster_no).tolist()
    assert stored_clusters[:, 2:] == pytest.approx(centroids.to_numpy())


def test_height_model_learns_from_small_band_differences(spark, tmp_path):
    pixel_coords = [(row, column) for row in range(40) for column in range(40)]
    source = write_tables(
        tmp_path,
        scenes=[header(scene_id, 1, 0, 0, 40, 40, 4, 16) for scene_id in (1, 5)],
        scene_pixels=[
            (s, r, c, 260 + c, 300, 300, 910) for s in (1, 5) for r, c in pixel_coords
        ],
        height_rasters=[header(1, 1, 0, 0, 40, 40)],
        height_pixels=[
            (1, row, column, 10 + 5 * column) for row, column in pixel_coords
        ],
    )
    learning.height_from_bands(spark, source, tmp_path / "out")
    report = Store(spark, tmp_path / "out").read("report").first()
    assert report.rmse < 0.1 * np.std(range(0, 200, 5))


def test_rare_pixel_values_form_separate_clusters(spark, tmp_path):
    samples = [(9, 9, 9, 9)] * 2000 + [(b1, 9, 9, 9) for b1 in (10, 11, 300, 65535)]
    clusters_df = learning.pixel_clusters(
        spark, write_single_scene(tmp_path, 1, samples)
    )
    assert collect_sorted_rows(clusters_df.select("cluster_no").distinct()) == [
        (i,) for i in range(6)
    ]


@pytest.mark.parametrize(
    ("scene", "cover", "code"), [(1, "grass", 80), (5, None, None)]
)
def test_models_predict_single_training_label_or_null_if_untrained(
    spark, tmp_path, scene, cover, code
):
    source = write_single_scene(tmp_path, scene, [(1, 2, 3, 4), (50, 60, 70, 80)])
    assert (
        collect_sorted_rows(learning.land_cover_map(spark, source), "predicted_cover")
        == [(cover,)] * 2
    )
    assert (
        collect_sorted_rows(learning.height_from_bands(spark, source), "predicted_code")
        == [(code,)] * 2
    )


def test_empty_input_returns_no_clusters(spark, empty):
    assert learning.pixel_clusters(spark, empty).isEmpty()

"""Pixel classification, regression and clustering models, trained with Spark ML."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, get, least, lit

from canopygrid.functions.bands import SENSOR_MAX, ndvi
from canopygrid.functions.heights import MAX_HEIGHT_CODE
from canopygrid.functions.numeric import clamp
from canopygrid.schemas import BANDS

SEED = 7

# Spark 4.1 can't always serialise a two-class forest for its tasks, so declare unused classes.
_MIN_CLASSES = 3

# A trained model: a function that adds a prediction column to a DataFrame of pixels.
Model = Callable[[DataFrame], DataFrame]


def spectral_features() -> dict[str, Column]:
    """Return the four bands, normalised by the sensor's range, and NDVI."""
    return {band: col(band) / SENSOR_MAX for band in BANDS} | {"ndvi": ndvi()}


def pixel_features() -> dict[str, Column]:
    """Return the spectral features and the height code scaled to [0, 1]."""
    return spectral_features() | {"height": col("height_code") / MAX_HEIGHT_CODE}


def cluster_features() -> dict[str, Column]:
    """Return the pixel features with bands capped so stuck samples don't dominate distances."""
    features = pixel_features()
    return features | {band: least(features[band], lit(1.0)) for band in BANDS}


def train_cover_model(training_df: DataFrame) -> Model:
    """Train a random forest on ``cover`` and return a model that adds ``predicted_cover``.

    Random forests are robust to the label noise in field data. Predictions are null if the
    training set is empty.
    """
    if training_df.isEmpty():
        return lambda df: df.withColumn("predicted_cover", lit(None).cast("string"))
    features = pixel_features().values()
    indexer = StringIndexer(inputCol="cover", outputCol="label").fit(training_df)
    metadata = {
        "ml_attr": {
            "type": "nominal",
            "num_vals": max(len(indexer.labels), _MIN_CLASSES),
        }
    }
    labelled = indexer.transform(training_df).withMetadata("label", metadata)
    forest = RandomForestClassifier(
        numTrees=15, maxDepth=6, seed=SEED, probabilityCol="", rawPredictionCol=""
    ).fit(_with_feature_vector(labelled, features))
    cover = get(lit(indexer.labels), col("prediction").cast("int")).alias(
        "predicted_cover"
    )
    return lambda df: forest.transform(_with_feature_vector(df, features)).select(
        *df.columns, cover
    )


def train_height_model(training_df: DataFrame) -> Model:
    """Train a model that adds ``predicted_code``, a spectral estimate of ``height_code``.

    Fits a regression tree on the full training set. Predictions are null if that set is empty.
    """
    if training_df.isEmpty():
        return lambda df: df.withColumn("predicted_code", lit(None).cast("double"))
    features = spectral_features().values()
    tree = DecisionTreeRegressor(
        labelCol="height_code", maxDepth=7, maxBins=64, minInstancesPerNode=5, seed=SEED
    ).fit(_with_feature_vector(training_df, features))
    code = clamp(col("prediction"), 1.0, float(MAX_HEIGHT_CODE)).alias("predicted_code")
    return lambda df: tree.transform(_with_feature_vector(df, features)).select(
        *df.columns, code
    )


def train_kmeans_model(pixels: DataFrame, n_clusters: int) -> Model:
    """Fit k-means on all pixels and return a model that adds ``cluster_no``."""
    if pixels.isEmpty():
        return lambda df: df.withColumn("cluster_no", lit(None).cast("int"))
    features = cluster_features().values()
    # Initialisation can miss clusters that lie close together; if so, retry with more steps.
    for init_steps in (2, 10 * n_clusters):
        k_means = KMeans(k=n_clusters, initSteps=init_steps, maxIter=40, seed=SEED)
        centres = k_means.fit(_with_feature_vector(pixels, features)).clusterCenters()
        if len(centres) == n_clusters:
            break
    distances = array(
        *(_squared_distance(features, centre.tolist()) for centre in centres)
    )
    nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
    return lambda df: df.withColumn("cluster_no", nearest)


def _with_feature_vector(df: DataFrame, features: Iterable[Column]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*features)))


def _squared_distance(features: Iterable[Column], centre: list[float]) -> Column:
    offsets = (feature - value for feature, value in zip(features, centre))
    return sum(offset * offset for offset in offsets)

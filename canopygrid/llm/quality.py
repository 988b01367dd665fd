"""A text classifier on averaged subword embeddings, used to score quality.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words and their
character n-grams are hashed into an embedding table. A document is represented by the mean of its
feature embeddings, and a linear layer with softmax produces the class probabilities.

Stochastic gradient descent runs in parallel on shards of the labelled documents, and the models are
averaged after each round (McDonald et al., 2010). No text is collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod

from canopygrid.llm.documents import stored, text_or_empty
from canopygrid.llm.labels import sample_labelled_texts
from canopygrid.llm.texts import (
    sizes_to_bounds,
    flatten_bytes,
    ngram_hashes,
    concat_ranges,
    run_bounds,
    split_words,
    text_slices,
)
from canopygrid.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

# Shape of the embedding table, which gives a model size of 8 MB.
N_BUCKETS, DIMENSIONS = 1 << 18, 8
N_CLASSES = 2
NGRAM_SIZES = (2, 3, 4)

_MAX_SHARDS, _MIN_SHARD_ROWS = 8, 1000

# Models are averaged on the executors in this many chunks, so the driver only collects the mean.
_MODEL_CHUNKS = 64

# Minimum SGD steps per shard and round. Each shard runs enough full epochs to reach it.
_MIN_STEPS = 4000

# Subword expansion inflates the intermediate arrays, so use smaller slices than the default.
_SLICE_BYTES = 1 << 20


class Classifier(NamedTuple):
    """Model parameters: one embedding per hash bucket, and output layer weights and biases."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


class _Subwords(NamedTuple):
    """Hashed subword features for a batch of texts.

    ``ids`` holds the texts' word ids, and word id w maps to ``buckets[bounds[w]:bounds[w + 1]]``.
    """

    buckets: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    text_bounds: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    max_labelled: int = 20_000,
    rounds: int = 4,
    learning_rate: float = 1.0,
) -> Classifier:
    """Train a binary classifier (labels 0 and 1) on at most ``max_labelled`` whole documents.

    See ``sample_labelled_texts`` for how they are selected. The result depends only on the input
    rows, not on their order or the cluster. With no labels, the model scores every text 0.5.
    """
    examples = stored(sample_labelled_texts(docs, labels, label_col, max_labelled))
    n_shards = int(np.clip(examples.count() // _MIN_SHARD_ROWS, 1, _MAX_SHARDS))
    shards = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
    rng = np.random.default_rng(0)
    model = Classifier(
        np.zeros((N_BUCKETS, DIMENSIONS), np.float32),
        rng.standard_normal((DIMENSIONS, N_CLASSES), np.float32),
        np.zeros(N_CLASSES, np.float32),
    )
    for lr_range in itertools.pairwise(np.linspace(learning_rate, 0, rounds + 1)):
        model = _train_round(shards, model, lr_range, seed=int(rng.integers(1 << 32)))
    return model


def quality(spark: SparkSession, model: Classifier) -> Column:
    """Return the predicted probability of label 1 for the ``text`` column.

    Null and blank texts are scored from the biases alone. Each row is scored independently, and
    its other columns are ignored.
    """
    # The output layer is linear, so apply it once to the embedding table instead of per document.
    bucket_logits = (model.vectors * (model.weights[:, 1] - model.weights[:, 0])).sum(
        axis=1
    )
    logits_bc = spark.sparkContext.broadcast(bucket_logits)
    bias = float(model.biases[1] - model.biases[0])

    def score(texts: pa.Array) -> pa.Array:
        logits = np.zeros(len(texts))
        for rows in text_slices(texts, _SLICE_BYTES):
            buckets, bounds, ids, text_bounds = _extract_subwords(texts[rows])
            totals = _segment_sums(
                _segment_sums(logits_bc.value[buckets], bounds)[ids], text_bounds
            )
            logits[rows] = totals / np.maximum(
                _segment_sums(np.diff(bounds)[ids], text_bounds), 1
            )
        return pa.array(0.5 + 0.5 * np.tanh((logits + bias) / 2))

    return arrow_udf(score, "double")(text_or_empty())


def _train_round(
    examples: DataFrame, model: Classifier, lr_range: tuple[float, float], seed: int
) -> Classifier:
    model_bc = examples.sparkSession.sparkContext.broadcast(tuple(model))
    shards = spread(examples, "shard").groupBy("shard")
    schema = "chunk long, values binary"
    shard_models = shards.applyInArrow(
        lambda shard: _train_shard(model_bc, lr_range, seed, shard), schema
    )
    chunks = (
        shard_models.groupBy("chunk")
        .applyInArrow(_average_model_chunk, schema)
        .toArrow()
        .sort_by("chunk")
    )
    model_bc.destroy()
    if not len(chunks):
        return model
    values = flatten_bytes(chunks["values"].combine_chunks())[0].view(np.float32)
    params = np.split(values, sizes_to_bounds([param.size for param in model])[1:-1])
    return Classifier(
        *(param.reshape(old_param.shape) for param, old_param in zip(params, model))
    )


def _extract_subwords(texts: pa.Array) -> _Subwords:
    words = split_words(texts)
    # Mean pooling can't capture repetition, so map consecutive repeats of a word to a special token.
    vocabulary = np.append(words.vocabulary, np.array([b"\t\t\t\t"], object))
    is_repeat = np.append(False, words.ids[1:] == words.ids[:-1])[: len(words.ids)]
    is_repeat[words.bounds[words.bounds < len(words.ids)]] = False
    ids = np.where(is_repeat, len(vocabulary) - 1, words.ids)

    # Spaces act as word boundary markers in the character n-grams.
    joined_words = (b" " + b" ".join(vocabulary) + b" ").decode(errors="replace")
    codepoints = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    spaces = np.flatnonzero(codepoints == ord(" "))
    ngram_counts = [np.maximum(np.diff(spaces) + 2 - size, 0) for size in NGRAM_SIZES]
    bounds = sizes_to_bounds(1 + sum(ngram_counts))
    hashes = np.empty(bounds[-1], np.uint64)
    hashes[bounds[:-1]] = words._replace(vocabulary=vocabulary).vocabulary_hashes()
    offsets = bounds[:-1] + 1
    for size, count in zip(NGRAM_SIZES, ngram_counts):
        hashes[concat_ranges(offsets, count)] = ngram_hashes(codepoints, size)[
            concat_ranges(spaces[:-1], count)
        ]
        offsets += count
    buckets = (hashes & np.uint64(N_BUCKETS - 1)).astype(np.int32)
    return _Subwords(buckets, bounds, ids, words.bounds)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for rows in text_slices(texts, _SLICE_BYTES):
        buckets, bounds, ids, text_bounds = _extract_subwords(texts[rows])
        sizes = np.diff(bounds)
        for word_ids in np.split(ids, text_bounds[1:-1]):
            doc_buckets = np.sort(
                buckets[concat_ranges(bounds[word_ids], sizes[word_ids])]
            )
            runs = run_bounds(doc_buckets)
            yield doc_buckets[runs[:-1]], (
                np.diff(runs) / max(len(doc_buckets), 1)
            ).astype(np.float32)


def _train_shard(
    model_bc: Broadcast, lr_range: tuple[float, float], seed: int, shard: pa.Table
) -> pa.Table:
    """Run one round of per-document SGD on a shard, with linear learning rate decay."""
    vectors, weights, biases = (param.copy() for param in model_bc.value)
    shard = shard.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    features = list(_extract_features(shard["text"].combine_chunks()))
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng(seed)
    n_epochs = -(-_MIN_STEPS // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    for row, lr in zip(order, np.linspace(*lr_range, len(order), dtype=np.float32)):
        buckets, frequencies = features[row]
        feature_vectors = vectors.take(buckets, axis=0)
        hidden = np.einsum("f,fd->d", frequencies, feature_vectors)
        logits = hidden @ weights + biases
        exp_logits = np.exp(logits - logits.max())
        errors = exp_logits / exp_logits.sum()
        errors[labels[row]] -= 1
        vectors[buckets] = feature_vectors - np.outer(
            frequencies, lr * (weights @ errors)
        )
        weights -= lr * np.outer(hidden, errors)
        # Scale down the bias update: unlike embeddings, biases contribute at full weight every step.
        biases -= lr * errors / 100
    chunks = np.array_split(
        np.concatenate([vectors, weights, biases], axis=None), _MODEL_CHUNKS
    )
    return pa.table(
        {"chunk": range(_MODEL_CHUNKS), "values": [chunk.tobytes() for chunk in chunks]}
    )


def _average_model_chunk(versions: pa.Table) -> pa.Table:
    """Average one model chunk across all shards, summing in a deterministic order."""
    total = sum(
        np.frombuffer(buffer, np.float32)
        for buffer in sorted(versions["values"].to_pylist())
    )
    return pa.table(
        {"chunk": versions["chunk"][:1], "values": [(total / len(versions)).tobytes()]}
    )


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment defined by ``bounds``. Segments may be empty."""
    segment_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.bincount(segment_ids, values, len(bounds) - 1)

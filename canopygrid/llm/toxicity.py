"""Toxicity scoring with a weighted lexicon, either handwritten or learnt from labels.

Texts are normalised, and an Aho-Corasick automaton matches all terms and exception phrases in a
single pass. Matches inside an exception are ignored. The remaining weights are summed and divided by
the text length, so a single insult scores lower in a book than in a comment.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    sequence,
    split,
    substring,
    trim,
)

from canopygrid.llm.documents import (
    passing_shuffles,
    small_batches,
    stored,
    text_or_empty,
)
from canopygrid.llm.folding import SUFFIX_WILDCARD, normalise_text, spelling_variants
from canopygrid.llm.labels import sample_labelled_texts
from canopygrid.llm.texts import Batches, as_bytes, slice_batches, text_slices
from canopygrid.scratch import passing_scratch
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Common phrases in which an otherwise offensive word is harmless.
HARMLESS_PHRASES = (
    "blue tit",
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
)

# Match rates are per this many words. It is also added to each word count to smooth short texts.
_RATE_WORD_COUNT = 100

# Minimum number of toxic texts containing a candidate term, and its minimum lift over clean texts.
_MIN_TOXIC_TEXTS, _MIN_LIFT = 3, 4

# A prefix is a candidate stem if its length is in range and enough distinct letters follow it in
# toxic texts. This prevents "worthless" alone from making "worth" a stem.
_SHORTEST_STEM = 3
_LONGEST_STEM = 12
_MIN_BRANCHES = 3

# L1 and L2 regularisation strengths, number of gradient descent steps, and learning rate.
_L1, _L2, _STEPS, _PACE = 0.05, 0.005, 400, 0.2


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A text's score is the sigmoid of ``bias`` plus weighted matches per 100 words.

    Terms and exceptions match whole words or phrases, including spelling variants. A trailing ``*``
    marks a stem, whose last word is a prefix: ``idiot*`` also matches "idiots" and "idiotic".
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = HARMLESS_PHRASES


def toxicity(lexicon: Lexicon) -> Column:
    """Score the ``text`` column from 0 to 1. Null and empty texts are scored on the bias alone.

    Rows are scored independently, and other columns are ignored.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
        weights = [*lexicon.weights.values()]
        for texts in batches:
            weighted_sums = [
                sum(
                    weights[term_id] * rate
                    for term_id, rate in matcher.rates(text).items()
                )
                for rows in text_slices(texts)
                for text in _iter_normalised_texts(texts[rows])
            ]
            yield pa.array(_sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return arrow_udf(score, "double")(text_or_empty())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    column: str = "toxic",
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_labelled: int = 100_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Learn a lexicon from at most ``max_labelled`` documents; see ``sample_labelled_texts``.

    The ``max_terms`` words and stems most associated with toxic texts are weighted by non-negative
    logistic regression, which drops words that merely co-occur with toxic terms. Stems generalise
    to word forms missing from the training data. The lexicon is empty if there are no labels or
    only one class.
    """
    spark = docs.sparkSession
    normalised_text = arrow_udf(_normalise_batch, "string")("text").alias("text")
    with passing_scratch(spark), passing_shuffles(spark), small_batches(spark):
        labelled = sample_labelled_texts(docs, labels, column, max_labelled)
        examples = stored(labelled.select("text_hash", "label", normalised_text))
        terms = _select_candidate_terms(examples, max_terms)
        find_terms = functools.partial(_find_terms, terms, exceptions)
        features = examples.mapInArrow(
            find_terms, "text_hash long, label int, terms map<int, double>"
        )
        weights, bias = _fit_logistic_regression(
            features.dropDuplicates(["text_hash", "label"]).toArrow(), len(terms)
        )
    return Lexicon(
        {t: w for t, w in zip(terms, weights.tolist()) if w > 0}, bias, exceptions
    )


class TermMatcher:
    """Matches terms in normalised texts. Each term's id is its index in ``terms``."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            for variant in spelling_variants(phrase):
                self._automaton.add_word(variant, (term_id, len(variant)))
        self._automaton.make_automaton()

    def rates(self, normalised_text: str) -> dict[int, float]:
        """Return matches per 100 words by term id, ignoring matches inside exception phrases."""
        if not len(self._automaton):
            return {}
        matches = [
            (end - length, end, term_id)
            for end, (term_id, length) in self._automaton.iter(normalised_text)
        ]
        counts, exception_end = Counter(), -1
        for _, end, term_id in sorted(
            matches, key=lambda match: (match[0], match[2] is not None)
        ):
            if term_id is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_id] += 1
        n_words = normalised_text.count(" ") - 1
        return {
            term_id: n * _RATE_WORD_COUNT / (n_words + _RATE_WORD_COUNT)
            for term_id, n in counts.items()
        }


def _iter_normalised_texts(texts: pa.Array) -> Iterator[str]:
    return (normalise_text(text.decode(errors="replace")) for text in as_bytes(texts))


def _normalise_batch(texts: pa.Array) -> pa.Array:
    normalised = (
        text
        for rows in text_slices(texts)
        for text in _iter_normalised_texts(texts[rows])
    )
    return pa.array(normalised, pa.string())


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return up to ``max_terms`` words and stems most associated with toxic texts.

    The limit must be high, as duplicate and near-duplicate toxic texts inflate many words' lift.
    """
    label_counts = Counter(dict(examples.groupBy("label").count().collect()))
    words = explode(array_distinct(split(trim("text"), " "))).alias("word")
    word_counts = stored(
        examples.select("label", words)
        .filter("word != ''")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    has_min_lift = (
        toxic * label_counts[0] >= _MIN_LIFT * (clean + 0.5) * label_counts[1]
    )
    candidates = word_counts.union(_aggregate_stems(word_counts)).filter(
        has_min_lift & (toxic >= _MIN_TOXIC_TEXTS)
    )
    ranked = candidates.orderBy(
        clean * label_counts[1] - toxic * label_counts[0], "word"
    )
    return [row.word for row in ranked.limit(max_terms).collect()]


def _aggregate_stems(word_counts: DataFrame) -> DataFrame:
    """Sum word counts by stem, keeping stems with enough distinct next letters in toxic texts."""
    stem_lengths = explode(sequence(lit(_SHORTEST_STEM), lit(_LONGEST_STEM)))
    stem = concat(left("word", "size"), lit(SUFFIX_WILDCARD)).alias("word")
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return (
        word_counts.withColumn("size", stem_lengths)
        .filter(col("size") <= F.length("word"))
        .groupBy(stem, substring("word", col("size") + 1, 1).alias("next_letter"))
        .agg(*sums)
        .groupBy("word")
        .agg(*sums, count_if(col("toxic") > 0).alias("n_branches"))
        .filter(col("n_branches") >= _MIN_BRANCHES)
        .drop("n_branches")
    )


def _find_terms(
    terms: list[str], exceptions: Sequence[str], batches: Batches
) -> Batches:
    matcher = TermMatcher(terms, exceptions)
    for batch in slice_batches(batches):
        rates = map(matcher.rates, batch["text"].to_pylist())
        term_rates = pa.array(rates, pa.map_(pa.int32(), pa.float64()))
        yield batch.drop_columns("text").append_column("terms", term_rates)


def _fit_logistic_regression(
    features: pa.Table, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit a regularised logistic regression by projected gradient descent with Adam step sizes."""
    features = features.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    labels = features["label"].to_numpy()
    term_rates = features["terms"].combine_chunks()
    row_indices = np.repeat(
        np.arange(len(labels)), np.diff(term_rates.offsets.to_numpy())
    )
    term_ids = term_rates.keys.to_numpy()
    rates = term_rates.items.to_numpy()
    # The last parameter is the bias. One clean pseudo-example keeps it low when labels are missing.
    params, moment1, moment2 = np.zeros((3, n_terms + 1))
    for step in range(_STEPS):
        weights, bias = params[:-1], params[-1]
        errors = (
            _sigmoid(
                bias + np.bincount(row_indices, weights[term_ids] * rates, len(labels))
            )
            - labels
        )
        gradient = (
            np.bincount(term_ids, errors[row_indices] * rates, n_terms)
            + _L1
            + _L2 * weights
        )
        gradient = np.append(gradient, errors.sum() + _sigmoid(bias) + _L2 * bias)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        params -= _PACE * (1 - step / _STEPS) * moment1 / (np.sqrt(moment2) + 1e-9)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

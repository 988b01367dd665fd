"""Tests for substring deduplication, checked against brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from canopygrid.llm import substrings
from canopygrid.llm.documents import select_texts
from canopygrid.llm.substrings import remove_repeated_passages
from canopygrid.llm.texts import split_words
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)


def assert_matches_brute_force(spark, rows, window, **options):
    doc_words = [
        (doc_id, words_of(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for _, w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = []
    for (doc_id, words), ngrams in zip(doc_words, doc_ngrams):
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), kept_words))
    result = remove_repeated_passages(documents(spark, rows), window=window, **options)
    actual = collect_sorted_rows(result, "doc_id", "n_words", "n_removed", "text")
    assert sorted((*row[:3], words_of(row[3])) for row in actual) == sorted(expected)


@pytest.mark.parametrize("bucket_size", [2048, 3])
def test_matches_brute_force_on_repeated_passages_and_edge_cases(
    scattered_spark, bucket_size
):
    passage = generate_text("passage", 60)
    below_window = generate_text("almost", 34)
    exact_window = generate_text("just", 35)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {passage} {generate_text(-n, 70 - n)}"
            for n in range(1, 70)
        ),
        *(f"a{n} {below_window} b{n} {exact_window} c{n}" for n in range(2)),
        *(replace_random_words(generate_text("base", 300), 3, n) for n in range(10)),
        *(generate_text(("clean", n), 150) for n in range(80)),
        *[generate_text("copy", 50)] * 30,
        passage.replace(" ", "\n\t "),
        passage.upper(),
        f"{generate_text('twice', 40)} between {generate_text('twice', 40)}",
        *("again " * 200, "once " * 35, "tick tock " * 19),
        f"{generate_text('long', 60_000)} {passage}",
    ]
    rows = [
        *enumerate(texts),
        *[(-1, generate_text("row", 40))] * 2,
        (-1, generate_text("other", 40)),
    ]
    assert_matches_brute_force(
        scattered_spark, [*rows, (None, exact_window)], 35, bucket_size=bucket_size
    )


@pytest.mark.parametrize("window, minimiser", [(1, 4), (9, 1), (12, 3)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, minimiser):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(40)]
    assert_matches_brute_force(
        spark, [*enumerate(texts)], window, minimiser=minimiser, bucket_size=40
    )


def test_reports_spans_and_preserves_whitespace_and_extra_columns(spark):
    docs = documents(spark, [(1, "Hello,\n\nx y z  and\tmore"), (2, "x y z")])
    assert collect_sorted_rows(
        remove_repeated_passages(docs, window=3), "text", "removed", "spans"
    ) == [
        ("", [(0, 3)], "extra"),
        ("Hello,\n\nand\tmore", [(1, 4)], "extra"),
    ]


def test_common_phrase_does_not_cause_bucket_skew(spark):
    texts = [
        f"{generate_text(n, 40)} {generate_text('phrase', 30)} {generate_text(-n, 40)}"
        for n in range(1, 300)
    ]
    words = split_words(pa.array(texts))
    hot_buckets = substrings._find_hot_buckets(
        select_texts(documents(spark, enumerate(texts))), 35, 4, 20
    )
    skewed, balanced = (
        substrings._super_kmers(words, 35, 4, buckets)
        for buckets in (hot_buckets[:0], hot_buckets)
    )
    assert np.unique(skewed.bucket, return_counts=True)[1].max() > 100
    assert np.unique(balanced.bucket, return_counts=True)[1].max() <= 20


def test_single_letter_corpus_needs_no_substring_table(spark):
    assert_matches_brute_force(spark, [(n, "a" * 600) for n in range(200)], 35)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0

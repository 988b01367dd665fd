"""Tests for toxicity and quality scoring. The toxic and low-quality examples are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from canopygrid.llm import queries
from canopygrid.llm.folding import normalise_text
from canopygrid.llm.labels import held_out, sample_labelled_texts
from canopygrid.llm.quality import quality, train_classifier
from canopygrid.llm.toxicity import Lexicon, learn_lexicon, toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table


def score_texts(spark, texts, score_col) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", score_col)
    return [score for _, score in collect_sorted_rows(scored_df)]


def labels(spark, rows):
    labels_df = table(spark, rows, doc_id="int64", toxic="int32")
    return labels_df.withColumn("quality", col("toxic"))


@pytest.mark.parametrize(
    "text, folded",
    [
        ("You IDIOT!!!", " you idiot "),
        ("1d10t $tup!d @ss", " idiot stupid ass "),
        (
            "\u0456d\u0456\u043et \uff53\uff43\uff55\uff4d mo\u200bron",
            " idiot scum moron ",
        ),
        ("idiot$$$ in 1984—“école”", " idiot in 1984 école "),
        ("", " "),
    ],
)
def test_normalise_text(text, folded):
    assert normalise_text(text) == folded


def test_toxicity_matches_hand_computed_scores(spark):
    lexicon = Lexicon(
        {"trash": 6, "loser": 5, "shut up": 2}, bias=-3, exceptions=["Trash can"]
    )
    weights_and_lengths = {
        "you are trash": (6, 3),
        "TR4SH, trash. 1oser": (17, 3),
        "the trash\ncan is trash": (6, 5),
        "trash cans, shut -- up": (8, 4),
        "closer trashed": (0, 2),
        f"{generate_text(0, 100_000)} loser": (5, 100_001),
        "": (0, 0),
        None: (0, 0),
    }
    logits = [
        -3 + weight * 100 / (n + 100) for weight, n in weights_and_lengths.values()
    ]
    expected = [1 / (1 + math.exp(-logit)) for logit in logits]
    assert score_texts(spark, weights_and_lengths, toxicity(lexicon)) == pytest.approx(
        expected
    )


def test_lexicon_learns_toxic_terms_but_not_cooccurring_words(spark):
    toxic_terms = ["grubnik", "snarfle", "plonk"]
    neutral_words = "lantern orchard pebble"
    toxic = [
        f"{generate_text(n, 60)} {toxic_terms[n % 3]} {toxic_terms[n % 2]}"
        for n in range(40)
    ]
    duplicates = [
        f"{neutral_words} {generate_text('copy', 100)} grubnik plonk snarfle"
    ] * 50
    clean = [*(generate_text(-n, 60) for n in range(1, 300)), *EDGE_CASE_TEXTS]
    label_rows = [*enumerate([1] * 90 + [0] * len(clean)), (None, 1), (100, None)]
    docs_df = documents(
        spark, [*enumerate([*toxic, *duplicates, *clean]), (None, "no id")]
    )
    score_col = toxicity(learn_lexicon(docs_df, labels(spark, label_rows)))
    texts = [
        f"{generate_text('new', 50)} {suffix}"
        for suffix in ("GRUBN1K p1onk", neutral_words, "")
    ]
    assert [score >= 0.5 for score in score_texts(spark, texts, score_col)] == [
        True,
        False,
        False,
    ]


def test_stem_matches_words_by_prefix(spark):
    lexicon = Lexicon({"idiot*": 9, "*": 9}, exceptions=["idiot proof*"])
    expected = {
        "idiot": True,
        "so 1D1OTIC": True,
        "antiidiot": False,
        "idiot-proofing": False,
    }
    scores = score_texts(spark, expected, toxicity(lexicon))
    assert [score >= 0.5 for score in scores] == list(expected.values())


def test_lexicon_learns_stems_only_for_terms_with_multiple_suffixes(spark):
    suffixes = [vowel + consonant for vowel in "aeou" for consonant in "bdfgk"]
    toxic = [f"{generate_text(suffix, 40)} grubnik{suffix}" for suffix in suffixes]
    toxic += [f"{generate_text(n, 40)} worthless" for n in range(20)]
    clean = [generate_text(-n, 40) for n in range(1, 300)]
    labels_df = labels(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    lexicon = learn_lexicon(documents(spark, enumerate([*toxic, *clean])), labels_df)
    expected = {"grubnikish": True, "worthless": True, "grubby": False, "worthy": False}
    scores = score_texts(
        spark,
        [f"{generate_text('new', 30)} {word}" for word in expected],
        toxicity(lexicon),
    )
    assert [score >= 0.5 for score in scores] == list(expected.values())


def test_quality_classifier_generalises_to_unseen_words_and_ignores_row_order(spark):
    def make_variants(text: str) -> list[str]:
        return [text, text.replace(" ", "### "), text.upper(), text[:5] * 40]

    rows = [
        *enumerate(
            text for n in range(60) for text in make_variants(generate_text(n, 40))
        )
    ]
    rows += [(1000 + 4 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + rows[:3]
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows])
    model, reversed_model = (
        train_classifier(documents(spark, r), labels_df) for r in (rows, rows[::-1])
    )
    assert all(map(np.array_equal, model, reversed_model))

    unseen_text = " ".join(f"{word}ka" for word in generate_text("unseen", 40).split())
    long_text = (
        f"{generate_text('start', 2000)} {generate_text('rest', 100_000).upper()}"
    )
    scores = score_texts(
        spark,
        [*make_variants(f"zuzu {unseen_text}"), long_text, *EDGE_CASE_TEXTS],
        quality(spark, model),
    )
    assert [score >= 0.5 for score in scores[:5]] == [True, False, False, False, False]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[5] == scores[6] == scores[7]
    )


def test_handles_empty_labels_and_documents(spark):
    empty_docs_df = documents(spark, [])
    empty_labels_df = labels(spark, [])
    toxicity_col = toxicity(learn_lexicon(empty_docs_df, empty_labels_df))
    quality_col = quality(spark, train_classifier(empty_docs_df, empty_labels_df))
    assert empty_docs_df.select(toxicity_col, quality_col).collect() == []
    (row,) = (
        documents(spark, [(None, "text")])
        .select(toxicity_col < 0.5, quality_col, held_out())
        .collect()
    )
    assert tuple(row) == (True, 0.5, False)


def test_sample_size_is_bounded_and_conflicting_labels_resolve_to_positive(spark):
    docs_df = documents(spark, [(n, "text") for n in range(500)])
    labels_df = labels(spark, [(n, label) for n in range(500) for label in (0, 1, 7)])
    sampled_rows = collect_sorted_rows(
        sample_labelled_texts(docs_df, labels_df, "toxic", 100), "label"
    )
    assert 70 <= len(sampled_rows) <= 100 and set(sampled_rows) == {(1,)}


@pytest.mark.parametrize(
    "query, column, threshold",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_labels_are_predicted_but_excluded_from_training(
    spark, sample, tmp_path, query, column, threshold
):
    labels_df = queries.read(spark, sample, "labels")
    scored_df = query(spark, sample)
    rows = scored_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for label, min_recall in [(0, 0.9), (1, 0.6)]:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row[column] == label
        ]
        assert np.mean(is_correct) >= min_recall

    (tmp_path / "documents.parquet").symlink_to(sample / "documents.parquet")
    flipped_label = when(held_out(), 1 - col(column)).otherwise(col(column))
    labels_df.withColumn(column, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(query(spark, tmp_path)) == collect_sorted_rows(scored_df)

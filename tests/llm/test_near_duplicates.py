"""Tests for near-duplicate detection, checked against all-pairs Jaccard similarity."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canopygrid.llm import near_duplicates
from canopygrid.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from canopygrid.llm.queries import near_duplicate_documents
from canopygrid.llm.signatures import MinHash
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    components,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(rows, threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in rows}
    edges = []
    for (i, a), (j, b) in itertools.combinations(shingle_sets.items(), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            n_shared = len(a & b)
            edges += [(i, j)] * (
                100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared)
            )
    roots = components(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_minhash_similarity_corrects_for_random_collisions(bits):
    texts = [
        *(replace_random_words(generate_text(0, 1000), n, n) for n in (0, 10, 40, 100)),
        generate_text(1, 1000),
    ]
    minhash = MinHash(bands=512, rows=8, bits=bits)
    batch = pa.record_batch({"doc_id": range(5), "text_hash": range(5), "text": texts})
    signatures = minhash.unpack(next(minhash.sketch([batch]))["signature"])
    base_shingles = shingles(texts[0])
    exact_jaccard = [
        len(base_shingles & other) / len(base_shingles | other)
        for other in map(shingles, texts)
    ]
    assert minhash.similarity(signatures[:1], signatures) == pytest.approx(
        exact_jaccard, abs=0.05
    )


@pytest.mark.parametrize(
    "session, panel_size", [("spark", 512), ("scattered_spark", 6)]
)
def test_matches_brute_force_on_clusters_chains_and_edge_cases(
    request, session, panel_size
):
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("tie", 24).split()
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("TWO\twords", "ÉA", "éA"),
        *(
            replace_random_words(generate_text("crowd", 150), 1 + n % 3, n)
            for n in range(90)
        ),
        *(" ".join(chain_words[start : start + 120]) for start in range(270, 0, -8)),
        *(f"{generate_text('passage', 80)} {generate_text(n, 12)}" for n in range(40)),
        *[generate_text("copy", 30)] * 40,
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:21]),
            " ".join(boundary_words[4:]),
        ),
        *(
            long_text,
            replace_random_words(long_text, 100, 0),
            f"{long_text[:100_000]} {generate_text('end', 20_000)}",
        ),
    ]
    rows = [((n * 37) % 1000 - 500, text) for n, text in enumerate(texts)]
    docs = documents(
        request.getfixturevalue(session), [*rows, *rows[:30], (None, long_text)]
    )
    groups = near_duplicate_groups(docs, threshold=0.85, panel_size=panel_size)
    assert collect_sorted_rows(groups, *COLUMNS) == brute_force_near_dedup(rows, 85)


def test_shared_passage_does_not_cause_candidate_explosion(spark, monkeypatch):
    candidate_counts = []
    original_spread = near_duplicates.spread

    def spy_spread(df, key):
        candidate_counts.extend([df.count()] * (key == "meeting"))
        return original_spread(df, key)

    monkeypatch.setattr(near_duplicates, "spread", spy_spread)
    docs = documents(
        spark,
        [
            (n, f"{generate_text('passage', 80)} {generate_text(n, 25)}")
            for n in range(3000)
        ],
    )
    assert near_duplicate_groups(docs, panel_size=20).filter("kept").count() == 3000
    assert candidate_counts[0] < 3000


def test_matches_brute_force_on_sample_documents(spark, sample):
    docs = pq.read_table(sample / "documents.parquet").to_pydict()
    expected = brute_force_near_dedup(zip(docs["doc_id"], docs["text"]), 85)
    assert (
        collect_sorted_rows(near_duplicate_documents(spark, sample), *COLUMNS)
        == expected
    )


def test_keeps_one_row_per_group_and_doc_id(spark):
    text = generate_text(0, 200)
    rows = [(2, text), (2, text), (3, replace_random_words(text, 2, 0))]
    rows += [(4, None), (5, "a"), (5, "b"), (None, "c")]
    docs = documents(spark, rows)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert collect_sorted_rows(deduped_docs, "doc_id", "row") == [
        (2, "extra"),
        (4, "extra"),
        (5, "extra"),
    ]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0

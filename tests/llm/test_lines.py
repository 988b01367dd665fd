"""Tests for line deduplication, checked against a dictionary-based reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from canopygrid.llm.documents import WHITE_SPACE
from canopygrid.llm.lines import drop_repeated_lines, build_keep_bitmaps
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents


def brute_force_line_dedup(rows, min_documents, keep_first):
    doc_lines = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    occurrences_by_key = defaultdict(set)
    for doc_id, lines in doc_lines:
        for position, line in enumerate(lines):
            occurrences_by_key[ascii_lower(line).strip(WHITE_SPACE)].add(
                (doc_id, position, line)
            )
    dropped = set()
    for key, occurrences in occurrences_by_key.items():
        if key and len({occurrence[0] for occurrence in occurrences}) >= min_documents:
            dropped |= occurrences - {min(occurrences)} if keep_first else occurrences
    for doc_id, lines in doc_lines:
        kept_lines = [
            line for n, line in enumerate(lines) if (doc_id, n, line) not in dropped
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize(
    "session, min_documents, keep_first",
    [
        ("spark", 10, False),
        ("spark", 10, True),
        ("scattered_spark", 10, False),
        ("scattered_spark", 2, True),
        ("scattered_spark", 1, True),
    ],
)
def test_matches_brute_force_across_frequencies_and_edge_cases(
    request, session, min_documents, keep_first
):
    rng, texts = random.Random(0), [*EDGE_CASE_TEXTS]
    for n in range(60):
        lines = [f"In {k} documents" for k in range(1, 20) if n < k]
        lines += [
            "Everywhere",
            " everyWHERE\r",
            "",
            " \t",
            "É" if n < 6 else "é",
            f"own {n}",
        ]
        texts.append("\n".join(rng.sample(lines, len(lines))))
    texts.append("only here\n" * 30)
    texts.append("\n".join(f"{n}" if n % 7 else "everywhere" for n in range(1000)))
    rows = [*enumerate(texts), *[(10, texts[10])] * 12]
    rows += [(11, "other\n\ntext"), (None, "In 9 documents")]
    docs = documents(request.getfixturevalue(session), rows)
    result = drop_repeated_lines(
        docs, min_documents=min_documents, keep_first=keep_first
    )
    actual = collect_sorted_rows(result, "doc_id", "n_lines", "n_dropped", "text")
    assert actual == sorted(brute_force_line_dedup(rows, min_documents, keep_first))
    assert set(result.columns) == {*docs.columns, "n_dropped"}


def test_sparse_bitmaps_store_only_words_with_dropped_lines(spark):
    long_text = "\n".join(
        "footer" if n in (1, 64_063) else str(n) for n in range(100_000)
    )
    docs = documents(spark, [(1, long_text), (2, "Footer"), (3, "alone")])
    bitmaps = {
        row.doc_id: row.keep
        for row in build_keep_bitmaps(docs, min_documents=2).collect()
    }
    assert bitmaps == {1: {0: ~2, 1000: 2**63 - 1}, 2: {0: ~1}}
    counts = collect_sorted_rows(
        drop_repeated_lines(docs, min_documents=2), "n_lines", "n_dropped"
    )
    assert counts == [(1, 0), (1, 1), (100_000, 2)]


def test_min_length_counts_characters_not_bytes(spark):
    docs = documents(spark, [(n, "éé\nabc") for n in range(2)])
    result = drop_repeated_lines(docs, min_documents=2, min_length=3)
    assert collect_sorted_rows(result, "text") == [("éé",)] * 2


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0

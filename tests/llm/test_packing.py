"""Tests for document chunking and sequence packing."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from canopygrid.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from canopygrid.llm.packing_plan import plan_layouts, round_up_lengths
from canopygrid.llm.queries import PACKING_VOCABULARY
from canopygrid.llm.tokens import vocabulary_file
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

VOCABULARY = vocabulary_file(PACKING_VOCABULARY)


def count_sequences(histogram: dict[int, int], capacity: int = 1024) -> int:
    layouts = plan_layouts(histogram, capacity, n_groups=128)
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.used <= capacity and layout.copies > 0
        for length, count in layout.runs:
            packed_counts[length] += count * layout.copies
    assert packed_counts == histogram
    return sum(layout.copies for layout in layouts)


def assert_contiguous(placements: list[tuple[int, int, int]], capacity: int) -> None:
    """Assert that sorted (sequence_id, offset, length) rows are contiguous and fit ``capacity``."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))


def test_rounds_up_lengths_within_equal_sized_groups():
    assert round_up_lengths({9: 1, 8: 2, 5: 4, 3: 1}, n_groups=4) == {9: 2, 8: 2, 5: 4}


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**10)))
def test_plan_packs_all_chunks_for_any_histogram(histogram):
    count_sequences(histogram, capacity=60)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert count_sequences({516: 600, 264: 600, 260: 600, 248: 1200}) == 900


def test_plan_is_near_optimal_with_many_distinct_lengths():
    rng = random.Random(1)
    histogram = Counter(int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(50_000))
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / 1024
    )
    assert count_sequences(histogram) <= lower_bound * 1.001


def test_packed_sequences_preserve_document_token_ids(scattered_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 3 * n) for n in range(40)),
        generate_text("long", 20_000),
        " a" * 63,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    chunks = chunk_documents(
        documents(scattered_spark, rows), VOCABULARY, end_id=2, capacity=64
    )
    packed = pack_chunks(chunks, capacity=64)

    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    expected = []
    for doc_id, text in rows[:-1]:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids"
    ) == sorted(expected)
    assert_contiguous(
        collect_sorted_rows(packed, "sequence_id", "offset", "length"), 64
    )

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, offset, token_ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_breaks_ties_deterministically_and_preserves_extra_columns(spark):
    rows = [(n, 3 + n % 2, -1, -1, -1) for n in range(200)]
    schema = dict.fromkeys(["piece", "length", "offset", "rank", "salt"], "int64")
    packed, packed_reversed = (
        pack_chunks(table(spark, r, **schema), capacity=7) for r in (rows, rows[::-1])
    )
    assert packed.columns == [
        "piece",
        "length",
        "rank",
        "salt",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed) == collect_sorted_rows(packed_reversed)
    assert packed.select("sequence_id").distinct().count() == 100


@pytest.mark.parametrize("length", [None, 0, 8])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_chunks(table(spark, [(length,), (1,)], length="int64"), capacity=7)


def test_empty_input(spark):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), VOCABULARY, end_id=2)).count()
        == 0
    )

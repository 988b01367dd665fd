"""Tests for the Simple-8b codec and for reading and writing token files."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from canopygrid.llm.queries import TOKEN_FILE_VOCABULARY
from canopygrid.llm.simple8b import IDS_PER_BLOCK, FIRST_ESCAPED_ID, decode, encode
from canopygrid.llm.token_files import read_token_files, write_token_files
from canopygrid.llm.tokens import vocabulary_file
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

VOCABULARY = vocabulary_file(TOKEN_FILE_VOCABULARY)


def test_encode_matches_hand_computed_values():
    packed = encode(np.array([0, 1, 2, 32766, 40000, 4, 2**32 - 1, 9], np.uint32))
    assert packed.words.tolist() == [
        3 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1,
        2 << 60 | 0 << 40 | 5 << 20 | 40001,
        0 << 60 | 10,
    ]
    assert packed.escapes.tolist() == [2**32 - 1]
    assert packed.offsets.tolist() == [[0, 0], [3, 1]]


def test_round_trip_covers_all_selectors():
    blocks = [np.full(IDS_PER_BLOCK, 2**bits - 2) for bits in range(1, 21)]
    token_ids = np.concatenate([*blocks, np.full(362, FIRST_ESCAPED_ID)]).astype(
        np.uint32
    )
    packed = encode(token_ids)
    assert set((packed.words >> np.uint64(60)).tolist()) == set(range(16))
    assert np.array_equal(decode(packed, 0, len(token_ids)), token_ids)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=5), st.data()
)
def test_arbitrary_token_id_slices_round_trip(runs, data):
    rng = np.random.default_rng(0)
    token_ids = np.concatenate(
        [[], *(rng.integers(2**bits, size=n) for bits, n in runs)]
    )
    start, end = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    packed = encode(token_ids.astype(np.uint32))
    assert np.array_equal(decode(packed, 0, len(token_ids)), token_ids)
    assert np.array_equal(decode(packed, start, end), token_ids[start:end])


def test_token_files_round_trip_in_doc_id_order(scattered_spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 10 * n) for n in range(60)),
        generate_text("long", 50_000),
    ]
    rows = [*((5 * n - 20, text) for n, text in enumerate(texts)), (-5, texts[3])]
    docs = documents(scattered_spark, [(None, "no id"), *rows[::-1]])
    write_token_files(docs, VOCABULARY, tmp_path, end_id=2)
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "ids" / "000000-unfinished.s8b").write_bytes(b"TOKS8B01")

    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    assert collect_sorted_rows(read_token_files(scattered_spark, tmp_path)) == expected
    docs_in_range = read_token_files(scattered_spark, tmp_path, doc_ids=(98, 135))
    assert collect_sorted_rows(docs_in_range) == [
        row for row in expected if 98 <= row[0] <= 135
    ]


def test_escapes_large_token_ids_and_rejects_truncated_files(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "")]), VOCABULARY, tmp_path, end_id=2**32 - 1
    )
    assert collect_sorted_rows(read_token_files(spark, tmp_path)) == [
        (1, 0, 1, b"\xff" * 4)
    ]
    (token_file,) = (tmp_path / "ids").iterdir()
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(PythonException):
        read_token_files(spark, tmp_path).collect()


def test_empty_input(spark):
    output_dir = write_token_files(documents(spark, []), VOCABULARY, end_id=2)
    assert read_token_files(spark, output_dir).count() == 0

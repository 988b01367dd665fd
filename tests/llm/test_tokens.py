"""Tests that ``PartEncoder`` produces the same token IDs as the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import mmap
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from canopygrid.llm import tokens
from canopygrid.llm.queries import PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY
from canopygrid.llm.tokens import PartEncoder, vocabulary_file
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aZs'.,  \n\t1éÞßÿ×\u00a0\u0085\u2003\u0301İ日",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY])
def coders(request) -> tuple[PartEncoder, Tokenizer]:
    tokenizer_json = vocabulary_file(request.param).read_text(encoding="utf-8")
    return PartEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(
    encoder: PartEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_matches_tokenizer_on_sample_and_edge_case_texts(coders, sample):
    texts = pq.read_table(sample / "documents.parquet")["text"][:200].to_pylist()
    assert_same_ids(*coders, [*texts, *(text or "" for text in EDGE_CASE_TEXTS)])


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
def test_matches_tokenizer_on_arbitrary_text(coders, texts):
    assert_same_ids(*coders, texts)


def test_cache_eviction_does_not_change_token_ids(coders, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 1000)
    for seed in range(5):
        assert_same_ids(*coders, [generate_text(seed, 500)])


def test_encode_releases_unused_arrow_memory(coders):
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    texts = pa.array([generate_text(0, 1000)] * 800)
    pa.default_memory_pool().release_unused()
    encoded = coders[0].encode(texts)
    rss_after_encode = get_rss_bytes()
    pa.default_memory_pool().release_unused()
    assert rss_after_encode - get_rss_bytes() < 2 << 20
    assert len(encoded[1]) == len(texts) + 1


def test_falls_back_to_whole_text_encoding_when_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(PACKING_VOCABULARY)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        PartEncoder(tokenizer.to_str()), tokenizer, ["One, two.\nThree", ""]
    )

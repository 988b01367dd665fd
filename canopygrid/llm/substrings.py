"""Exact substring deduplication using super-k-mer partitioning.

A window's *minimiser* is its word n-gram with the smallest hash, so identical windows have the same
minimiser. Consecutive windows usually share a minimiser and are shuffled to its bucket as a single
compressed string, a *super-k-mer*. Each bucket sorts its windows by content, so counts are exact:
hashes are only used for partitioning. See Deorowicz et al., "KMC 2" (2015).

Boilerplate causes two kinds of bucket skew. For duplicates of one super-k-mer, each task sends only
the first two copies to the bucket. When many distinct super-k-mers share a minimiser, their windows
are partitioned individually by the hash of the whole window.
"""

from __future__ import annotations

import functools
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    sort_array,
    struct,
    substring,
)

from canopygrid.llm.documents import WHITE_SPACE, apply_revisions, stored, select_texts
from canopygrid.llm.texts import (
    Batches,
    TokenisedTexts,
    as_bytes,
    sizes_to_bounds,
    ngram_hashes,
    mix64,
    hash_multipliers,
    run_bounds,
    slice_batches,
    split_words,
    rebatch_by_key,
)
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of hot buckets to split, which caps the broadcast list at 32 MB.
_MAX_HOT_BUCKETS = 4_000_000

# Number of super-k-mers each task caches for map-side duplicate detection.
_CACHE_SIZE = 50_000

# Super-k-mers are too short to compress well individually, so they share a zstd dictionary. Its
# size, training sample count and sample length do not affect the result.
_TABLE_BYTES = 1 << 16
_TABLE_SNIPPETS = 4000
_SNIPPET_CHARS = 600

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))

_SPAN_SCHEMA = "doc_id long, text_hash long, first long, end long"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<first: long, end: long>>"


class _SuperKmers(NamedTuple):
    """The bucket, text index and offsets into the flattened word array of each super-k-mer."""

    bucket: np.ndarray
    text: np.ndarray
    first: np.ndarray
    end: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 35, minimiser: int = 4, bucket_size: int = 2048
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input and all occurrences are removed, including those within one document.
    Buckets with more than ``bucket_size`` super-k-mers are split; neither ``bucket_size`` nor the
    ``minimiser`` length affects the result.

    Returns the rows with the remaining ``text`` (whitespace preserved), ``n_words`` before removal,
    ``n_removed``, and the word ranges ``removed``, overwriting columns with the same names. Null
    texts become empty, and texts shorter than a window are unchanged. Duplicate rows count as
    separate occurrences. Rows with a null id are dropped.
    """
    texts = select_texts(docs)
    minimiser = min(minimiser, window)
    broadcast = docs.sparkSession.sparkContext.broadcast
    hot_buckets = broadcast(_find_hot_buckets(texts, window, minimiser, bucket_size))
    compression_dict = _train_compression_dictionary(texts)
    emit_super_kmers = functools.partial(
        _emit_super_kmers, window, minimiser, hot_buckets, compression_dict
    )
    spans = (
        # Map-side duplicate detection depends on row order, so sort to make retries deterministic.
        texts.sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(emit_super_kmers, f"{_SPAN_SCHEMA}, bucket long, packed binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            functools.partial(_find_repeated_spans, window, compression_dict),
            _SPAN_SCHEMA,
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set(struct("first", "end"))).alias("spans"))
    )
    return apply_revisions(
        docs, stored(spans), arrow_udf(_remove_spans_batch, _REMOVAL_SCHEMA)
    )


def _find_hot_buckets(
    texts: DataFrame, window: int, minimiser: int, bucket_size: int
) -> np.ndarray:
    """Return the sorted minimisers shared by more than ``bucket_size`` super-k-mers."""

    def emit_buckets(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            super_kmers = _super_kmers(
                split_words(batch["text"]), window, minimiser, np.empty(0, int)
            )
            yield pa.record_batch({"bucket": super_kmers.bucket})

    counts = (
        texts.select("text")
        .mapInArrow(emit_buckets, "bucket long")
        .groupBy("bucket")
        .count()
    )
    hot_buckets = (
        counts.filter(col("count") > bucket_size)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_BUCKETS)
    )
    return np.sort(hot_buckets.toArrow()["bucket"].to_numpy())


def _train_compression_dictionary(texts: DataFrame) -> bytes:
    snippet = substring("text", 1, _SNIPPET_CHARS).cast("binary")
    snippets = texts.select(snippet).limit(_TABLE_SNIPPETS).collect()
    samples = [bytes(row[0]) for row in snippets if row[0]]
    if sum(map(len, samples)) < _TABLE_BYTES:
        return b""
    return zstandard.train_dictionary(_TABLE_BYTES, samples, k=200, d=6).as_bytes()


def _super_kmers(
    words: TokenisedTexts, window: int, minimiser: int, crowded: np.ndarray
) -> _SuperKmers:
    word_hashes = words.vocabulary_hashes()[words.ids]
    ngrams = ngram_hashes(word_hashes, minimiser)
    # Store the position in the low bits so that the leftmost n-gram wins ties for the minimum.
    rolling_min = (ngrams & ~_POSITION_MASK) | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    while step := min(width, window - minimiser + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    text_indices, starts = words.windows(window)
    minimiser_positions = (rolling_min[starts] & _POSITION_MASK).astype(np.int64)
    buckets = ngrams[minimiser_positions].view(np.int64)
    if len(crowded) and len(starts):
        is_hot = crowded.take(crowded.searchsorted(buckets), mode="clip") == buckets
        window_hashes = sliding_window_view(word_hashes, window)[
            starts[is_hot]
        ] @ hash_multipliers(window)
        buckets[is_hot] = window_hashes.view(np.int64)
    bounds = run_bounds(minimiser_positions, buckets)
    first, last = bounds[:-1], bounds[1:] - 1
    return _SuperKmers(
        buckets[first], text_indices[first], starts[first], starts[last] + window
    )


def _emit_super_kmers(
    window: int, minimiser: int, crowded: Broadcast, table: bytes, batches: Batches
) -> Batches:
    """Yield super-k-mers and their buckets. Known duplicates get a salted bucket and no payload."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(table), write_dict_id=False
    )
    seen_counts: Counter[bytes] = Counter()
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        bucket, text_indices, first, end = _super_kmers(
            words, window, minimiser, crowded.value
        )
        joined = b" ".join(words.vocabulary[words.ids].tolist())
        byte_offsets = sizes_to_bounds(
            np.fromiter(map(len, words.vocabulary), int)[words.ids] + 1
        )
        packed = []
        for start, stop in zip(
            byte_offsets[first].tolist(), byte_offsets[end].tolist()
        ):
            seen_counts[super_kmer := joined[start : stop - 1]] += 1
            packed.append(
                compressor.compress(super_kmer)
                if seen_counts[super_kmer] <= 2
                else None
            )
        if len(seen_counts) > _CACHE_SIZE:
            seen_counts = Counter(dict(seen_counts.most_common(_CACHE_SIZE // 10)))
        packed = pa.array(packed, pa.binary())
        doc_id = batch["doc_id"].to_numpy()[text_indices]
        salted_bucket = mix64((bucket + doc_id + first).view(np.uint64)).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "text_hash": batch["text_hash"].take(text_indices),
                "first": first - words.bounds[text_indices],
                "end": end - words.bounds[text_indices],
                "bucket": np.where(packed.is_valid(), bucket, salted_bucket),
                "packed": packed,
            }
        )


def _find_repeated_spans(window: int, table: bytes, batches: Batches) -> Batches:
    """Yield the word spans covered by duplicate windows, given super-k-mers sorted by bucket."""
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(table)
    )
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["packed"].is_null()).drop_columns(["bucket", "packed"])
        batch = batch.drop_null()
        # Skip singleton buckets: a super-k-mer's windows have distinct minimiser offsets, so differ.
        bucket_sizes = np.diff(run_bounds(batch["bucket"].to_numpy()))
        batch = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
        if not len(batch):
            continue
        decompressed = pa.array(
            map(decompressor.decompress, as_bytes(batch["packed"])), pa.binary()
        )
        words = split_words(decompressed.view(pa.string()))
        row_indices, starts = words.windows(window)
        window_word_ids = sliding_window_view(words.ids, window)[starts]
        keys = window_word_ids.view(f"S{window_word_ids.itemsize * window}").ravel()
        order = keys.argsort(kind="stable")
        counts = np.diff(run_bounds(keys[order]))
        duplicates = np.sort(order[np.repeat(counts > 1, counts)])
        runs = run_bounds(
            row_indices[duplicates], duplicates - np.arange(len(duplicates))
        )
        first = duplicates[runs[:-1]]
        last = duplicates[runs[1:] - 1]
        offsets = (batch["first"].to_numpy() - words.bounds[:-1])[row_indices[first]]
        spans = batch.select(["doc_id", "text_hash"]).take(row_indices[first])
        spans = spans.append_column("first", pa.array(starts[first] + offsets))
        yield spans.append_column("end", pa.array(starts[last] + offsets + window))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = np.column_stack([spans.flatten().field(name) for name in ("first", "end")])
    bounds = sizes_to_bounds(spans.value_lengths().fill_null(0).to_numpy())
    removed = [_merge_spans(pairs[first:end]) for first, end in zip(bounds, bounds[1:])]
    texts = as_bytes(texts)
    fields = {
        "text": pa.array(map(_remove_spans, texts, removed), pa.binary()).view(
            pa.string()
        ),
        "n_words": pa.array([len(text.split()) for text in texts], pa.int64()),
        "n_removed": pa.array(
            [sum(end - first for first, end in doc_spans) for doc_spans in removed],
            pa.int64(),
        ),
        "removed": pa.array(
            removed, pa.list_(pa.struct({"first": "int64", "end": "int64"}))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for first, end in spans.tolist():
        if merged and first <= merged[-1][1]:
            first, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((first, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from a text."""
    if not spans:
        return text
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    byte_offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(byte_offsets[::2], byte_offsets[1::2])
    )

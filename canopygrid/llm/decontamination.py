"""Detect benchmark contamination in training documents using only built-in Spark functions.

A benchmark item is much shorter than a long document, so Jaccard similarity is uninformative. The
metric used is *containment*: the fraction of the item's shingles that appear in the document.

1. Items are partitioned by shingle set size, in powers of two, as in LSH Ensemble (Zhu et al.,
   2016). Each partition has its own bottom-k MinHash sketch length and required number of hits.
   Both are derived from the partition's upper size bound, so that there are no false negatives at
   the threshold.
2. A document's sketch contains all its hashes up to the largest hash in any item's sketch. It grows
   with the document, so a long document's other hashes can't displace an item's.
3. Sketches are equi-joined on the hash, and candidate pairs with enough hits are verified against
   the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from canopygrid.joins import join_spatial_index
from canopygrid.llm.documents import let, stored, text_or_empty, select_texts, without

# Matching ignores case, punctuation and whitespace, which often change when an item is quoted.
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"

# Sketch length beyond the allowed misses, as a fraction of the partition's upper size bound.
# Candidates need that many hits, so a common phrase doesn't make every document a candidate.
_MIN_HIT_FRACTION = 1 / 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Find (document, benchmark item) pairs whose containment is at least ``threshold``.

    ``benchmark`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, the item's
    ``n_shingles``, ``n_shared``, ``containment`` and the document's ``text_hash``.

    Null texts and texts shorter than one shingle never match. Duplicate rows count once, and items
    with identical shingles are reported under their lowest id, or null if all their ids are null.
    Documents with a null id are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_texts(docs)
    text_shingles = _shingles(shingle_words, lambda *words: concat_ws(" ", *words))
    items = stored(
        benchmark.select(
            "item_id",
            array_distinct(text_shingles).alias("shingles"),
            sort_array(array_distinct(_shingles(shingle_words, xxhash64))).alias(
                "hashes"
            ),
        )
        .groupBy(xxhash64("hashes").alias("item"))
        .agg(*(F.min(name).alias(name) for name in ("item_id", "shingles", "hashes")))
    ).filter("size(hashes) > 0")
    candidates = stored(
        _find_candidates(texts, _item_sketches(items, threshold), shingle_words)
    )

    items_by_doc = (
        candidates.join(items, "item")
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(struct("item_id", "shingles")).alias("items"))
    )
    overlaps = let(
        text_shingles,
        lambda doc_shingles: transform(
            "items", lambda item: _overlap(item, doc_shingles)
        ),
    )
    # If the materialised candidates are small, Spark broadcasts them and avoids a corpus shuffle.
    return (
        texts.join(candidates, ["doc_id", "text_hash"], "left_semi")
        .join(items_by_doc, ["doc_id", "text_hash"])
        .select("doc_id", inline(overlaps), "text_hash")
        .filter(col("containment") >= threshold)
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id, keeping all columns."""
    matches = find_contamination(
        docs, benchmark, threshold=threshold, shingle_words=shingle_words
    )
    return without(docs, stored(matches.select("doc_id", "text_hash")))


def _shingles(size: int, combine: Callable[..., Column]) -> Column:
    """Tokenise the ``text`` column and apply ``combine`` to each n-gram of ``size`` words."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), F.size(words) - size)
        ngrams = transform(
            starts, lambda idx: combine(*(words[idx + n] for n in range(size)))
        )
        return when(F.size(words) >= size, ngrams).otherwise(array())

    return let(
        array_remove(split(lower(text_or_empty()), _NON_WORD_PATTERN), ""), build_ngrams
    )


def _item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``item`` and sketch hash (``minimum``), with the hit count ``needed``."""
    size_bound = F.pow(2, ceil(log2(F.size("hashes"))))
    max_misses = floor(size_bound * (1 - threshold) + 1e-9)
    sketch_length = (max_misses + ceil(size_bound * _MIN_HIT_FRACTION)).cast("int")
    sketch = F.slice("hashes", 1, sketch_length)
    min_hits = greatest(F.size(sketch) - max_misses, lit(1))
    return items.select(
        "item", min_hits.alias("needed"), explode(sketch).alias("minimum")
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``item`` for each pair with enough sketch hits."""
    max_hash = lit(sketches.agg(F.max("minimum")).first()[0]).cast("long")
    doc_sketch = F.filter(
        _shingles(shingle_words, xxhash64), lambda value: value <= max_hash
    )
    doc_hashes = texts.select(
        "doc_id", "text_hash", explode(doc_sketch).alias("minimum")
    )
    return (
        join_spatial_index(doc_hashes, sketches, ["minimum"])
        .groupBy("doc_id", "text_hash", "item", "needed")
        .agg(count_distinct("minimum").alias("n_found"))
        .filter("n_found >= needed")
        .select("doc_id", "text_hash", "item")
    )


def _overlap(item: Column, doc_shingles: Column) -> Column:
    n_shingles = F.size(item["shingles"]).cast("long")
    return let(
        F.size(array_intersect(doc_shingles, item["shingles"])).cast("long"),
        lambda n_shared: struct(
            item["item_id"].alias("item_id"),
            n_shingles.alias("n_shingles"),
            n_shared.alias("n_shared"),
            (n_shared / n_shingles).alias("containment"),
        ),
    )

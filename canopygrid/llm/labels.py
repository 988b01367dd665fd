"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from canopygrid.llm.documents import stored, select_texts

N_FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the test fold (one fifth of ids). Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return coalesce(fold == 0, lit(False))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labelled: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``text`` and ``label`` for at most ``max_labelled`` ids.

    Ids are sampled by hash. Labels other than 0 and 1 are ignored, and an id with both is labelled
    1. Capping the sample size allows a broadcast join, which avoids shuffling the corpus.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = stored(valid_labels)
    bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sample = (
        valid_labels.filter(bucket < max_labelled)
        .orderBy(bucket, "doc_id")
        .limit(max_labelled)
    )
    return select_texts(docs).join(broadcast(sample), "doc_id")

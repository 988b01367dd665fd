"""Shared helpers for reading documents, materialising intermediate data and applying results.

Documents are rows with ``doc_id`` and ``text``. Operators that report by id exclude rows with a
null id and treat null text as empty. Results are keyed by id and text hash, so rows that share an
id never receive each other's results.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from canopygrid.scratch import materialise, materialise_and_clean_up

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# Tasks process at most this much text at a time, so larger batches would only waste memory.
_BATCH_BYTES = 4 << 20

# Maximum number of 64-bit words in the id Bloom filter, which bounds its broadcast size.
_FILTER_WORDS = 1 << 19


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(text_or_empty())


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id``, ``text_hash`` and ``text`` columns."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory and delete its shuffle files.

    These files are as large as the corpus and would otherwise remain until garbage collection.
    """
    with passing_shuffles(df.sparkSession):
        return materialise(df)


def materialise_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``stored(build_df())``, but also delete the intermediate tables ``build_df`` wrote."""
    with passing_shuffles(spark):
        return materialise_and_clean_up(spark, build_df)


@contextlib.contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default batches hold up to 64 MB of text. Each task holds several off-heap copies of a
    batch, and its processes retain much of that memory afterwards.
    """
    with contextlib.ExitStack() as stack:
        if spark.conf.get(_BATCH_LIMIT, None) is None:
            spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
            stack.callback(spark.conf.unset, _BATCH_LIMIT)
        yield


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary column names that cannot collide with existing columns."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unused_column_prefix(df)
    df = df.withColumn(temp_col, struct)
    fields = {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    return df.withColumns(fields).drop(temp_col)


def split_by_candidate_ids(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``results`` and definite non-matches.

    Only the first DataFrame needs to be shuffled for a join. The split uses a broadcast Bloom
    filter of bounded size, so false positives increase once there are many millions of results.
    Null ids are treated like any other id. Each returned DataFrame scans ``docs`` separately.
    """
    id_hash = xxhash64(col("doc_id").cast(results.schema["doc_id"].dataType))
    word_col, bits_col = (
        unused_column_prefix(docs) + name for name in ("word", "bits")
    )
    word_index = pmod(id_hash, lit(_FILTER_WORDS))
    mask = lit(0)
    for shift in (46, 52, 58):
        bit_index = shiftright(id_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom = broadcast(
        results.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    is_hit = (word_index == col(word_col)) & (col(bits_col).bitwiseAND(mask) == mask)
    return docs.join(bloom, is_hit, "left_semi"), docs.join(bloom, is_hit, "left_anti")


def without(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``results`` on ``doc_id`` and ``text_hash``."""
    return _join_findings(docs, results.select("doc_id", "text_hash"), "left_anti")[0]


def drop_where(docs: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows whose text matches a predicate evaluated in Python, including rows with null ids.

    Matches are materialised first, since a plain filter would run lazily outside ``small_batches``.
    """
    id_col, hash_col = (
        unused_column_prefix(docs) + name for name in ("doc_id", "text_hash")
    )
    with small_batches(docs.sparkSession):
        matches = stored(
            docs.filter(predicate).select("doc_id", text_hash().alias(hash_col))
        )
    candidates, unmatched = split_by_candidate_ids(docs, matches)
    join_cond = col("doc_id").eqNullSafe(col(id_col)) & (text_hash() == col(hash_col))
    return unmatched.union(
        candidates.join(matches.toDF(id_col, hash_col), join_cond, "left_anti")
    )


def apply_revisions(
    docs: DataFrame, results: DataFrame, revise: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add or replace document columns with the fields of the struct ``revise(text, result)``.

    ``results`` has ``doc_id``, ``text_hash`` and a result column. Unmatched documents get a null
    result.
    """
    candidates, unmatched = split_by_candidate_ids(drop_null_ids(docs), results)
    joined, aliases = _join_findings(candidates, results, "left")
    joined = joined.union(unmatched.withColumns(dict.fromkeys(aliases, lit(None))))
    return with_struct_fields(joined, revise(text_or_empty(), col(aliases[2]))).drop(
        *aliases
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` iterates over an array."""
    return transform(array(value), lambda x: func(x))[0]


def _join_findings(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    aliases = [unused_column_prefix(docs) + name for name in results.columns]
    join_cond = (col("doc_id") == col(aliases[0])) & (text_hash() == col(aliases[1]))
    return drop_null_ids(docs).join(results.toDF(*aliases), join_cond, how), aliases

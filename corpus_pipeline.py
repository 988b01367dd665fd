"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns. Null text is treated as empty, and the second stage drops rows with a null ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from canopygrid.llm import queries
from canopygrid.llm.decontamination import drop_contaminated
from canopygrid.llm.documents import drop_where, materialise_with_cleanup
from canopygrid.llm.lines import drop_repeated_lines
from canopygrid.llm.near_duplicates import drop_near_duplicates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels in ``sf_dir``."""
    return drop_where(
        docs, queries.learnt_toxicity(spark, sf_dir) >= queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    This retains one copy of heavily duplicated text. Documents that lose all their words are
    dropped, and ``n_chars`` is recomputed from the new text.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated_df = drop_repeated_lines(nested_df, min_documents=10, keep_first=True)
    filtered_df = deduplicated_df.filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one row per id."""
    return drop_near_duplicates(docs, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item."""
    return drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark"), threshold=0.8
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return queries.packing_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet.

    Each result is deleted once the next one is written, so at most two are on disk at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return queries.read(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialise_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))

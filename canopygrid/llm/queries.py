"""Queries that run each operator with its production settings on a full table in a data folder.

Where an operator returns text or token ids, these reports return a digest instead, so that two runs
can be compared without transferring the corpus.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, regexp_replace, sha2

from canopygrid.llm.decontamination import find_contamination
from canopygrid.llm.documents import WHITE_SPACE
from canopygrid.llm.embeddings import near_duplicate_vectors
from canopygrid.llm.labels import held_out
from canopygrid.llm.lines import drop_repeated_lines
from canopygrid.llm.near_duplicates import near_duplicate_groups
from canopygrid.llm.packing import chunk_documents, pack_chunks
from canopygrid.llm.quality import quality, train_classifier
from canopygrid.llm.substrings import remove_repeated_passages
from canopygrid.llm.token_files import read_token_files, write_token_files
from canopygrid.llm.tokens import vocabulary_file
from canopygrid.llm.toxicity import learn_lexicon, toxicity
from canopygrid.llm.url_rules import pattern_rule, site_rule
from canopygrid.llm.urls import apply_url_rules

END_ID = 2
SEQUENCE_TOKENS = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

SITE_RULES = (
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)

# Keywords for gambling, adult and spam sites, and patterns for URLs with no prose content.
BLOCKED_PATTERNS = (
    *("^casino^", "^poker^", "^betting^", "^lottery^"),
    *("||adult^", "^porn^", "^xxx^", "^escort^"),
    *("||spam^", "^viagra^", "^cheap^*^pills^", "^warez^", "^payday^*^loans^"),
    *(
        "/wp-admin/",
        "/wp-login.php^",
        "/cart/",
        "/checkout/",
        "?*^sessionid=",
        ".exe|",
        ".apk|",
    ),
)
URL_RULES = (
    *SITE_RULES,
    *(pattern_rule("block", pattern) for pattern in BLOCKED_PATTERNS),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table at ``<folder>/<table>.parquet``."""
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def packing_report(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    vocabulary_path = vocabulary_file(PACKING_VOCABULARY)
    chunks = chunk_documents(
        docs, vocabulary_path, end_id=END_ID, capacity=SEQUENCE_TOKENS
    )
    digests = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(digests, capacity=SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``packing_report`` on all documents."""
    return packing_report(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word passages that occur more than once; return per-document counts and digests."""
    deduped = remove_repeated_passages(read(spark, folder, "documents"), window=35)
    normalised_text = regexp_replace(
        btrim("text", lit(WHITE_SPACE)), r"\s\s+|[\t-\r]", " "
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's match count and group within its label, at cosine similarity 0.93."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.93)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents containing at least 80% of a benchmark item, with the matching items."""
    docs = read(spark, folder, "documents")
    benchmark = read(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, threshold=0.8).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    return near_duplicate_groups(read(spark, folder, "documents"), threshold=0.85).drop(
        "text_hash"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in ten or more documents; return per-document counts and digests."""
    deduped = drop_repeated_lines(
        read(spark, folder, "documents"), min_documents=10, min_length=1
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def learnt_toxicity(spark: SparkSession, folder: str) -> Column:
    """Score the ``text`` column for toxicity, using a lexicon trained on the folder's labels."""
    docs = read(spark, folder, "documents")
    return toxicity(learn_lexicon(docs, _training_labels(spark, folder)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read(spark, folder, "documents")
    return _predictions(docs, learnt_toxicity(spark, folder), TOXICITY_THRESHOLD)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document's tokens."""
    docs = read(spark, folder, "documents")
    vocabulary_path = vocabulary_file(TOKEN_FILE_VOCABULARY)
    reloaded = read_token_files(
        spark, write_token_files(docs, vocabulary_path, end_id=END_ID)
    )
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read(spark, folder, "documents")
    model = train_classifier(docs, _training_labels(spark, folder))
    return _predictions(docs, quality(spark, model), QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed. Site rules take precedence over blocked patterns."""
    verdicts = apply_url_rules(read(spark, folder, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").filter(~held_out())


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

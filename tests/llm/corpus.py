"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "bucket",
        "panel",
        "root",
        "row",
        "piece",
        "length",
        "offset",
        "score",
    ),
    *(
        "n_words",
        "n_lines",
        "kept",
        "label_",
        "keep",
        "spans",
        "items",
        "node",
        "a.b",
        "_",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  words\n",
    "no\u00a0break\u2003em space\x1cand\x85others \u00a0  here",
    "ÉCOLE école İstanbul straße ΣΊΣΥΦΟΣ 日本語 🙂 e\u0301 \x00 end",
    "it's 3.14, isn't it?  <|endoftext|> a.b,c ,d\n\n\n  .",
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate a deterministic pseudo-random word sequence that differs for each seed."""
    rng = random.Random(str(seed))
    syllables = [c + v for c in "bdfgkmnprtvz" for v in "aeou"]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType | str
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    records = [dict(zip(column_types, row)) for row in rows]
    schema = pa.schema(column_types.items())
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose name collisions."""
    return with_conflicting_columns(table(spark, rows, doc_id="int64", text="string"))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the lowest id in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}

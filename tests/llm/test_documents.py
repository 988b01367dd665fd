"""Tests that drops and revisions affect only matching rows despite Bloom filter false positives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, struct, upper

from canopygrid.llm.documents import drop_where, apply_revisions, select_texts
from tests.llm.corpus import documents


@pytest.mark.parametrize(
    ("n_words", "id_type"), [(1, "long"), (4, "int"), (1 << 19, "long")]
)
def test_results_are_independent_of_bloom_filter_size(
    scattered_spark, monkeypatch, n_words, id_type
):
    def collect_row_counts(df) -> Counter:
        return Counter(map(tuple, df.select("doc_id", "text").collect()))

    monkeypatch.setattr("canopygrid.llm.documents._FILTER_WORDS", n_words)
    rows = [(n, "good" if n % 3 else "bad") for n in range(-150, 150)]
    rows += [
        *rows[:9],
        (0, "good"),
        (0, None),
        (None, "bad"),
        (None, "good"),
        (None, None),
    ]
    docs = documents(scattered_spark, rows).withColumn(
        "doc_id", col("doc_id").cast(id_type)
    )
    is_bad = col("text") == "bad"
    assert collect_row_counts(drop_where(docs, is_bad)) == Counter(
        row for row in rows if row[1] != "bad"
    )

    revisions = (
        select_texts(docs.filter(is_bad)).distinct().withColumn("text", upper("text"))
    )
    revised_docs = apply_revisions(
        docs, revisions, lambda old, new: struct(coalesce(new, old).alias("text"))
    )
    expected = [
        (n, (text or "").replace("bad", "BAD")) for n, text in rows if n is not None
    ]
    assert collect_row_counts(revised_docs) == Counter(expected)
    assert revised_docs.dtypes == docs.dtypes

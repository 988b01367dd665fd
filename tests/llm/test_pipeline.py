"""Tests for the corpus pipeline on synthetic data. The toxic words are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from canopygrid.llm.documents import stored
from canopygrid.llm.texts import text_slices
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, generate_text, table

ITEM = generate_text("item", 30)
FOOTER = "All rights reserved."
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_folder(spark, data_dir, rows, toxic_ids=()):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in rows]
    tables = {
        "documents": docs,
        "labels": table(spark, labels, doc_id="int64", toxic="int32"),
        "benchmark": table(
            spark, [(1, ITEM)][: len(rows)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return docs


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        *((n, f"{generate_text(n, 80)}\n{FOOTER}") for n in range(100)),
        *((n, f"{generate_text(n, 60)} grubnik snarfle") for n in range(100, 120)),
        *((n, generate_text("copied", 50)) for n in range(200, 215)),
        *(
            (n, replace_random_words(generate_text("near", 300), 1, n))
            for n in range(300, 304)
        ),
        (400, f"{generate_text('host', 5000)} {ITEM}"),
        *[(500, generate_text("row", 30))] * 2,
        *[
            (501, None),
            (502, ""),
            (503, generate_text("long", 50_000)),
            (None, "no id"),
        ],
    ]
    docs = write_folder(spark, tmp_path, rows, toxic_ids=range(100, 120))
    expected_dtypes = docs.dtypes
    expected_ids = {doc_id for doc_id, _ in rows}
    removed_ids_by_stage = [
        range(100, 120),
        [*range(201, 215), None],
        range(301, 304),
        [400],
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs = stored(stage(spark, docs, str(tmp_path)))
        expected_ids -= set(removed_ids)
        assert docs.dtypes == expected_dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        } == expected_ids

    assert docs.count() == len(expected_ids)
    assert collect_sorted_rows(docs.filter(col("text").contains(FOOTER)), "doc_id") == [
        (0,)
    ]
    assert docs.filter(
        "n_chars IS DISTINCT FROM length(text) OR n_lines != 'extra'"
    ).isEmpty()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, str(tmp_path))
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(packed, "doc_id")
    } == expected_ids


def test_toxicity_is_scored_per_row_for_duplicate_or_null_ids(
    scattered_spark, tmp_path
):
    clean_text = generate_text(0, 80)
    toxic_text = f"{generate_text(100, 60)} grubnik snarfle"
    rows = [
        *((n, generate_text(n, 80)) for n in range(100)),
        *((n, f"{generate_text(n, 60)} grubnik snarfle") for n in range(100, 120)),
    ]
    write_folder(scattered_spark, tmp_path, rows, toxic_ids=range(100, 120))
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (1, None),
        (None, clean_text),
        (None, None),
    ]
    docs = documents(
        scattered_spark,
        [*clean_rows, (1, toxic_text), (1, toxic_text), (None, toxic_text)],
    )
    result = corpus_pipeline.remove_toxic(scattered_spark, docs, str(tmp_path))
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        clean_rows
    )


@pytest.mark.parametrize(
    ("name", "own_limit", "most_bytes"),
    [
        *(
            (name, None, 5 << 20)
            for name in ("toxicity", "line_dedup", "near_dedup", "packing")
        ),
        ("packing", "1m", 2 << 20),
    ],
)
def test_stages_limit_arrow_batch_size(
    spark, tmp_path, monkeypatch, name, own_limit, most_bytes
):
    def size_checked_text_slices(texts, *args):
        if texts.nbytes > most_bytes:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return text_slices(texts, *args)

    for module in ("texts", "toxicity"):
        monkeypatch.setattr(
            f"canopygrid.llm.{module}.text_slices", size_checked_text_slices
        )
    session = spark.newSession()
    if own_limit:
        session.conf.set(MAX_BATCH_BYTES_CONF, own_limit)
    # Each of the three files holds about 7 MB of text.
    write_folder(session, tmp_path, [(n, f"{n:059} " * 4000) for n in range(90)])
    docs = session.read.parquet(str(tmp_path / "documents.parquet"))
    result = dict(corpus_pipeline.STAGES)[name](session, docs, str(tmp_path))
    assert {doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")} == set(
        range(90)
    )
    assert session.conf.get(MAX_BATCH_BYTES_CONF, None) == own_limit


def test_empty_tables(spark, tmp_path):
    write_folder(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

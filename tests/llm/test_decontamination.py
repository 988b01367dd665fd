"""Tests for benchmark decontamination, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from canopygrid.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, item_id="int64", text="string"))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize(
    "session, threshold", [("spark", 0.8), ("scattered_spark", 0.5), ("spark", 1)]
)
def test_matches_brute_force_across_item_sizes_and_overlaps(
    request, session, threshold
):
    spark = request.getfixturevalue(session)
    items = [
        generate_text(("item", n), n) for n in (5, 6, 9, 14, 20, 21, 36, 37, 59, 300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 50_000)} {items[3]}",
        f"{items[4]}\n{items[5]}",
    ]
    for item in items:
        words = item.split()
        texts += [
            f"{generate_text(n, 30)} {' '.join(words[:n])}"
            for n in range(4, len(words) + 1)
        ]
        texts += [replace_random_words(item, 1, n) for n in range(5)]
        texts += [f'"{", ".join(words).upper()}!"', " ".join(words[:6] * 50)]
    items += [None, "", "one"]

    expected = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(map(shingles, items)):
            if (
                item_shingles
                and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(doc_shingles & item_shingles),
                    )
                )
    docs = documents(spark, [*enumerate(texts), (9, texts[9]), (None, items[0])])
    result = find_contamination(
        docs, benchmark(spark, [*enumerate(items), (99, items[0])]), threshold=threshold
    )
    assert (
        collect_sorted_rows(result, "doc_id", "item_id", "n_shingles", "n_shared")
        == expected
    )


def test_drops_only_contaminated_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    item = generate_text("item", 20)
    docs = documents(
        spark, [(1, f"see {item}"), (1, "same id"), (2, None), (3, item[:40])]
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(None, item)]))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (1, "same id"),
        (2, None),
        (3, item[:40]),
    ]
    assert plans and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_tables(spark):
    text = generate_text(0, 20)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, text)])).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, [(1, text)]), benchmark(spark, [])).count()
        == 1
    )

"""Each pipeline stage on nulls, empty texts, repeated rows and an empty table, made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

WORDS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i}" for i in range(40))
ROWS = [(1, LONG), (2, f"{LONG} and more of it"), (3, None), (4, ""), (5, "short one"), (6, " ".join(f"v{i}" for i in range(30))), (6, " ".join(f"v{i}" for i in range(30)))]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(f"b{i}", f"item {i} " + " ".join(f"q{i}x{k}" for k in range(20))) for i in range(3)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (6, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], WORDS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_never_multiply_rows(spark, folder, name, stage):
    docs = docs_of(spark, ROWS)
    found = stage(spark, docs, folder)
    kept = Counter(row.doc_id for row in found.collect())
    had = Counter(i for i, _ in ROWS)
    assert all(n == had[i] for i, n in kept.items())
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == docs.columns
    if name != "quality":
        assert kept[6] == 2 and kept[1] == 1
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_repeated_passage_goes_and_null_text_becomes_empty(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, docs_of(spark, ROWS), folder).collect()}
    assert found[2].text == "and more of it" and found[2].n_chars == 14
    assert found[3].text == "" and found[1].text == LONG

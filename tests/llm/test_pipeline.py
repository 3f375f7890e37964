"""The corpus pipeline and its stages on small made-up tables."""
from __future__ import annotations

import random

import pytest

import corpus_pipeline
from deliverylens.llm.common import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def document(doc_id, words, source="s"):
    return doc_id, words, "en", source, len(words or "")


def test_near_duplicates_leave_one_document_each(spark):
    rows = [
        document(4, text(1)), document(2, text(1)), document(2, text(1)),  # copies, one of them a repeated row
        document(7, text(2)), document(7, text(3)),  # two texts under one id
        document(None, text(4)), document(None, text(5)), document(None, text(2)),  # without an id
        document(9, None), document(8, ""),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([
        document(2, text(1)), document(7, text(2)), document(7, text(3)), document(None, text(4)), document(None, text(5)), document(8, ""),
    ], key=str)


@pytest.fixture
def tables(spark, tmp_path):
    passage = text(500, 30)
    docs = [document(i, text(i), f"s{i % 3}") for i in range(60)]
    docs += [document(100 + i, text(i), "s1") for i in range(5)]  # copies
    docs += [document(200, f"{text(201)} {passage} {text(202)}"), document(None, text(300)), document(203, None)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_keeps_clean_documents(spark, tables):
    docs = read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
    ids = {r.doc_id for r in docs.collect()}
    assert ids == {*range(60), None, 203}
    written = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in written.collect()} <= ids
    assert written.count() > 60

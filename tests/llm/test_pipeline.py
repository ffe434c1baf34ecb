"""The stages keep clean documents and the table's columns."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

from tests.llm.conftest import SCHEMA, sentence


def test_stages(spark, docs, no_docs, scratch):
    items = [("i", " ".join(docs.where("doc_id = 40").first()["text"].split()[:20]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns, name
        assert 0 < found.count() <= docs.count(), name
        assert stage(spark, no_docs, scratch).count() == 0, name
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert pipeline.run(spark, scratch).count() > 0
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{scratch}/none").count() == 0


def test_one_copy_of_a_repeated_row_keeps_its_lines(spark, scratch):
    rng = random.Random(6)
    a, b = ("\n\n".join(["Title", *(sentence(rng, 20) for _ in range(3))]) for _ in range(2))
    rows = [(k, t, "aa", "h", len(t)) for k, t in [(1, a), (1, a), (2, b), (None, b), (None, b)]]
    found = pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert sorted(r["text"] for r in found) == sorted([a, b])


def test_stages_judge_rows_and_not_ids(spark, scratch):
    """Rows made up for the test: the ids are missing or belong to several texts."""
    rng = random.Random(8)
    good, other, passage = (sentence(rng, 120) for _ in range(3))
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    bad = "short"
    texts = lambda stage, rows: sorted(
        r["text"] for r in stage(spark, spark.createDataFrame([(k, t, "aa", "h", len(t)) for k, t in rows], SCHEMA), scratch).collect()
    )
    assert texts(pipeline.drop_low_quality, [(None, good), (None, bad), (1, other), (1, bad)]) == sorted([good, other])
    assert texts(pipeline.keep_one_of_similar, [(None, good), (None, good), (1, good), (1, other), (1, other)]) == sorted([good, other])
    assert texts(pipeline.remove_benchmark_text, [(None, good), (None, passage), (1, other), (1, passage)]) == sorted([good, other])
    packed = pipeline.pack(spark, spark.createDataFrame([(None, good, "aa", "h", 1)] * 2, SCHEMA), scratch)
    assert packed.where("start = 0").count() == 2

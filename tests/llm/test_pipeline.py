"""Stages of the corpus pipeline on rows without ids and repeated rows."""

from __future__ import annotations

import os

from corpus_pipeline import drop_contaminated, drop_near_duplicates
from tests.llm.conftest import frame, prose


def test_benchmark_leaks_go_with_and_without_an_id(spark, scratch_dir):
    item = prose(77, 30)
    folder = os.path.join(scratch_dir, "leaks")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    leak = f"{prose(1, 40)} {item} {prose(2, 40)}"
    docs = frame(spark, [(None, leak), (1, leak), (None, prose(3, 60)), (2, prose(4, 60)), (3, None)])
    kept = drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text is None) for r in kept.collect()) == [(0, False), (2, False), (3, True)]


def test_one_document_of_each_class_stays(spark):
    text, other = prose(5, 80), prose(6, 80)
    docs = frame(spark, [(4, text), (4, text), (7, text), (9, f"{text} end"), (None, other), (None, other), (8, prose(7, 80))])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 4, 8]

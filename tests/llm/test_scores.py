"""Quality and toxicity on held-out documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retarget.llm.quality import fit_quality, quality_scores
from retarget.llm.toxicity import toxicity_scores
from tests.conftest import data_dir
from tests.llm.conftest import frame, prose


def accuracy(scores, labels, column: str, threshold: float) -> float:
    both = scores.join(labels.where("doc_id % 5 = 0"), "doc_id").select("score", F.col(column).alias("y")).collect()
    assert len(both) > 500 and all(0 <= r["score"] <= 1 for r in both)
    return sum((r["score"] >= threshold) == bool(r["y"]) for r in both) / len(both)


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 5 <> 0")
    assert accuracy(quality_scores(docs, fit_quality(docs, known)), labels, "quality", 0.3) > 0.98
    assert accuracy(toxicity_scores(docs, known), labels, "toxic", 0.5) > 0.96


def test_odd_rows_get_scores(spark, odd, none):
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0), (6, 0, 1), (7, 1, None), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for known in (labels, labels.where("false")):
        for docs in (odd, none):
            for scores in (quality_scores(docs, fit_quality(docs, known)), toxicity_scores(docs, known, label_column="toxic")):
                rows = scores.select("doc_id", "score").collect()
                assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)


def test_small_labelled_sets_learn_made_up_insults(spark):
    # "grobnar" and "zulfik" are invented insults.
    pick = random.Random(1)
    texts = {i: prose(i, 60) + (" you grobnar zulfik" * pick.randint(1, 3) if i % 3 == 0 else "") for i in range(1, 400)}
    docs = frame(spark, texts)
    known = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    rows = toxicity_scores(docs, known).where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in rows)

"""From raw documents to a training mix, stage by stage.

``run(spark, folder)`` applies the ``STAGES`` to ``<folder>/documents.parquet``.  Each stage works
on all rows that the one before kept, written to Parquet in between; all but the last
return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retarget.config import load_table
from retarget.llm.contamination import contaminated
from retarget.llm.mixing import mix_sources
from retarget.llm.near_duplicates import near_duplicates
from retarget.llm.quality import fit_quality, quality_scores
from retarget.llm.repeated_passages import cut_passages, repeated_passages
from retarget.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a quality score of at least 0.3; labels are learnt from all labelled
    documents of the folder."""
    model = fit_quality(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    names = docs.columns
    scored = quality_scores(docs.withColumn("_text", F.col("text")), model, name="_score")
    return scored.where("_score >= 0.3").withColumnRenamed("_text", "text").select(names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.  Repeated
    rows stay once; rows without an id all stay."""
    others = stored(near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct(), "other-copies")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(others, "doc_id", "left_anti")
    # Only rows of repeated ids are compared, so the others do not move.
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct()))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier one holds; those
    of which nothing is left go."""
    cut = cut_passages(docs, repeated_passages(docs), flag="_cut")
    return (cut.where(~F.col("_cut") | F.col("text").rlike(r"[\p{L}\p{N}]")).drop("_cut")
            .withColumn("n_chars", F.length("text").cast("long")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  Texts are told apart by their digests, so documents
    without an id go too."""
    named = docs.withColumn("_digest", F.md5("text"))
    leaks = stored(contaminated(named, load_table(spark, folder, "benchmark"), "_digest").select("_digest").distinct(), "leaks")
    return named.join(leaks, "_digest", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the training mix takes from each document; documents that it leaves
    out are gone."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, over the documents of ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

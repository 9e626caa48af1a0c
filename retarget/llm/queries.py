"""The corpus operators over a folder of ``<table>.parquet`` inputs, with production
settings.  Each function takes ``(spark, folder)`` and returns one row per document, page or
finding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retarget.config import fresh_path, load_table
from retarget.llm.archives import merge_runs, read_index, write_archives
from retarget.llm.contamination import contaminated
from retarget.llm.mixing import mix_sources
from retarget.llm.near_duplicates import near_duplicates
from retarget.llm.near_vectors import near_vectors
from retarget.llm.quality import fit_quality, quality_scores
from retarget.llm.repeated_passages import repeated_passages
from retarget.llm.toxicity import toxicity_scores
from retarget.llm.whitening import whiten


def held_out() -> Column:
    """Whether a document is held out from learning: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return the merged index: every capture in order of URL key and
    time.  Pages carry no fetch time; their ids stand for the seconds of one crawl."""
    archives = fresh_path(spark, "archives")
    write_archives(load_table(spark, folder, "pages"), archives,
                   captured=F.timestamp_seconds(F.lit(1_767_225_600) + F.coalesce("page_id", F.lit(0))))
    return merge_runs(read_index(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "url")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document holds too."""
    return repeated_passages(load_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and the edits between them."""
    return contaminated(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; 0.3 and more is predicted as good."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, load_table(spark, folder, "labels").where(~held_out()))
    return _predicted(quality_scores(docs, model), 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document; 0.5 and more is predicted as toxic."""
    return _predicted(toxicity_scores(load_table(spark, folder, "documents"),
                                      load_table(spark, folder, "labels").where(~held_out())), 0.5)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", _at_least("score", threshold).alias("predicted"))


def _at_least(column: str, threshold: float) -> Column:
    return (F.col(column) >= threshold).cast("int")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 150% of the corpus takes from every document."""
    return mix_sources(load_table(spark, folder, "documents")).drop("source")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest id."""
    return near_duplicates(load_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight main components of all, with variance 1 in each.  A
    ``deviation`` too large for a long is null."""
    return whiten(load_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates every embedding has within its label, and which one stands for them."""
    return near_vectors(load_table(spark, folder, "embeddings"))

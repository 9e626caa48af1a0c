"""Mixing the sources of a corpus to target weights by Efraimidis-Spirakis sampling.

Each source gets a target number of words.  Whole epochs of a source come first; the
rest is a sample without repeats in the order of exponential keys, which the quality
of a document scales, up to the word that reaches the target.

All of it is DataFrame operations.  Key order and running sums need no task that holds a
whole source: documents fall into ranges of keys, the sums of the ranges are added up
first, and only the range that the target cuts is sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retarget.llm.tables import stored


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of letters, spaces and digits in a text, squared,
    so texts full of signs come late."""
    signs = F.length(text) - F.length(F.translate(text, "!\"#$%&()*+/<=>@[\\]^_`{|}~", ""))
    return F.greatest(F.lit(0.1), F.pow(1 - F.coalesce(signs / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)), 2))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   epochs: float = 2.0) -> DataFrame:
    """``sizes`` ``(source, source_size)`` with the ``target`` of each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and split ``share``
    of all words by weight.  No target exceeds ``epochs`` times its source; what is over
    goes to the others by weight.  So the targets are min(cap, level x weight) for one
    level, which is where the sources sorted by cap / weight stop being full.  The table
    has one row per source."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pattern = F.array(*(F.lit(float(w)) for w in weights))
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("weight", F.get(pattern, F.pmod(rank, F.lit(len(weights))).cast("int")))
            .withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
            .withColumn("fill", F.col("cap") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                        - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            # The level is reached at the first source that it doesn't fill; later ones give less.
            .withColumn("level", F.max(F.when(F.expr("left / open <= fill"), F.expr("left / open"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))
                    .alias("target")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2.0, seed: int = 17,
                ranges: int = 4096, size: Column | None = None, quality: Column | None = None) -> DataFrame:
    """``(id, source, size, source_size, target, taken)`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes from a document, repeats included:
    ``size`` for each whole epoch, and in the last, partial one ``size``, 0, or for the
    document at the target just the words that reach it.  The words taken from a source
    equal its target, rounded.  Null texts have size 0 and null sources are a source of
    their own.  The keys come from ids, texts and ``seed``, so reruns agree; equal rows
    are taken one after the other."""
    text = F.col(text_column)
    # Uniform numbers from 0 to 1, without either end.
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        (word_count(text) if size is None else size).alias("size"),
                        (-F.log(uniform) / (text_quality(text) if quality is None else quality)).alias("key"))
    # Equally likely ranges for weight 1; the order of keys and ranges is the same.
    sized = stored(sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges).cast("int")), "sizes")
    sums = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (sums.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
            .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.round("target") - F.col("whole") * F.col("source_size"))
            .select(F.col("source").alias("plan_source"), F.col("range").alias("plan_range"), "range_size", "range_start",
                    "source_size", "target", "whole", "rest"))
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("range") == F.col("plan_range")))
    cut = (F.col("range_start") < F.col("rest")) & (F.col("range_start") + F.col("range_size") > F.col("rest"))
    order = (Window.partitionBy("source", "range").orderBy("key", "id")
             .rowsBetween(Window.unboundedPreceding, -1))
    cut_rows = (placed.where(cut)
                .withColumn("start", F.col("range_start") + F.coalesce(F.sum("size").over(order), F.lit(0)))
                .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start")))).drop("start"))
    other_rows = placed.where(~cut).withColumn("part", F.when(F.col("range_start") < F.col("rest"), F.col("size")).otherwise(0))
    return cut_rows.unionByName(other_rows).select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).cast("long").alias("taken"))

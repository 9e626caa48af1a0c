"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` ``(a, b)``: the label is the
    smallest node that can be reached.

    Links move step by step to the smallest neighbour (alternately of larger and of
    smaller nodes) until every node links straight to its label; a chain of n nodes
    takes about log n steps.  No step gathers a node's neighbours in one place."""
    tree = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
                  .distinct(), "links")
    while not _settled(tree):
        both = tree.unionByName(tree.select(F.col("up").alias("node"), F.col("node").alias("up")))
        lowest = both.groupBy("node").agg(F.least(F.min("up"), "node").alias("low"))
        raised = (both.join(lowest, "node").where("up > node")
                  .select(F.col("up").alias("node"), F.col("low").alias("up")).distinct())
        lowest = raised.groupBy("node").agg(F.min("up").alias("low"))
        moved = raised.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("up")),
                              F.struct(F.col("up").alias("node"), F.col("low").alias("up")))).alias("link"))
        tree = stored(moved.select("link.*").where("node <> up").distinct(), "links")
    labelled = tree.select("node", F.col("up").alias("label"))
    return labelled.unionByName(labelled.select(F.col("label").alias("node"), "label").distinct())


def _settled(tree: DataFrame) -> bool:
    """Whether every node links to one other, which itself links to none.  As links only lead
    to smaller nodes, that one is then the smallest of its component."""
    ends = tree.select("node", F.lit(1).alias("ups"), F.lit(0).alias("downs")).unionByName(
        tree.select(F.col("up").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("downs")))
    unsettled = ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs")).where("ups + downs > 1")
    return unsettled.agg(F.count("*")).first()[0] == 0

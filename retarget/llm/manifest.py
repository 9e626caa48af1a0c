"""Merkle manifests of datasets: one root for all rows, and a proof for each of them.

The rows of every group are the leaves of a tree whose nodes each hash a run of three;
the roots of the groups are the leaves of one more tree.  A digest is the lowercase hex
SHA-256 of its children's digests, joined.

1. Leaves get their place in the group from range partitions and their sizes, so no task
   sees a whole group.
2. Aligned builders take 3^8 leaves each and append every node to the block's log as
   soon as its run is complete: in postorder.  The last nodes of the blocks are the leaves
   of the next tier, built in the same way, until one node is left.
3. The sizes of complete subtrees tell where any node stands in a log, so the siblings
   of a leaf are read from their positions, without links between nodes or a search.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retarget.llm.tables import stored

RUN = 3
HEIGHT = 8
BLOCK = RUN**HEIGHT
RUNS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: of each value's size in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to; it is the manifest's only for the leaf proved."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof in order, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def merkle_proofs(rows: DataFrame, group_column: str = "source", order_column: str = "doc_id",
                  leaf_column: str = "leaf") -> DataFrame:
    """``rows`` with three more columns: ``subroot`` of their group, ``root`` of the dataset,
    and ``proof``, the siblings ``before`` and ``after`` the row's node in each run up to the root.

    Groups are ordered as UTF-8 text and rows by ``order_column``, null first; rows equal in
    both are ordered by their leaf.  Every row is a leaf, repeated ones too.  A lone leaf is its
    group's root and a lone group's root is that of the dataset.  No rows give no rows.  The three
    names must not be columns of ``rows``; all others stay as they are."""
    kept = rows.columns
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        F.col(order_column).alias("order"), F.unhex(leaf_column).alias("digest"), F.struct(*kept).alias("row"))
    tiers = _grown(_numbered(leaves))
    roots = reduce(DataFrame.unionByName, (logs.where(F.col("leaves") <= BLOCK) for _, logs in tiers)).select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), _last_node().alias("digest"), F.struct("tree").alias("row"))
    groups = _grown(_numbered(roots))
    none = F.array().cast(RUNS)
    top = groups[-1][1].select("tree", none.alias("above"), _last_node().alias("subroot"), _last_node().alias("root"))
    ends = stored(_proved(groups, top).select("row.tree", F.concat("runs", "above").alias("above"),
                                              F.col("digest").alias("subroot"), "root"), "group-proofs")
    return _proved(tiers, ends).select("row.*", F.lower(F.hex("subroot")).alias("subroot"),
                                       F.lower(F.hex("root")).alias("root"), F.concat("runs", "above").alias("proof"))


def _last_node() -> Column:
    return F.substring(F.col("nodes"), -32, 32)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``index`` in the tree and the number of its ``leaves``."""
    order = ["tree", "order", "digest"]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ordered-leaves")
    # One row for each group and partition that holds some of it.
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree").orderBy("part")
    sizes = sizes.select(
        "tree", "part", "first", F.sum("n").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("leaves"), (F.sum("n").over(whole) - F.col("n")).alias("start"))
    return ranged.join(sizes, ["tree", "part"]).select(
        "tree", (F.col("start") + F.col("at") - F.col("first")).alias("index"), "leaves", "digest", "row")


def _grown(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The tiers of all trees, each as its leaves and the logs of their blocks."""
    tiers = []
    while True:
        leaves = leaves.withColumn("block", F.floor(F.col("index") / BLOCK))
        logs = stored(leaves.select("tree", "block", "index", "leaves", "digest").groupBy("tree", "block")
                      .applyInArrow(_append, "tree string, block long, leaves long, nodes binary"), "manifest-log")
        tiers.append((leaves, logs))
        unfinished = logs.where(F.col("leaves") > BLOCK)
        if unfinished.isEmpty():
            return tiers
        leaves = unfinished.select("tree", F.col("block").alias("index"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"),
                                   _last_node().alias("digest"), F.struct("block").alias("row"))


def _proved(tiers: list[tuple[DataFrame, DataFrame]], ends: DataFrame) -> DataFrame:
    """The lowest leaves with their ``runs`` within the block and those ``above`` it.  ``ends``
    has what is above the root of each tree."""
    above = None
    for leaves, logs in reversed(tiers):
        guides = logs.where(F.col("leaves") <= BLOCK).join(ends, "tree")
        if above is not None:
            guides = guides.unionByName(logs.where(F.col("leaves") > BLOCK).join(above, ["tree", "block"]))
        added = StructType.fromDDL(f"runs {RUNS}, above {RUNS}, subroot binary, root binary")
        schema = StructType([*leaves.select("tree", "index", "digest", "row").schema, *added])
        proved = leaves.groupBy("tree", "block").cogroup(guides.groupBy("tree", "block")).applyInArrow(_siblings, schema)
        above = proved.select("tree", F.col("index").alias("block"), F.concat("runs", "above").alias("above"), "subroot", "root")
    return proved


def _levels(leaves: int) -> int:
    """How many levels a block has above its leaves."""
    return min(HEIGHT, next(h for h in range(64) if RUN**h >= leaves))


def positions(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where nodes stand in the log of a block: before a node come all nodes that the leaves before
    its last one complete, then the nodes below it on that leaf's path."""
    before = np.minimum((index + 1) * RUN**level, leaves) - 1
    return sum(before // RUN**h for h in range(HEIGHT + 1)) + level


def append_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over ``leaves`` (hex digests) in the order of their completion."""
    log: list[bytes] = []
    at = [positions(h, np.arange(-(-len(leaves) // RUN**h)), len(leaves)).tolist() for h in range(levels + 1)]
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        node = i
        for level in range(levels):
            if node % RUN < RUN - 1 and i < len(leaves) - 1:
                break
            run = at[level][node - node % RUN:node + 1]
            log.append(hashlib.sha256(b"".join([log[k] for k in run])).hexdigest().encode())
            node //= RUN
    return log


def _append(block: pa.Table) -> pa.Table:
    block = block.sort_by("index")
    leaves = [digest.hex().encode() for digest in block.column("digest").to_pylist()]
    log = append_log(leaves, _levels(block.column("leaves")[0].as_py()))
    return block.select(["tree", "block", "leaves"]).slice(0, 1).append_column(
        "nodes", pa.array([bytes.fromhex(b"".join(log).decode())], pa.binary()))


HEX = np.array([list(f"{k:02x}".encode()) for k in range(256)], np.uint8)


def _siblings(leaves: pa.Table, guide: pa.Table) -> pa.Table:
    nodes = HEX[np.frombuffer(guide.column("nodes")[0].as_py(), np.uint8)].reshape(-1, 64)
    levels, count = _levels(guide.column("leaves")[0].as_py()), leaves.num_rows
    index = leaves.column("index").to_numpy() % BLOCK
    # For each leaf and level, up to two siblings on either side.
    wanted = np.zeros((2, count, levels, RUN - 1), np.int64)
    there = np.zeros(wanted.shape, bool)
    for level in range(levels):
        node = index // RUN**level
        first, size = node - node % RUN, -(-count // RUN**level)
        for k in range(RUN - 1):
            for side, sibling, holds in ((0, first + k, first + k < node),
                                         (1, node + 1 + k, node + 1 + k < np.minimum(first + RUN, size))):
                there[side, :, level, k] = holds
                wanted[side, :, level, k] = positions(level, np.where(holds, sibling, 0), count)
    sides = []
    for at, holds in zip(wanted, there, strict=True):
        ends = np.append(0, 64 * np.cumsum(holds.sum(axis=2).reshape(-1))).astype(np.int32)
        sides.append(pa.Array.from_buffers(pa.string(), len(ends) - 1,
                                           [None, pa.py_buffer(ends), pa.py_buffer(nodes[at[holds]].tobytes())]))
    runs = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * levels),
                                    pa.StructArray.from_arrays(sides, ["before", "after"]))
    same = pa.array(np.zeros(count, np.int64))
    out = leaves.select(["tree", "index", "digest", "row"]).append_column("runs", runs)
    for name in ("above", "subroot", "root"):
        out = out.append_column(name, pc.take(guide.column(name).combine_chunks(), same))
    return out

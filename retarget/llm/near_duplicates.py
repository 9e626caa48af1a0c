"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

1. Exact copies count once: equal texts share one *node*, the smallest id among them.
2. Every distinct text gets a ProbMinHash signature: shingles arrive at its registers
   as Poisson processes whose rates are their weights, and a register keeps its first
   arrival.  Two signatures agree in a register with the probability Jaccard
   similarity of the texts.
3. Texts that agree in all registers of a band meet in a bucket.  Within a bucket a
   few pivots are compared with the members of other classes, links merge classes,
   and the buckets that still span several classes go on with new pivots.  Every pair
   of a bucket is so either compared or already in one class, without listing the
   pairs of a large group.
4. Comparisons use the exact probability Jaccard similarity of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retarget.llm.components import connected_components
from retarget.llm.tables import matching, stored
from retarget.llm.words import BASE, chunks, mix, shingles, split_words


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similarity: float = 0.8, width: int = 5, registers: int = 256, rows: int = 8) -> DataFrame:
    """``(id, class_id)`` for every row of ``docs``: documents that a chain of pairs
    with at least ``similarity`` joins have one class, named by its smallest id.

    With 32 bands of 8 registers a pair at 0.8 meets in a bucket with probability
    0.997, at 0.85 with 0.99996.  ``registers`` must be a power of two from 64.

    A null text counts as empty; texts without a word are only like equal texts.  Rows
    that share an id count as one document.  Rows with a null id have their own texts
    compared with none and get a null class, unless an equal text has an id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signed = stored(
        texts.select("id", F.unhex(F.md5("text")).alias("digest"), "text")
        .mapInArrow(_signer(width, registers, rows), "id long, digest binary, bands array<long>, sketch array<long>"),
        "signatures")
    nodes = stored(signed.groupBy("digest").agg(F.min("id").alias("node"), F.first("bands").alias("bands"),
                                                F.first("sketch").alias("sketch")), "nodes")
    links = _links(texts, nodes.where("node is not null"), similarity, width, registers)
    classes = connected_components(links.unionByName(
        # Rows of one id with different texts belong together.
        signed.join(nodes.select("digest", "node"), "digest").where("id <> node")
        .groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("a", "b")))
    return (signed.select("id", "digest").join(nodes.select("digest", "node"), "digest")
            .join(classes, "node", "left")
            .select(F.col("id").alias(id_column), F.coalesce("label", "node").alias("class_id")))


def _links(texts: DataFrame, nodes: DataFrame, similarity: float, width: int, registers: int) -> DataFrame:
    """Links ``(a, b)`` from the nodes that similar texts join to the smallest of their class.
    Texts whose sketches differ too much aren't compared; at the threshold that is one pair
    in 700."""
    differ = 0.75 * (1 - similarity)
    most = registers * differ + 3 * (registers * differ * (1 - differ)) ** 0.5
    members = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(shared, "bucket"), "shared-buckets")
    # The text that most others are edited copies of meets the most of them, so it comes first.
    central = shared.groupBy("node").agg((-F.sum("n")).alias("order"))
    members = stored(shared.join(central, "node").select("bucket", "band", "node", "order"), "buckets")
    content = stored(matching(texts, members.select(F.col("node").alias("id")).distinct()).withColumnRenamed("id", "node"),
                     "candidates")
    # First each node meets one pivot, which merges most large groups at low cost.
    first = members.groupBy("bucket").agg(F.min(F.struct("order", "node")).alias("pivot"))
    pairs = (members.join(first, "bucket").groupBy("node").agg(F.min("pivot")["node"].alias("pivot"))
             .where("node <> pivot"))
    labels, pivots = connected_components(_similar(pairs, content, similarity, width)), 1
    members = stored(_open(members, labels).select("bucket", "band", "node", "order")
                     .join(nodes.select("node", "bands", "sketch"), "node"), "open-buckets")
    while True:
        members = stored(_open(members, labels), "open-buckets")
        if members.isEmpty():
            return labels.toDF("a", "b")
        order = Window.partitionBy("bucket").orderBy("order", "node")
        chosen = (members.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= pivots)
                  .select("bucket", *(F.col(c).alias(f"pivot_{c}") for c in ("node", "label", "bands", "sketch"))))
        # A pair that shares several buckets is compared in the first of them only.
        earlier = (F.slice(c, F.lit(1), F.col("band")) for c in ("bands", "pivot_bands"))
        pairs = (members.join(chosen, "bucket").where(F.col("label") != F.col("pivot_label"))
                 .where((_differing("sketch", "pivot_sketch", registers) <= most) & ~F.arrays_overlap(*earlier))
                 .select(F.greatest("node", "pivot_node").alias("node"), F.least("node", "pivot_node").alias("pivot"))
                 .distinct())
        found = _similar(pairs, content, similarity, width)
        if not found.isEmpty():
            labels = connected_components(found.unionByName(labels.toDF("a", "b")))
        members = members.drop("label").join(chosen.select("bucket", F.col("pivot_node").alias("node")),
                                             ["bucket", "node"], "left_anti")
        pivots *= 16


def _open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members with their class labels, of the buckets that span several classes."""
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    spread = (labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
              .where("low <> high").select("bucket"))
    return labelled.join(spread, "bucket")


def _differing(one: str, other: str, registers: int) -> Column:
    """In how many registers two sketches differ.  The first half of a sketch has the last
    bits of all registers, 64 to an integer, the second half the bits before them."""
    half = registers // 64
    return reduce(Column.__add__, (F.bit_count(
        F.col(one)[i].bitwiseXOR(F.col(other)[i])
        .bitwiseOR(F.col(one)[i + half].bitwiseXOR(F.col(other)[i + half]))) for i in range(half)))


def _similar(pairs: DataFrame, content: DataFrame, similarity: float, width: int) -> DataFrame:
    """Those of the pairs ``(node, pivot)`` whose texts are similar, as ``(a, b)``."""
    both = (pairs.join(content, "node").withColumnRenamed("text", "one")
            .join(content.select(F.col("node").alias("pivot"), F.col("text").alias("other")), "pivot")
            .select("node", "pivot", "one", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "one"):
                sides = [shingles(split_words(part.column(c)), width) for c in ("one", "other")]
                like = [probability_jaccard(*(h[at[i]:at[i + 1]] for h, at in sides)) >= similarity
                        for i in range(part.num_rows)]
                yield part.select(["node", "pivot"]).filter(pa.array(like, pa.bool_()))

    return stored(both.mapInArrow(compare, "node long, pivot long").toDF("a", "b").distinct(), "links")


def _weights(counts: np.ndarray) -> np.ndarray:
    """A repeated shingle weighs more, but far less than its count."""
    return 1 + np.log(counts)


def probability_jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """The probability Jaccard similarity of two texts given their shingles: the sum
    over common shingles d of 1 / sum over all e of max(x_e / x_d, y_e / y_d)."""
    (a, n), (b, m) = (np.unique(x, return_counts=True) for x in (one, other))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x, y = _weights(n), _weights(m)
    xi, yj = x[i], y[j]
    only_x, only_y = x.sum() - xi.sum(), y.sum() - yj.sum()
    ratio = xi / yj
    order = np.argsort(ratio)
    ranked = ratio[order]
    above = np.append(np.cumsum(xi[order][::-1])[::-1], 0)[np.searchsorted(ranked, ratio, "right")]
    below = np.append(0, np.cumsum(yj[order]))[np.searchsorted(ranked, ratio, "right")]
    return float(np.sum(1 / ((only_x + above) / xi + (only_y + below) / yj)))


def signatures(hashes: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """A row of ``registers`` chosen shingles for each text, given the shingles of all
    texts and the first shingle of each.

    A shingle reaches the registers one after another in an order of its own, after
    exponential waits that give each register an arrival rate of weight / registers.
    A shingle is done as soon as its next arrival is later than every arrival that its
    text holds, so a long text costs little more than one arrival per shingle.
    """
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    keys = mix(hashes ^ (owner.astype(np.uint64) * np.uint64(BASE)))
    order = np.argsort(keys)
    start = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(order) else order
    counts = np.diff(np.append(start, len(order)))
    owner, item = owner[order[start]], hashes[order[start]]
    weight = _weights(counts)

    best = np.full(texts * registers, np.inf)
    chosen = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(item))
    seed = mix(item + np.uint64(BASE))
    for turn in range(registers):
        if not len(item):
            break
        bits = mix(item + np.uint64((turn + 1) * BASE % (1 << 64)))
        time = time - np.log(((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) * registers / (
            weight * (registers - turn))
        place = (seed + np.uint64(turn) * ((seed >> np.uint64(32)) | np.uint64(1))) & np.uint64(registers - 1)
        at = owner * registers + place.astype(np.int64)
        np.minimum.at(best, at, time)
        won = time <= best[at]
        chosen[at[won]] = item[won]
        latest = best.reshape(texts, registers).max(axis=1)
        on = time < latest[owner]
        owner, item, weight, time, seed = owner[on], item[on], weight[on], time[on], seed[on]
    return chosen.reshape(texts, registers)


def _signer(width: int, registers: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = registers // rows
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, bounds = shingles(split_words(part.column("text")), width)
                chosen = signatures(hashes, bounds, registers)
                bits = [np.packbits((chosen >> np.uint64(k)) & np.uint64(1) > 0, axis=1) for k in range(2)]
                sketches = np.ascontiguousarray(np.hstack(bits)).view(np.int64)
                groups = chosen.reshape(-1, bands, rows)
                keys = np.broadcast_to(salt, groups.shape[:2])
                for k in range(rows):
                    keys = mix(keys * np.uint64(BASE) + groups[:, :, k])
                full = np.diff(bounds) > 0
                ends = np.append(0, np.cumsum(np.where(full, bands, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("digest"),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].reshape(-1).view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sketches) + 1, dtype=np.int32) * sketches.shape[1]),
                                              pa.array(sketches.reshape(-1)))],
                    ["id", "digest", "bands", "sketch"])

    return sign

"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

1. Equal vectors of a label count once: they share one *node*, the smallest id among them.
2. Rotations are learnt that turn vectors into balanced binary codes with little loss.
   A few of them, from different starts, give every vector a code of up to 64 bits each.
3. Each 16 bits of a code are a key of their own table.  Vectors that share a key and whose
   codes differ in few bits go on as candidates.
4. The candidates of a key are compared by the cosines of their original vectors, in blocks.  A block
   returns how many links each vector has and one link into each of its connected parts, so a
   large group of near-copies never turns into a list of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retarget.llm.components import connected_components
from retarget.llm.tables import stored
from retarget.llm.vectors import finite_vectors, usual_length, whole_groups

CODE_BITS = 64
KEY_BITS = 16
BLOCK = 1024
RANDOM_VECTORS = 1000


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 similarity: float = 0.98, tables: int = 12, sample: int = 5_000) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row: how many other vectors of the same label
    have a cosine of at least ``similarity`` to it, the smallest id that a chain of such links
    reaches, and whether that is its own.

    With 12 ``tables`` a link at a cosine of 0.98 is found with probability 0.99, closer ones more
    surely; what is found always holds exactly.  The rotations are learnt from about ``sample`` vectors, and all
    are coded.  Vectors that are null, zero, of an unusual length or hold null or non-finite
    entries link with nothing, nor do those without id or label.  Repeated rows are vectors of
    their own: they link with each other, and are kept or dropped together."""
    length = usual_length(rows, vector_column)
    vectors = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
                          *(F.xxhash64(F.lit(k), vector_column).alias(f"digest{k}") for k in range(2)))
    keep_one_of = max(1, rows.count() // sample)
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(keep_one_of)) == 0).select("vector").toArrow().column(0).combine_chunks()
    rotations = -(-tables // max(1, -(-min(CODE_BITS, length) // KEY_BITS)))
    coders = learn_rotations(finite_vectors(chosen, length)[1], rotations, similarity)
    codes = [f"code{k}" for k in range(rotations)]
    schema = StructType([vectors.schema["id"], vectors.schema["label"], *StructType.fromDDL(
        ", ".join(f"{c} long" for c in ["digest0", "digest1", *codes]))])
    coded = stored(vectors.mapInArrow(_encoder(length, coders), schema), "codes")
    key = ["label", "digest0", "digest1"]
    nodes = stored(coded.where("digest0 is not null").groupBy(*key).agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), *(F.min(c).alias(c) for c in codes)), "nodes")

    candidates = stored(_candidates(nodes, codes, min(CODE_BITS, length), similarity), "candidates")
    wanted = nodes.join(candidates.select("node").distinct(), "node", "left_semi").withColumnRenamed("node", "id")
    content = (vectors.join(wanted, ["id", *key]).dropDuplicates(["id", *key])
               .select(F.col("id").alias("node"), "copies", F.array(*codes).alias("codes"), "vector"))
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    # Every two blocks of a key meet once, and each meets itself.
    placed = (candidates.join(candidates.groupBy("bucket").agg(F.count("*").alias("n")), "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node"))
    group = ["bucket", "low", "high"]
    found = stored(placed.join(content, "node").repartition(*group).sortWithinPartitions(*group)
                   .select(*group, "own", "node", "copies", "codes", "vector")
                   .mapInArrow(_comparer(length, similarity), "node long, links long, other long"), "vector-links")
    linked = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(connected_components(found.select("node", "other").toDF("a", "b")).toDF("node", "smallest"), "node", "left")
              .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("smallest", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return coded.join(linked, key, "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def _candidates(nodes: DataFrame, codes: list[str], bits: int, similarity: float) -> DataFrame:
    """``(bucket, node)`` of the nodes that share a key with another of a similar code.  The last
    bits of a bucket number its table."""
    tables = [(c, part) for c in codes for part in range(-(-bits // KEY_BITS))]
    keys = [F.shiftright(F.col(c), KEY_BITS * part).bitwiseAND(F.lit((1 << KEY_BITS) - 1)) for c, part in tables]
    buckets = F.array(*(F.shiftleft(F.xxhash64("label", F.lit(k), key), 8).bitwiseOR(F.lit(k)) for k, key in enumerate(keys)))
    members = nodes.select("node", *codes, F.explode(buckets).alias("bucket"))
    one, other = members.alias("one"), members.alias("other")
    differing = reduce(Column.__add__, (F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"other.{c}"))) for c in codes))
    # Two vectors differ in a bit with the probability angle / pi.
    most = 3 * bits * len(codes) * float(np.arccos(similarity)) / np.pi
    return one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.node") != F.col("other.node"))
                    & (differing <= most), "left_semi").select("bucket", "node")


def learn_rotations(vectors: np.ndarray, rotations: int, similarity: float, turns: int = 30) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(directions, thresholds)`` for each code: a unit vector has the bit of a direction if it
    reaches further along it than the threshold, as half of all vectors do.

    The main directions of the vectors are rotated so that the signs along them are as close as
    possible to the vectors: signs and rotation are fitted in turn.  Near-copies count once, or
    the thresholds would run through the middle of a large group of them; random vectors
    beside the given ones do the same where almost all are near-copies."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = (vectors / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    vectors = vectors[~np.triu(vectors @ vectors.T >= similarity, 1).any(axis=0)]
    others = np.random.default_rng(0).normal(size=(RANDOM_VECTORS, vectors.shape[1]))
    vectors = np.concatenate([vectors, others / np.linalg.norm(others, axis=1, keepdims=True)])
    centred = vectors - vectors.mean(axis=0)
    main = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    flat, found = centred @ main, []
    for k in range(rotations):
        rotation = np.linalg.qr(np.random.default_rng(k).normal(size=(main.shape[1],) * 2))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        directions = main @ rotation
        found.append((directions, np.median(vectors @ directions, axis=0)))
    return found


def _encoder(length: int, coders: list[tuple[np.ndarray, np.ndarray]]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = finite_vectors(batch.column("vector"), length)
            norms = np.linalg.norm(matrix, axis=1)
            known = (batch.column("id").is_valid().to_numpy(False) & batch.column("label").is_valid().to_numpy(False))[places]
            places, matrix = places[known & (norms > 0)], (matrix / np.maximum(norms, 1e-300)[:, None])[known & (norms > 0)]
            unusable = np.ones(batch.num_rows, bool)
            unusable[places] = False
            columns = [batch.column("id"), batch.column("label"),
                       *(pa.array(batch.column(f"digest{k}").to_numpy(), mask=unusable) for k in range(2))]
            for directions, thresholds in coders:
                bits = np.zeros((batch.num_rows, CODE_BITS), bool)
                bits[places, :directions.shape[1]] = matrix @ directions > thresholds
                columns.append(pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8")[:, 0], mask=unusable))
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "digest0", "digest1", *(f"code{k}" for k in range(len(coders)))])

    return encode


def _comparer(length: int, similarity: float):
    tables = -(-min(CODE_BITS, length) // KEY_BITS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["bucket", "low", "high"]):
            node, copies, own = (rows.column(c).to_numpy() for c in ("node", "copies", "own"))
            _, matrix = finite_vectors(rows.column("vector").combine_chunks(), length)
            norms = np.linalg.norm(matrix, axis=1)
            linked = matrix @ matrix.T >= similarity * np.outer(norms, norms)
            if rows.column("low")[0] == rows.column("high")[0]:
                np.fill_diagonal(linked, False)
            else:
                linked &= own[:, None] != own
            # A pair that shares several keys counts in the first of their tables only.
            keys = np.stack(rows.column("codes").to_numpy()).view("<u2").reshape(len(node), -1, CODE_BITS // KEY_BITS)
            keys = keys[:, :, :tables].reshape(len(node), -1)
            new = linked.copy()
            for earlier in range(rows.column("bucket")[0].as_py() & 255):
                new &= keys[:, None, earlier] != keys[:, earlier]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(new @ copies), pa.array(smallest_linked(linked, node))], ["node", "links", "other"])

    return compare


def smallest_linked(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For each row the smallest node that links lead to, itself included."""
    label = node
    while True:
        lower = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return label
        label = lower

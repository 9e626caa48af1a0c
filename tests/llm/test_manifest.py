"""Roots and proofs of dataset manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from retarget.llm.manifest import append_log, fold, leaf_digest, merkle_proofs, positions, proof_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and the siblings of each on its way there."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            siblings[i] += nodes[run:place] + nodes[place + 1:run + 3]
        at = [place // 3 for place in at]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], siblings


def check(docs) -> None:
    """Every root, proof and fold of ``docs`` (doc_id, source, text) equals the plain one."""
    leaves = docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proved = merkle_proofs(leaves)
    assert proved.columns == [*leaves.columns, "subroot", "root", "proof"]
    found = proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold(F.col("leaf"), F.col("proof")),
                          fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf_of(r.doc_id, r.source, r.text), r.doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = [tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda x: x[:3])]) for s in order]
    root, above = tree([subroot for subroot, _ in built]) if built else (None, [])
    wanted = [(doc, leaf, subroot, root, digest(*own, *rest), root, False)
              for s, (subroot, proofs), rest in zip(order, built, above, strict=True)
              for (_, _, leaf, doc), own in zip(sorted(groups[s], key=lambda x: x[:3]), proofs, strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_nodes_stand_where_their_positions_say():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27, 28, 80):
        levels = next(h for h in range(9) if 3**h >= leaves)
        nodes, log = [f"{k:064x}" for k in range(leaves)], append_log([f"{k:064x}".encode() for k in range(leaves)], levels)
        places = []
        for level in range(levels + 1):
            at = positions(level, np.arange(len(nodes)), leaves).tolist()
            assert [log[k].decode() for k in at] == nodes
            places += at
            nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        assert sorted(places) == list(range(len(log)))


def test_odd_rows(odd, none):
    check(odd)
    check(none)
    check(odd.where("doc_id = 9").limit(1))


def test_groups_of_one_and_several_blocks(spark):
    docs = spark.range(15_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, F.concat(F.lit("Ä"), F.col("id"))).when(F.col("id") < 14_000, "z")
        .alias("source"), F.hex("id").alias("text"))
    check(docs)

"""Whitening and near-duplicates of embeddings against plain numpy."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retarget.llm.near_vectors import near_vectors
from retarget.llm.whitening import exact_products, largest_roots, polynomials_modulo, principal_components, whiten

# "node", "other" and "n" are columns that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, node string, other int, n long"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", None, 1) for i, v, label in rows], SCHEMA)


def usable(vector, length) -> bool:
    return vector is not None and len(vector) == length and all(x is not None and np.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def odd_vectors():
    """Near-copies at many distances, and every odd row a table may hold."""
    rng = np.random.default_rng(5)
    rows, label = [], 0
    for group in range(60):
        centre = rng.normal(size=32)
        for _ in range(int(rng.integers(1, 9))):
            copy = centre + rng.normal(size=32) * rng.choice([0, 0.02, 0.08, 0.14, 0.2])
            rows.append((len(rows), (copy * rng.choice([1, 3])).astype(np.float32).tolist(), group % 3))
    one = rows[0][1]
    return rows + [rows[1], rows[1], (900, one, None), (None, one, 0), (901, None, 0), (902, [0.0] * 32, 0), (903, [0.0] * 32, 0),
                   (904, [*one[:31], None], 0), (905, [*one[:31], float("nan")], 0), (906, [*one[:31], float("inf")], 0),
                   (907, one[:7], 0), (908, [], 0)]


def linked_rows(rows, length, similarity=0.98):
    """``(id, links, smallest id, kept)`` by comparing all vectors."""
    good = [i is not None and label is not None and usable(v, length) and any(v) for i, v, label in rows]
    x = np.array([v if g else np.zeros(length) for g, (_, v, _) in zip(good, rows, strict=True)], float)
    x /= np.maximum(np.linalg.norm(x, axis=1), 1e-99)[:, None]
    labels = np.array([-1 if label is None else label for _, _, label in rows])
    links = (x @ x.T >= similarity) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    smallest = [i for i, _, _ in rows]
    for _ in rows:
        smallest = [min([s, *(smallest[k] for k in np.flatnonzero(links[j]))]) if good[j] else s for j, s in enumerate(smallest)]
    return [(i, int(n), s, i is not None and i == s) for (i, _, _), n, s in zip(rows, links.sum(axis=1), smallest, strict=True)]


def test_near_vectors_equal_all_comparisons(spark, odd_vectors):
    wanted = linked_rows(odd_vectors, 32)
    assert sum(n for _, n, _, _ in wanted) > 300
    found = near_vectors(table(spark, odd_vectors))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert near_vectors(found.limit(0).selectExpr("vec_id", "array(0f) embedding", "1 label")).collect() == []


def test_large_group_of_near_copies(spark):
    """More near-copies than fit one block, and as many equal vectors."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    copies = [(centre + rng.normal(size=64) * 0.14).astype(np.float32).tolist() for _ in range(3000)]
    rows = [(i, v, 1) for i, v in enumerate(copies)] + [(5000 + i, copies[7], 1) for i in range(500)]
    rows += [(9000 + i, rng.normal(size=64).tolist(), 1) for i in range(500)]
    x = np.array([v for _, v, _ in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    wanted = (x @ x.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r for r in near_vectors(table(spark, rows)).collect()}
    counts = np.array([found[i].n_links for i, _, _ in rows])
    assert (counts <= wanted).all() and counts.sum() > 0.98 * wanted.sum() > 1_000_000
    assert sum(r.kept for r in found.values()) == 501


def test_characteristic_polynomial_and_roots(spark):
    assert polynomials_modulo(np.array([[2, 0], [0, 5]], object), np.array([101])).tolist() == [[1, 94, 10]]
    assert largest_roots([1, -7, 10], 2, 4) == [5 << 4, 2 << 4]
    x = np.array([[2**45, -3], [7, 2**41 + 1], [-(2**33), 2**20]])
    assert (exact_products(x) == x.astype(object).T @ x.astype(object)).all()
    # Two equal roots, and one vector without variance.
    roots, axes = principal_components(spark, np.diag([9, 4, 9, 0]).astype(object), 4)
    assert [round(r, 6) for r in roots] == [Decimal(9), Decimal(9), Decimal(4)]
    assert np.allclose(np.abs(np.array(axes, float) @ np.array(axes, float).T), np.eye(3))
    assert np.allclose(np.array(axes, float)[:2, [1, 3]], 0)


def test_whitening_equals_numpy(spark, odd_vectors):
    rows = [(i, v, label) for i, v, label in odd_vectors if usable(v, 32)]
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 1024)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    scores = (x - x.mean(axis=0)) @ axes / np.sqrt(np.maximum(variance, 1e-9))
    sums = [int(s) for s in x.sum(axis=0)]
    deviation = [sum((len(x) * int(a) - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    wanted = sorted((str(i), c + 1, d, round(abs(s[c]), 6)) for (i, _, _), s, d in zip(rows, scores, deviation, strict=True) for c in range(8))
    found = whiten(table(spark, odd_vectors)).collect()
    assert sorted((str(r.vec_id), r.component, int(r.deviation), round(abs(r.whitened), 6)) for r in found) == wanted
    for r in found[:8]:
        assert r.n == len(x) and r.identity_error < 1e-9
        assert abs(r.explained - variance[r.component - 1] / variance.sum()) < 1e-12


def test_whitening_without_variance(spark, odd_vectors):
    few = table(spark, odd_vectors)
    assert whiten(few.where("false")).collect() == []
    assert whiten(few.where("vec_id = 0").withColumn("label", F.lit(1))).collect() == []
    line = whiten(spark.createDataFrame([(k, [float(k), 0.0]) for k in range(3)], "vec_id long, embedding array<double>"))
    assert sorted((r.component, round(abs(r.whitened), 6)) for r in line.collect()) == [(1, 0.0), (1, 1.224745), (1, 1.224745)]

"""Text quality by nearest-neighbour voting over latent-semantic vectors.

The terms of a text describe its form, because that is what quality labels mark:
patterns of letters, capitals, digits, spaces and each punctuation sign, and phrases
that it repeats.  Their TF-IDF weights are projected onto the main axes of a labelled
sample (latent semantic analysis).  Every document is compared with every labelled
vector in exact blocked cosine products, and its nearest neighbours vote with their
similarity as weight."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.llm.words import BASE, chunks, mix, shingles, split_words, text_bytes

TERMS = 1024
REPEATED, NEW = TERMS - 1, TERMS - 2


class QualityModel(NamedTuple):
    """Term weights, latent axes (terms x axes), unit vectors of the labelled sample and
    their labels from 0 to 1."""
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _kinds() -> np.ndarray:
    """The kind of each byte: lower-case letter, capital, digit, or the sign itself."""
    kinds = np.zeros(256, np.int64)
    for at, sign in enumerate(b" \n\t!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", 3):
        kinds[sign] = at
    kinds[ord("A"):ord("Z") + 1] = 1
    kinds[ord("0"):ord("9") + 1] = 2
    return kinds


KINDS = _kinds()


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of the terms of each text (texts x ``TERMS``)."""
    raw, offsets = text_bytes(column)
    texts = len(offsets) - 1
    kinds = KINDS[raw]
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    change = np.append(True, (np.diff(kinds) != 0) | (np.diff(owner) != 0))[:len(raw)]
    kinds, owner = kinds[change], owner[change]
    whole = owner[2:] == owner[:-2]
    codes = (kinds[:-2] * 64 + kinds[1:-1]) * 64 + kinds[2:]
    terms = (mix(codes[whole].astype(np.uint64)) % np.uint64(NEW)).astype(np.int64)
    counts = np.bincount(owner[2:][whole] * TERMS + terms, minlength=texts * TERMS).astype(np.float32)
    counts = counts.reshape(texts, TERMS)

    hashes, bounds = shingles(split_words(column), 3)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    _, first = np.unique(mix(hashes ^ (owner.astype(np.uint64) * np.uint64(BASE))), return_index=True)
    counts[:, NEW] = np.bincount(owner[first], minlength=texts)
    counts[:, REPEATED] = np.diff(bounds) - counts[:, NEW]
    return counts


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Damped shares of the terms, so that long and short texts compare."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample: int = 4096, axes: int = 32) -> QualityModel:
    """Learn from at most ``sample`` labelled documents, those whose ids hash lowest, so
    a model has a fixed size.  Several labels of one document are averaged; null labels
    and labels without a document are ignored."""
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
             .groupBy(F.col(id_column).alias("_id")).agg(F.avg(label_column).cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = (docs.join(F.broadcast(known), docs[id_column] == F.col("_id"))
            .select("_id", "_label", F.col(text_column).alias("_text"))
            .mapInArrow(_counted, "id long, label double, counts binary").toPandas()
            .drop_duplicates("id").sort_values("id"))
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, TERMS)
    shares = _frequencies(counts)
    weights = np.log((1 + len(shares)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(shares * weights)
    _, main = np.linalg.eigh(weighted.T @ weighted)
    main = np.ascontiguousarray(main[:, ::-1][:, :axes], np.float32)
    return QualityModel(weights, main, _unit(weighted @ main), rows["label"].to_numpy(np.float32))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "_text"):
            counts = [row.tobytes() for row in term_counts(part.column("_text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("_id").cast(pa.int64()), part.column("_label"), pa.array(counts, pa.binary())],
                ["id", "label", "counts"])


def vote(model: QualityModel, counts: np.ndarray, neighbours: int = 25, block: int = 512) -> np.ndarray:
    """The label from 0 to 1 that the nearest labelled vectors give each text."""
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    neighbours = min(neighbours, len(model.labels))
    scores = []
    for at in range(0, len(counts), block):
        vectors = _unit(_unit(_frequencies(counts[at:at + block]) * model.weights) @ model.axes)
        cosines = vectors @ model.vectors.T
        near = np.argpartition(-cosines, neighbours - 1, axis=1)[:, :neighbours]
        # Similarity to a high power: neighbours at 0.99 outweigh those at 0.9.
        power = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3).astype(float) ** 16
        scores.append((power * model.labels[near]).sum(axis=1) / power.sum(axis=1))
    return np.concatenate(scores) if scores else np.empty(0)


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
                   name: str = "score") -> DataFrame:
    """``docs`` without its text and with a quality score from 0 to 1 in ``name`` (a
    column of that name is replaced).  Null texts score as empty ones; without any
    labelled document every score is 0.5.  The model, sent to each task, has a fixed
    size."""
    kept = docs.drop(name)
    others = [c for c in kept.columns if c != text_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_column):
                scores = vote(model, term_counts(part.column(text_column)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(scores, pa.float64())], [*others, name])

    return kept.mapInArrow(score, kept.drop(text_column).withColumn(name, F.lit(0.0)).schema)

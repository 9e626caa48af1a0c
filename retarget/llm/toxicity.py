"""Toxicity by gradient-boosted trees over a few dense features of whole texts, with
isotonic calibration.

The lexicon is learnt from the labels: words and word stems that far more toxic than
other documents hold, in whatever languages the labelled texts have."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.llm.tables import stored
from retarget.llm.words import BASE, chunks, mix, split_words, text_bytes

# Words that address the reader, in English, German, French and Spanish.
ADDRESSES = ("you", "your", "youre", "yourself", "du", "dich", "dir", "dein", "deine", "tu", "toi", "te", "ton", "vous",
             "votre", "usted", "ti", "vosotros")
# Signs and digits that stand in for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def _translation() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for sign, letter in DISGUISES.items():
        table[ord(sign)] = ord(letter)
    return table


UNDISGUISED = _translation()


# Sizes in bytes of the word stems that a lexicon may hold beside whole words.
STEMS = (4, 5, 6, 7, 8, 10)


def learn_lexicon(docs: DataFrame, labels: DataFrame, size: int = 400, sample: int = 4096) -> np.ndarray:
    """Rows ``(hash, strong)`` of the up to ``size`` words and stems that mark label 1
    best by the likelihood ratio of the documents that hold them.  ``docs`` has ``id`` and
    ``text``, ``labels`` has ``id`` and ``label``.  Learns from at most ``sample``
    documents of each label, those whose ids hash lowest.  Strong entries hardly occur in
    documents of label 0."""
    part = [labels.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample) for y in (0, 1)]
    chosen = stored(part[0].unionByName(part[1]), "lexicon-sample")
    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                words = split_words(piece.column("text"), STEMS)
                owner = np.repeat(np.arange(piece.num_rows), np.diff(words.first))
                toxic = piece.column("label").to_numpy(zero_copy_only=False)[owner] > 0
                once = [np.unique(mix(h ^ (owner.astype(np.uint64) * np.uint64(BASE))), return_index=True)[1]
                        for h in words.hashes.T]
                hashes = np.concatenate([h[i] for h, i in zip(words.hashes.T, once, strict=True)])
                marks = np.concatenate([toxic[i] for i in once])
                stems, at = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stems.view(np.int64)), *(pa.array(np.bincount(at[marks == y], minlength=len(stems)))
                                                       for y in (True, False))], ["stem", "toxic", "clean"])

    counts = (docs.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(count, "stem long, toxic long, clean long")
              .where("stem <> 0").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    p, q = ((F.col(c) + 0.5) / (sizes.get(y, 0) + 1.0) for c, y in (("toxic", 1), ("clean", 0)))
    gain = p * F.log(p / q) + (1 - p) * F.log(F.greatest(1 - p, F.lit(1e-9)) / F.greatest(1 - q, F.lit(1e-9)))
    best = (counts.where("toxic >= 3").where(p > 4 * q).select("stem", (p > 40 * q).cast("long").alias("strong"), gain.alias("gain"))
            .orderBy(F.desc("gain"), "stem").limit(size).collect())
    return np.array(sorted((r["stem"] % (1 << 64), r["strong"]) for r in best), np.uint64).reshape(-1, 2)


def _lexicon_words(hashes: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words a lexicon has, and which it has as strong ones."""
    if not len(lexicon):
        return np.zeros((2, len(hashes)), bool)
    at = np.minimum(np.searchsorted(lexicon[:, 0], hashes), len(lexicon) - 1)
    known = lexicon[at, 0] == hashes
    return known.any(axis=1), (known & (lexicon[at, 1] > 0)).any(axis=1)


def toxicity_features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of features for each text: lexicon words per word and their number, the
    same for strong ones; the share of lexicon words within five words of an address;
    lexicon words in disguise per word; capitals, exclamation and question marks, and
    other signs per character; letters parted by digits per word; and the length."""
    raw, offsets = text_bytes(column)
    chars = np.maximum(np.diff(offsets), 1)
    texts = len(chars)
    words = split_words(column, STEMS)
    owner = np.repeat(np.arange(texts), np.diff(words.first))
    count = np.maximum(np.diff(words.first), 1)
    listed, strong = _lexicon_words(words.hashes, lexicon)
    listed_at = np.flatnonzero(listed)
    address = np.flatnonzero(np.isin(words.hashes[:, -1], split_words(pa.array(ADDRESSES)).hashes))
    near = np.zeros(len(listed_at), bool)
    if len(address):
        for side in (np.searchsorted(address, listed_at) - 1, np.searchsorted(address, listed_at)):
            other = address[np.clip(side, 0, len(address) - 1)]
            near |= (np.abs(other - listed_at) <= 5) & (owner[other] == owner[listed_at])

    def total(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=texts)

    undisguised = pa.Array.from_buffers(pa.large_string(), texts, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(UNDISGUISED[raw].tobytes())])
    plain = split_words(undisguised, STEMS)
    revealed = total(np.repeat(np.arange(texts), np.diff(plain.first))[_lexicon_words(plain.hashes, lexicon)[1]])
    found, found_strong = total(owner[listed]), total(owner[strong])

    def per_text(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask, dtype=np.int64))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    letter = ((raw | 32) >= ord("a")) & ((raw | 32) <= ord("z"))
    digit = (raw >= ord("0")) & (raw <= ord("9"))
    shout = (raw == ord("!")) | (raw == ord("?"))
    sign = (raw > 32) & (raw < 127) & ~letter & ~digit & ~shout
    parted = np.zeros(len(raw), bool)
    parted[1:-1] = letter[:-2] & digit[1:-1] & letter[2:]
    return np.column_stack([
        found / count, found, found_strong / count, found_strong, total(owner[listed_at[near]]) / np.maximum(found, 1),
        np.maximum(revealed - found_strong, 0) / count, per_text(letter & (raw < ord("a"))) / chars,
        per_text(shout) / chars, per_text(sign) / chars, per_text(parted) / count, np.log1p(count)]).astype(float)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", trees: int = 12, depth: int = 3) -> DataFrame:
    """``(id, score)`` for every row of ``docs``, the score from 0 to 1 being the
    calibrated probability of label 1.

    Trees learn from four fifths of the labelled documents, the isotonic calibration
    from the rest, split by a hash of the id.  Null texts count as empty.  A document
    with several labels takes the highest.  Where one of the labels is missing from
    either part, nothing can be learnt and the score is the share of label 1 (0.5
    without labels)."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    known = (labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
             .agg(F.max(label_column).cast("double").alias("label")))
    calibrates = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(5)) == 0
    lexicon = learn_lexicon(texts, known.where(~calibrates))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = toxicity_features(part.column("text"), lexicon)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))],
                    ["id", "features"])

    described = stored(texts.mapInArrow(describe, f"id {texts.schema['id'].dataType.simpleString()}, features array<double>"),
                       "toxicity-features")
    vectors = described.withColumn("features", array_to_vector("features"))
    learnt = vectors.join(known, "id").withColumn("calibrates", calibrates)
    held = {(r["calibrates"], r["label"]): r["count"]
            for r in learnt.groupBy("calibrates", "label").count().collect()}
    if len(held) < 4:
        share = sum(n for (_, label), n in held.items() if label) / sum(held.values()) if held else 0.5
        return described.select(F.col("id").alias(id_column), F.lit(float(share)).alias("score"))
    trained = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(learnt.where("not calibrates"))

    def raw(df: DataFrame) -> DataFrame:
        return trained.transform(df).withColumn("raw", vector_to_array("probability")[1])

    curve = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        raw(learnt.where("calibrates")).select("raw", "label"))
    # The step curve has ties; a small share of the trees' own probability keeps the order.
    return curve.transform(raw(vectors)).select(
        F.col("id").alias(id_column), (F.col("calibrated") * 0.99 + F.col("raw") * 0.01).alias("score"))

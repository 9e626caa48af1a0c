"""Documents that contain items of a benchmark, up to a small edit distance.

An item with an error budget of e is split into e + 1 pieces.  A text that holds the
item with at most e edits holds at least one piece unchanged (the pigeonhole
principle), so exact search for all pieces at once finds every candidate place, and
Myers' bit-parallel edit distance decides there."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text", error_rate: float = 0.05,
                 least_chars: int = 20, block_chars: int = 4_000_000) -> DataFrame:
    """``(doc id, item id, distance)`` for every document that holds an item with at
    most ``error_rate`` edits per character of the item; the smallest distance found.

    Texts are compared in lower case, words parted by single spaces.  Items under
    ``least_chars`` characters match whole words only, without edits; null ones and
    those without a word match nothing.  Tasks hold one block of about ``block_chars`` characters of items at
    a time; more items take more passes over the documents.  Repeated documents or
    items give one row.
    """
    known = items.where(F.col(item_text).isNotNull()).select(F.col(item_column).alias("item"),
                                                             F.col(item_text).alias("text")).distinct()
    blocks = int((known.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) + 1
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"),
                                                              F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item int, distance int"
    found = []
    for k in range(blocks):
        block = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item", "text").collect()
        names = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(block)],
                                                  f"item int, name {known.schema['item'].dataType.simpleString()}")
        hits = texts.mapInArrow(_finder([r["text"] for r in block], error_rate, least_chars), schema)
        found.append(hits.join(F.broadcast(names), "item"))
    return (reduce(DataFrame.unionByName, found).groupBy(F.col("id").alias(id_column), F.col("name").alias(item_column))
            .agg(F.min("distance").alias("distance")))


def plain(text: str) -> str:
    """Words in lower case, parted by single spaces."""
    return " ".join(WORD.findall(text.lower()))


def nearest(masks: dict[str, int], size: int, text: str) -> int:
    """The smallest edit distance between a pattern of ``size`` characters and any
    stretch of ``text``.  ``masks`` has a bit for each place of each character.  The
    differences between neighbouring cells of a column of the distance table are the
    bits of two integers, so a character of the text costs a few operations."""
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = size
    for c in text:
        equal = masks.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(across | up)), up & across
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


def _finder(items: list[str], error_rate: float, least_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, pieces = {}, defaultdict(list)
        for i, item in enumerate(map(plain, items)):
            if not item:
                continue
            budget = int(len(item) * error_rate) if len(item) >= least_chars else 0
            masks = defaultdict(int)
            for at, c in enumerate(item):
                masks[c] |= 1 << at
            patterns[i] = dict(masks), len(item), budget
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[item[a:b]].append((i, b))
        search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            search.add_word(piece, places)
        search.make_automaton()
        for batch in batches:
            rows, items_found, distances = [], [], []
            for row, value in enumerate(batch.column("text") if pieces else ()):
                text, starts = plain(value.as_py()), defaultdict(set)
                for at, places in search.iter(text):
                    for i, end in places:
                        starts[i].add(at + 1 - end)
                for i, found in starts.items():
                    masks, size, budget = patterns[i]
                    if size < least_chars:
                        found = [a for a in found if text[a - 1:a] in ("", " ") and text[a + size:a + size + 1] in ("", " ")]
                    best = budget + 1
                    for at in sorted(found):
                        best = min(best, nearest(masks, size, text[max(0, at - budget):max(0, at + size + budget)]))
                        if not best:
                            break
                    if best <= budget:
                        rows.append(row), items_found.append(i), distances.append(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items_found, pa.int32()),
                 pa.array(distances, pa.int32())], ["id", "item", "distance"])

    return find

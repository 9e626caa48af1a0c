"""Passages that repeat, exactly or nearly, across documents, by compact windows.

1. Each of a few hash functions orders the five-word shingles of a document at random.
   The Cartesian tree over these values gives compact windows ``(l, c, r)``: every
   run of words within ``[l, r]`` that contains ``c`` has its smallest shingle there.
   Only windows that a passage of the wanted length fits into are kept, about one for
   25 words and function.
2. Two documents that share a passage share its smallest shingle, so their windows
   around it meet.  Each window joins the one of the smallest document id, and the
   intervals that fit both are merged over all functions along one alignment.
3. The words of the merged intervals are compared, also a few places before and after,
   so that inserted and dropped words do not end a passage.
4. A window whose shingle is in no passage yet meets the other windows that also have equal words
   close to the shingle, in ever larger groups, until it has met all of earlier documents.  A
   common phrase has other words beside it in every document, so its windows don't meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from retarget.llm.tables import matching, sought, stored
from retarget.llm.words import BASE, chunks, mix, shingles, split_words, text_bytes

# A shingle's place, and how many shingles its window has before and after it.
SPAN = ("at", "before", "after")
# Its surroundings, a bit of 64 for each word.
SIDES = ("side0", "side1", "side2", "side3")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 50,
                      similarity: float = 0.8, width: int = 5, functions: int = 4) -> DataFrame:
    """One row per passage of a document that an earlier document (by id) holds too:
    ``(id, start, end, source_id, source_start, similarity)``.

    Positions count words from 0, ``end`` excluded.  A passage has at least ``words``
    words, of which at least ``similarity`` equal the source's: at the same place, or in a run
    of ``width`` words that insertions and omissions have moved by ``words * (1 - similarity)``
    places at most.  Words are told apart by 16 bits while passages are compared, so one in 65,536
    different words counts as equal.  An exact
    passage is found by any one of the ``functions``; one whose shingles agree at 0.8
    is missed by all four with probability 0.002.  The first document that holds a
    passage has no row for it, so cutting every reported passage leaves one copy.

    Null and short texts have no passages; rows with a null id are left out, and
    repeated rows count once.  Repeats within one document are not reported.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    windows = texts.mapInArrow(_window_maker(words, width, functions),
                               "bucket long, id long, at int, before int, after int")
    shared = stored(_with_sources(windows), "shared-windows")
    pairs = shared.where("id <> source_id")
    hashed = stored(sought(texts, stored(shared.select("id").distinct(), "ids")).mapInArrow(_hash_words, "id long, words binary"), "hashed-words")
    passages = found = _verified(hashed, pairs, words, similarity, width)
    members = _in_company(hashed, _open(shared.select("bucket", "id", *SPAN), found, pairs), words, width)
    met, pivots = 0, 1
    while not members.isEmpty():
        met += pivots
        sources = members.where(F.col("place") <= met).select("bucket", *(F.col(c).alias(f"source_{c}") for c in ("id", *SPAN, *SIDES)))
        pairs = members.where("open").join(sources, "bucket").where(
            (F.col("source_id") < F.col("id")) & reduce(Column.__or__, map(_alike, SIDES)))
        found = _verified(hashed, pairs, words, similarity, width)
        passages = passages.unionByName(found)
        members = stored(_open(members.where(F.col("place") > met), found), "open-windows")
        pivots *= 16
    return _longest(passages).withColumnRenamed("id", id_column)


def _with_sources(windows: DataFrame) -> DataFrame:
    """The windows whose shingle several documents have, each beside the one it meets in the first of them.

    Where the shingle recurs in both documents, as in repeated lines, its places pair up in turn, and those left over
    with the last one.  One shuffle by shingle does it all."""
    shingle = Window.partitionBy("bucket").orderBy("id", "at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = windows.withColumns({"source_id": F.min("id").over(shingle), "last_id": F.max("id").over(shingle)}).where(
        "source_id <> last_id").drop("last_id")
    turns = shared.withColumn("turn", F.dense_rank().over(Window.partitionBy("bucket", "id").orderBy("at")))
    places = F.max(F.when(F.col("id") == F.col("source_id"), F.col("turn"))).over(shingle)
    turns = turns.withColumn("places", places).withColumn("turn", F.least("turn", "places"))
    first = Window.partitionBy("bucket", "turn").orderBy("id", "at")
    return turns.withColumns({f"source_{c}": F.first(c).over(first) for c in SPAN}).drop("turn", "places").distinct()


def _alike(side: str) -> Column:
    """Whether most words on one side of two windows are the same.  Of the bits of a side in two passages that
    agree in 80% of their words about two thirds are, of those in other texts a third."""
    one, other = F.col(side), F.col(f"source_{side}")
    return 5 * F.bit_count(one.bitwiseAND(other)) >= 3 * F.bit_count(one.bitwiseOR(other))


def _open(members: DataFrame, found: DataFrame, later: DataFrame | None = None) -> DataFrame:
    """Windows of the shingles that have an open window and one of an earlier document.  A window
    is ``open`` until its shingle is in a passage.  ``later`` has the windows that are not of the first document of
    their shingle, where these are known.

    Most shingles are settled, so their windows are left out first; only the others take all their columns along."""
    spans = stored(found.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    is_open = F.coalesce(~F.exists("spans", lambda s: (s["start"] <= F.col("at")) & (F.col("at") < s["end"])), F.lit(True))
    if "open" in members.columns:
        is_open &= F.col("open")

    def marked(windows: DataFrame) -> DataFrame:
        return windows.join(spans, "id", "left").withColumn("open", is_open).drop("spans")

    unsettled = stored(marked(later).where("open").select("bucket").distinct() if later is not None else _unsettled(marked(members)),
                       "unsettled")
    return marked(sought(members, unsettled, "bucket").join(unsettled, "bucket"))


def _unsettled(members: DataFrame) -> DataFrame:
    """The buckets with an open window and one of an earlier document."""
    return (members.groupBy("bucket").agg(F.min("id").alias("low"), F.max(F.when(F.col("open"), F.col("id"))).alias("high"))
            .where("low < high").select("bucket"))


def _verified(hashed: DataFrame, pairs: DataFrame, words: int, similarity: float, width: int) -> DataFrame:
    """The passages around pairs of windows of one shingle."""
    drift = round(words * (1 - similarity))
    matches = stored(
        pairs.withColumns({"shift": F.expr("at - source_at"), "before": F.least("before", F.col("source_before") + drift),
                           "after": F.least("after", F.col("source_after") + drift)})
        .where(F.col("before") + F.col("after") + width >= words)
        .groupBy("id", "source_id", "shift")
        # A passage may go on where another shingle is the smallest.
        .agg((F.min(F.expr("at - before")) - words).alias("start"),
             (F.max(F.col("at") + F.col("after") + width) + words).alias("end")),
        "matches")
    # Few documents are a source, so each join moves the words of its own side only.
    texts, sources = (sought(hashed, stored(matches.select(F.col(c).alias("id")).distinct(), "ids")) for c in ("id", "source_id"))
    own = matches.join(texts, "id").withColumn("own", _slice("start", "end")).drop("words")
    both = own.join(sources.withColumnRenamed("id", "source_id"), "source_id").withColumn(
        "source", _slice(f"start - shift - {drift}", f"end - shift + {drift}"))
    return stored(both.select("id", "source_id", "shift", "start", "end", "own", "source").mapInArrow(
        _comparer(words, similarity, width, drift),
        "id long, start int, end int, source_id long, source_start int, similarity double").distinct(), "found")


def _slice(start: str, end: str) -> Column:
    """The hashes of the words from ``start`` to ``end`` as far as the document goes."""
    low = f"greatest({start}, 0)"
    return F.expr(f"substring(words, 2 * {low} + 1, 2 * greatest({end} - {low}, 0))")


def _longest(found: DataFrame) -> DataFrame:
    """Passages that no longer one of the same document holds; of equal ones that of the first
    source.  Several windows lead to one passage, as both sides of an inserted word do."""
    order = Window.partitionBy("id").orderBy("start", F.desc("end"), "source_id", F.desc("similarity"), "source_start")
    return (found.withColumn("reach", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .where("reach is null or end > reach").drop("reach"))


def compact_windows(values: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(l, c, r)`` of every node of the Cartesian trees over the stretches of
    ``values`` between ``bounds`` whose interval ``[l, r)`` has at least ``least``
    values.  All trees grow together, level by level.

    Where the smallest value recurs side by side, as in a word said over and over, the interval has windows
    of its first and its last place and of every ``least``-th between.  A passage that starts before such a run
    meets its copy at the first, one that ends after it at the last; those between cover a run that is longer
    than its copy."""
    # The position fills the lower half, so the minimum also says where it is.
    ranked = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    ranked = np.append(ranked, np.uint64(2**64 - 1))
    breaks = np.append(values[1:] != values[:-1], True)[:len(values)]
    breaks[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(breaks)
    run_end = np.repeat(ends, np.diff(ends, prepend=-1))
    left, right = bounds[:-1], bounds[1:]
    found = []
    while True:
        wide = right - left >= least
        left, right = left[wide], right[wide]
        if not len(left):
            break
        edges = np.column_stack([left, right]).reshape(-1)
        least_at = (np.minimum.reduceat(ranked, edges)[::2] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        last = run_end[least_at]
        more = -((least_at - last) // least)
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        found += [(left, least_at, right), (
            np.repeat(left, more), np.minimum(np.repeat(least_at, more) + nth * least, np.repeat(last, more)), np.repeat(right, more))]
        left, right = (np.column_stack(x).reshape(-1) for x in ((left, last + 1), (least_at, right)))
    none = np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (none, none, none)


def _words_ahead(hashes: np.ndarray, size: int) -> np.ndarray:
    """A bit of 64 for each of the ``size`` words from every word on."""
    bits = np.append(np.uint64(1) << (hashes & np.uint16(63)).astype(np.uint64), np.zeros(size, np.uint64))
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        bits[:-step] |= bits[step:].copy()
        reach += step
    return bits.view(np.int64)


def _in_company(hashed: DataFrame, members: DataFrame, words: int, width: int) -> DataFrame:
    """``members`` in narrower buckets, of windows that have the same shingle and the same words in one of four
    pieces beside it: the two before it and the two after it, each a fifth of what a passage has beside a shingle.
    A passage holds at least two of the four whole, so one that differs in a single word there still
    meets its source.

    The ``SIDES`` are the words of three such pieces in a row, of which any passage around the shingle has
    one of four whole.  ``place`` numbers the windows of a bucket in the order in which the others meet them."""
    piece = max(1, (words - width) // (len(SIDES) + 1))
    size = piece * (len(SIDES) - 1)
    kept = ("at", "before", "after", "open")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "words"):
                hashes, first = hashes_of(part.column("words"))
                # The shingle's own words count, which two windows have in common anyway.
                ahead = np.concatenate([np.zeros(size, np.int64), _words_ahead(hashes, size + width)])
                parents = pc.list_parent_indices(part.column("windows")).to_numpy()
                windows = part.column("windows").flatten()
                shingle = windows.field("bucket").to_numpy().view(np.uint64)
                word = first[parents] + windows.field("at").to_numpy()
                for k, step in enumerate((-2 * piece, -piece, width, width + piece)):
                    start = word + step
                    whole = np.flatnonzero((start >= first[parents]) & (start + piece <= first[parents + 1]))
                    bucket = mix(shingle[whole] + np.uint64(k))
                    for i in range(piece):
                        bucket = (bucket + hashes[start[whole] + i]) * np.uint64(BASE)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(mix(bucket).view(np.int64)), part.column("id").take(pa.array(parents[whole])),
                        *(windows.field(c).take(pa.array(whole)) for c in kept),
                        *(pa.array(ahead[word[whole] + i * piece]) for i in range(len(SIDES)))],
                        ["bucket", "id", *kept, *SIDES])

    windows = members.groupBy("id").agg(F.collect_list(F.struct("bucket", *kept)).alias("windows"))
    narrow = stored(matching(hashed, windows).mapInArrow(
        look, "bucket long, id long, at int, before int, after int, open boolean, " + ", ".join(f"{c} long" for c in SIDES)),
        "narrow-windows")
    # Most windows are alone in their buckets; only the others move.
    unsettled = stored(_unsettled(narrow), "unsettled")
    place = F.rank().over(Window.partitionBy("bucket").orderBy("id", "at"))
    return stored(sought(narrow, unsettled, "bucket").join(unsettled, "bucket").withColumn("place", place), "open-windows")


def _window_maker(words: int, width: int, functions: int):
    least = words - width + 1

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, bounds = shingles(split_words(part.column("text")), width)
                for k in range(functions):
                    values = mix(hashes + np.uint64((k + 1) * BASE % (1 << 64)))
                    left, at, right = compact_windows(values, bounds, least)
                    row = np.searchsorted(bounds, at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[at].view(np.int64)), part.column("id").take(pa.array(row)),
                         *(pa.array(x.astype(np.int32)) for x in (at - bounds[row], at - left, right - 1 - at))],
                        ["bucket", "id", *SPAN])

    return make


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words of each document as 16-bit hashes, none of which is 0."""
    for batch in batches:
        for part in chunks(batch, "text"):
            words = split_words(part.column("text"))
            hashes = (words.hashes % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(2 * words.first.astype(np.int64)), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([part.column("id"), column.cast(pa.binary())], ["id", "words"])


def hashes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit hashes of all rows in turn, and where each row starts (with the total at the end)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(bytes(data or b"")[offsets[0]:offsets[-1]], np.uint16), (offsets - offsets[0]) // 2


def alike_stretches(same: np.ndarray, words: int, similarity: float) -> list[tuple[int, int, float]]:
    """``(start, end, share)`` of the stretches of at least ``words`` places in which at
    least ``similarity`` are true, in order.  A stretch ends where agreement ends: it spans a
    gap only if the ``words`` places on either side outweigh it, unless it would be too short
    otherwise."""
    if np.count_nonzero(same) < similarity * words:
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    runs = edges.reshape(-1, 2).tolist()
    back = [(-b, -a) for a, b in reversed(runs)]
    last = len(runs) - 1
    parts = [0, *(i + 1 for i in range(last) if not (_outweighed(runs, i, words, similarity)
                                                     and _outweighed(back, last - i - 1, words, similarity))), len(runs)]
    found = [x for a, b in zip(parts, parts[1:]) for x in _grown(runs[a:b], words, similarity)]
    # What lies between these may still hold a stretch with wider gaps.
    borders = [0, *(x for start, end, _ in found for x in (start, end)), len(same)]
    for a, b in zip(borders[::2], borders[1::2], strict=True):
        if b - a >= words:
            found += _grown([r for r in runs if a <= r[0] and r[1] <= b], words, similarity)
    return sorted(found)


def _outweighed(runs: list, i: int, words: int, similarity: float) -> bool:
    """Whether the gap after run ``i`` and some of what follows, ``words`` places at most,
    agree well enough together."""
    start, hits = runs[i][1], 0
    for a, b in runs[i + 1:i + 1 + words]:
        b = min(b, start + words)
        if b <= a:
            return False
        hits += b - a
        if hits >= similarity * (b - start):
            return True
    return False


def _grown(runs: list, words: int, similarity: float) -> list[tuple[int, int, float]]:
    """Stretches of runs that grow over a gap for as long as the share holds."""
    found, start, end, hits = [], 0, 0, 0
    for a, b in [*runs, (1 << 62, 1 << 62)]:
        if hits and (hits + b - a) < similarity * (b - start):
            if end - start >= words:
                found.append((start, end, hits / (end - start)))
            hits = 0
        if not hits:
            start = a
        end, hits = b, hits + b - a
    return found


def moved_words(own: np.ndarray, source: np.ndarray, width: int, drift: int) -> np.ndarray:
    """How far each word of ``own`` has moved against ``source``, an array of the same size where words that have
    not moved share their place; ``drift + 1`` for words that ``source`` does not have near there.  Words
    that have moved count in runs of ``width``.  Places of 0 hold no word; ``drift`` of them and one more part
    the documents of an array."""
    moved = np.full(len(own), drift + 1, np.int32)
    there = own != 0
    for step in sorted(range(-drift, drift + 1), key=abs, reverse=True):
        equal = np.zeros(len(own), bool)
        low, high = max(0, -step), len(own) - max(0, step)
        equal[low:high] = own[low:high] == source[low + step:high + step]
        equal &= there
        if step and len(own) >= width:
            last = len(own) - width + 1
            run = np.flatnonzero(np.logical_and.reduce([equal[k:last + k] for k in range(width)]))
            for k in range(width):
                moved[run + k] = step
        elif not step:
            moved[equal] = 0
    return moved


def _comparer(words: int, similarity: float, width: int, drift: int):
    schema = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64()),
                        ("source_start", pa.int32()), ("similarity", pa.float64())])
    gap = drift + 1

    def laid_out(column: pa.Array, size: int, places: np.ndarray) -> np.ndarray:
        """The words of every row from its place on, in an array of ``size``."""
        hashes, first = hashes_of(column)
        out = np.zeros(size, np.uint16)
        out[np.arange(len(hashes)) + np.repeat(places - first[:-1], np.diff(first))] = hashes
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "own"):
                ids, sources = (part.column(c).to_pylist() for c in ("id", "source_id"))
                shift, start, end = (part.column(c).to_numpy().astype(np.int64) for c in ("shift", "start", "end"))
                # Each pair has its own stretch of both arrays, with a gap on either side.
                edges = np.append(0, np.cumsum(end - start + 2 * gap))
                first, source_start = edges[:-1] + gap, start - shift - drift
                own = laid_out(part.column("own"), edges[-1], first + np.maximum(-start, 0))
                source = laid_out(part.column("source"), edges[-1], first - drift + np.maximum(-source_start, 0))
                moved = moved_words(own, source, width, drift)
                same = moved <= drift
                rows = []
                for i in np.flatnonzero(np.add.reduceat(same, edges[:-1], dtype=np.int64) >= similarity * words):
                    a = first[i]
                    rows += [(ids[i], int(start[i] + s), int(start[i] + e), sources[i], int(start[i] - shift[i] + s + moved[a + s]), share)
                             for s, e, share in alike_stretches(same[a:a + end[i] - start[i]], words, similarity)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return compare


def cut_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 flag: str | None = None) -> DataFrame:
    """``docs`` without the given word spans ``(id, start, end)``; every other
    column and every row stays.  A span is cut from the start of its first word to the start of
    the word after it, or to the end of the text.  ``flag`` names a new column that tells
    whether a document had any span."""
    spans = passages.groupBy(F.col(id_column).alias("_cut_id")).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(spans, docs[id_column] == spans["_cut_id"], "left").drop("_cut_id")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_column):
                column = part.column(text_column)
                wanted = part.column("_spans").to_pylist()
                words = split_words(column)
                raw, offsets = text_bytes(column)
                texts = []
                for i, spans_of in enumerate(wanted):
                    if not spans_of:
                        texts.append(column[i].as_py())
                        continue
                    data = raw[offsets[i]:offsets[i + 1]]
                    starts = np.append(words.starts[words.first[i]:words.first[i + 1]], len(data))
                    keep = np.ones(len(data), bool)
                    for s in spans_of:
                        keep[starts[min(s["start"], len(starts) - 1)]:starts[min(s["end"], len(starts) - 1)]] = False
                    texts.append(data[keep].tobytes().decode("utf-8", "replace"))
                columns = [pa.array(texts, pa.string()) if c == text_column else part.column(c) for c in names]
                if flag:
                    columns.append(pa.array([bool(x) for x in wanted], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, [*names, flag] if flag else names)

    return joined.mapInArrow(cut, StructType([*docs.schema, StructField(flag, BooleanType())]) if flag else docs.schema)

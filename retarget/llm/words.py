"""Words and word shingles of Arrow columns of texts, as arrays of 64-bit hashes.

A word is a run of letters and digits; case, punctuation and white space do not
count.  Case is folded for ASCII and Latin-1 letters.  The arrays are computed for
many texts at once, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """Hashes of all words in order; the byte span of each within its text; and the
    first word of each text (with the total at the end)."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``limit`` bytes of text each, so the arrays
    made from one stay small; a longer text gets a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts (null: empty) and the offset of each text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return raw, offsets - offsets[0]


POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of ``BASE`` and of its inverse, kept for the next texts."""
    if not POWERS or len(POWERS[0]) < size:
        POWERS.clear()
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(1 << size.bit_length(), base, np.uint64)
            steps[0] = 1
            POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return POWERS


def _fold_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def _word_table() -> np.ndarray:
    table = np.zeros(256, bool)
    table[ord("0"):ord("9") + 1] = table[ord("a"):ord("z") + 1] = table[128:] = True
    return table


FOLDED, IN_WORD = _fold_table(), _word_table()


def split_words(column: pa.Array, stems: tuple[int, ...] = ()) -> Words:
    """The words of every text of a column.  With ``stems``, ``hashes`` has a column for
    the first so many bytes of each word (0 where the word is shorter) and a last one
    for the whole word."""
    raw, offsets = text_bytes(column)
    size = len(raw)
    if not size:
        none = np.empty(0, np.int64)
        hashes = np.empty((0, len(stems) + 1) if stems else 0, np.uint64)
        return Words(hashes, none, none, np.zeros(len(offsets), np.int64))
    data = FOLDED[raw]
    inside = IN_WORD[data]
    ahead = np.append(raw[1:], np.uint8(0))
    capital = np.flatnonzero((raw == 0xC3) & (ahead >= 0x80) & (ahead <= 0x9E) & (ahead != 0x97)) + 1
    data[capital] += 32
    # Latin-1 signs and general punctuation, such as non-breaking spaces, dashes and quotes.
    signs = np.flatnonzero(raw == 0xC2)
    inside[signs] = inside[np.minimum(signs + 1, size - 1)] = False
    marks = np.flatnonzero((raw == 0xE2) & (ahead == 0x80))
    for k in range(3):
        inside[np.minimum(marks + k, size - 1)] = False

    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    before[offsets[:-1][offsets[:-1] < size]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    powers, inverse = _powers(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    if stems:
        hashes = np.column_stack([
            *(np.where(starts + k <= ends, mix((sums[np.minimum(starts + k, size)] - sums[starts]) * inverse[starts]),
                       np.uint64(0)) for k in stems), hashes])
    first = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return Words(hashes, starts - shift, ends - shift, first)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the first shingle of each text.
    The i-th shingle of a text starts at its i-th word; a shorter text that has a
    word has one shingle of all its words."""
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    kept = np.maximum(counts - width + 1, np.minimum(counts, 1))
    bounds = np.append(0, np.cumsum(kept))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], kept)
    end = np.repeat(first[1:], kept)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = (total + np.where(at + k < end, padded[at + k], np.uint64(k))) * np.uint64(BASE)
    return mix(total), bounds
